"""Cluster items by the time of day at which they are viewed."""

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.time import utc_hour_of_day
from trendrank.operators.events import select_behavior
from trendrank.storage import materialize

HOURS_PER_QUARTER_DAY = 6


def cluster_profiles(
    actions: DataFrame, min_views: int = 20, tolerance: float = 0.0
) -> DataFrame:
    """Assign each item with at least ``min_views`` views to one of four clusters by its share of views per UTC hour.

    Runs k-means initialised from each item's busiest quarter of the day. The cost never increases, so the result is
    never worse than that initial assignment, and it is deterministic. Iteration stops when no centroid moves more than
    ``tolerance``, which by default means when no item changes cluster.
    """
    hourly_counts = F.col("hourly")
    items = _build_hourly_profiles(actions, min_views)
    quarters = [
        F.slice(hourly_counts, first_hour + 1, HOURS_PER_QUARTER_DAY)
        for first_hour in range(0, 24, HOURS_PER_QUARTER_DAY)
    ]
    cluster = _array_argmax(F.array(*map(_array_sum, quarters)))

    centroids: list[list[float]] = []
    while True:
        prev_centroids, centroids = centroids, _compute_centroids(items, cluster)
        if len(centroids) == len(prev_centroids) and all(
            math.dist(*pair) <= tolerance for pair in zip(centroids, prev_centroids)
        ):
            break
        cluster = _nearest_centroid(centroids)
    peak_hour = _array_argmax(hourly_counts)
    return items.select(
        "item_id",
        "view_count",
        peak_hour.alias("peak_hour"),
        cluster.alias("cluster_no"),
    )


def _build_hourly_profiles(actions: DataFrame, min_views: int) -> DataFrame:
    """Return ``hourly`` view counts and their normalised ``profile`` for items with at least ``min_views`` views."""
    views_per_hour = (
        select_behavior(actions)
        .groupBy("item_id", utc_hour_of_day("ts_s").alias("hour"))
        .count()
    )
    hourly_counts = F.array(
        *[F.expr(f"sum(if(hour = {hour}, count, 0))") for hour in range(24)]
    )
    items = views_per_hour.groupBy("item_id").agg(
        F.sum("count").alias("view_count"), hourly_counts.alias("hourly")
    )
    profile = F.transform("hourly", lambda views: views / F.col("view_count"))
    return materialize(
        items.filter(F.col("view_count") >= min_views).withColumn("profile", profile)
    )


def _compute_centroids(items: DataFrame, cluster: Column) -> list[list[float]]:
    means = items.groupBy(cluster.alias("cluster_no")).agg(
        Summarizer.mean(array_to_vector(F.col("profile")))
    )
    return [mean.toArray().tolist() for _, mean in sorted(means.collect())]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def negative_squared_distance(centroid: Column) -> Column:
        return -_array_sum(
            F.zip_with(
                "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
            )
        )

    return _array_argmax(
        F.transform(
            F.array(*[F.lit(np.array(centroid)) for centroid in centroids]),
            negative_squared_distance,
        )
    )


def _array_argmax(values: Column) -> Column:
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
