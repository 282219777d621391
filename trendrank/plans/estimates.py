"""Approximate and model-based queries: sketches, forecasts, clustering, recommendations and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trendrank.analytics import approximate, lateness
from trendrank.functions.time import midnight_s, utc_date
from trendrank.models import inflation, next_hour, profiles, recommend
from trendrank.operators.events import select_behavior
from trendrank.sinks.output import publish_table
from trendrank.sources.tables import read_actions
from trendrank.storage import create_scratch_dir

HELD_OUT_DAY = date(2025, 10, 28)


def approx_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each window's top five from sketches instead of per-item counters."""
    return approximate.approx_top_items(read_actions(spark, data_dir))


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's distinct viewers per day and over three days from stored daily sketches."""
    sketches = approximate.build_daily_viewer_sketches(read_actions(spark, data_dir))
    stored = publish_table(
        sketches, create_scratch_dir(spark, "audiences"), ["view_date"]
    )
    return approximate.estimate_reach(stored, days=3).withColumnRenamed(
        "est_period_viewers", "est_three_day_viewers"
    )


def approx_item_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's views on every day it was viewed, using one stored sketch per day."""
    actions = read_actions(spark, data_dir)
    stored = publish_table(
        approximate.build_daily_view_sketches(actions),
        create_scratch_dir(spark, "sketches"),
        ["view_date"],
    )
    lookup_keys = (
        select_behavior(actions)
        .select(utc_date("ts_s").alias("view_date"), "item_id")
        .distinct()
    )
    return approximate.estimate_views(stored, lookup_keys)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delay percentiles for tuning and monitoring the watermark delay."""
    return lateness.compute_delay_quantiles(read_actions(spark, data_dir))


def forecast_hourly_views(
    spark: SparkSession, data_dir: str, day: date = HELD_OUT_DAY
) -> DataFrame:
    """Return each active item's forecast and actual hourly views on ``day``, training on earlier data."""
    return next_hour.forecast_views(read_actions(spark, data_dir), midnight_s(day))


def predict_next_top_five(
    spark: SparkSession, data_dir: str, day: date = HELD_OUT_DAY
) -> DataFrame:
    """Predict each active item's top-five probability for every hour of ``day``, training on earlier data."""
    return next_hour.predict_leaders(read_actions(spark, data_dir), midnight_s(day))


def personalized_trending(
    spark: SparkSession, data_dir: str, day: date = HELD_OUT_DAY
) -> DataFrame:
    """Recommend five unseen items per user from data before ``day``, and flag those viewed on that day."""
    return recommend.backtest_recommendations(
        read_actions(spark, data_dir), midnight_s(day)
    )


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into four clusters by the time of day at which they are viewed."""
    return profiles.cluster_profiles(read_actions(spark, data_dir))


def detect_inflated_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every top-five entry, flagged if most of its views are in excess of a normal audience's baseline."""
    return inflation.audit_ranking(read_actions(spark, data_dir))
