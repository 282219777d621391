"""Graph analytics on item-to-item transitions in users' page views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.operators.events import select_signed_in_views
from trendrank.operators.graph import connected_components, page_rank
from trendrank.operators.joins import join_lookup, join_materialized
from trendrank.operators.sessions import build_item_transitions
from trendrank.storage import materialize


def compute_item_pagerank(actions: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each item's PageRank and incoming transition count on the weighted item transition graph."""
    edges = (
        build_item_transitions(select_signed_in_views(actions))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations).toDF("item_id", "score", "steps_in")


def find_substitute_groups(
    actions: DataFrame, min_users: int = 2, max_viewer_ratio: int = 10
) -> DataFrame:
    """Find groups of items that users frequently switch between.

    Two items are linked if at least ``min_users`` users navigated between them, and those users make up at least
    ``1 / max_viewer_ratio`` of each item's viewers. A group is a connected component, identified by its lowest item id.
    """
    views = select_signed_in_views(actions)
    pairs = build_item_transitions(views).groupBy(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    )
    edges = pairs.agg(F.count_distinct("user_id").alias("users")).filter(
        F.col("users") >= min_users
    )
    viewer_counts = materialize(
        views.groupBy("item_id").agg(F.count_distinct("user_id").alias("viewers"))
    )
    for endpoint in ("a", "b"):
        edges = join_materialized(
            edges, viewer_counts.withColumnRenamed("item_id", endpoint), [endpoint]
        )
        edges = edges.filter(
            F.col("users") * max_viewer_ratio >= F.col("viewers")
        ).drop("viewers")

    members = connected_components(edges).toDF("item_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_lookup(members, group_sizes, ["group_id"]).select(
        "item_id", "group_id", "group_size"
    )
