"""Sessionization and item-to-item transitions, without requiring all of a user's views to fit in one task."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendrank.functions.time import floor_to
from trendrank.operators.joins import Salting, salted_join
from trendrank.session import parallelism
from trendrank.spec import SESSION_GAP_S
from trendrank.storage import materialize

# Ranges are hash-partitioned across tasks, so each task needs several for the load to balance.
RANGES_PER_TASK = 4

VIEW_ORDER = ["ts_s", "action_id"]


def to_session_fragments(views: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Convert views to session fragments in ``gap_s``-second slots. A user's views in one slot share a session."""
    return views.select(
        "user_id",
        floor_to("ts_s", gap_s).alias("slot_s"),
        "item_id",
        F.col("ts_s").alias("first_ts_s"),
        F.col("ts_s").alias("last_ts_s"),
        F.lit(1).cast("bigint").alias("views"),
    )


def merge_session_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments into one row per user, slot and item."""
    return fragments.groupBy("user_id", "slot_s", "item_id").agg(
        F.min("first_ts_s").alias("first_ts_s"),
        F.max("last_ts_s").alias("last_ts_s"),
        F.sum("views").alias("views"),
    )


def with_session_bounds(fragments: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Add the session's ``start_ts_s`` and ``end_ts_s`` to each fragment. Inactivity over ``gap_s`` ends a session."""
    slots = fragments.groupBy("user_id", "slot_s").agg(
        F.min("first_ts_s").alias("from_s"), F.max("last_ts_s").alias("to_s")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot_s")
    is_same_session = F.col("from_s") - F.lag("to_s").over(user_window) <= gap_s
    bounds = (
        slots.withColumn(
            "opens_at", F.when(is_same_session, None).otherwise(F.col("from_s"))
        )
        .withColumn("start_ts_s", F.max("opens_at").over(user_window))
        .withColumn(
            "end_ts_s", F.max("to_s").over(Window.partitionBy("user_id", "start_ts_s"))
        )
        .select("user_id", "slot_s", "start_ts_s", "end_ts_s")
    )
    return salted_join(fragments, bounds, ["user_id", "slot_s"])


def summarise_sessions(fragments: DataFrame) -> DataFrame:
    """Aggregate fragments with session bounds into a view count and exact distinct item count per session."""
    return fragments.groupBy("user_id", "start_ts_s", "end_ts_s").agg(
        F.sum("views").alias("view_count"),
        F.count_distinct("item_id").alias("viewed_items"),
    )


def build_item_transitions(views: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Return ``user_id, src, dst`` for each pair of consecutive views of different items at most ``gap_s`` apart.

    Most users' views are sorted in a single shuffle. Only users with too many views for one task need extra shuffles.
    """
    views = views.select("user_id", *VIEW_ORDER, "item_id")
    salting = Salting.of(views, ["user_id"])
    hot_keys = F.broadcast(materialize(salting.hot))
    keyed = views.select("*", salting.key_hash)
    user_window = Window.partitionBy("user_id").orderBy(*VIEW_ORDER)
    edges = _steps(
        _with_previous_view(keyed.join(hot_keys, "key_hash", "left_anti"), user_window),
        gap_s,
    )
    if not hot_keys.isEmpty():
        edges = edges.union(
            _steps(
                _with_previous_view_by_range(
                    keyed.join(hot_keys, "key_hash", "left_semi")
                ),
                gap_s,
            )
        )
    return materialize(edges)


def _with_previous_view_by_range(views: DataFrame) -> DataFrame:
    """Link each view to the user's previous view, using range partitioning to handle skew.

    Views are range-partitioned by user, time and action id, so a crawler's views are spread across many tasks. Views
    are linked within each range, then a second pass over only the boundary rows links views across ranges.
    """
    order = VIEW_ORDER
    partitioned = views.select("user_id", *order, "item_id").repartitionByRange(
        RANGES_PER_TASK * parallelism(views.sparkSession), "user_id", *order
    )
    range_window = Window.partitionBy("user_id", "range_no").orderBy(*order)
    linked = materialize(
        _with_previous_view(
            partitioned.withColumn("range_no", F.spark_partition_id()), range_window
        )
        .withColumns(
            {
                "is_first": F.col("src").isNull(),
                "is_last": F.lead("ts_s").over(range_window).isNull(),
            }
        )
        .drop("range_no")
    )
    boundaries = _with_previous_view(
        linked.filter("is_first OR is_last"),
        Window.partitionBy("user_id").orderBy(*order),
    )
    return linked.filter("NOT is_first").unionByName(boundaries.filter("is_first"))


def _steps(linked: DataFrame, gap_s: int) -> DataFrame:
    is_transition = (F.col("src") != F.col("item_id")) & (F.col("pause_s") <= gap_s)
    return linked.filter(is_transition).select(
        "user_id", "src", F.col("item_id").alias("dst")
    )


def _with_previous_view(views: DataFrame, window: WindowSpec) -> DataFrame:
    return views.withColumns(
        {
            "src": F.lag("item_id").over(window),
            "pause_s": F.col("ts_s") - F.lag("ts_s").over(window),
        }
    )
