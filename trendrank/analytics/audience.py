"""Audience analytics: traffic summaries, rollups, conversion funnels and co-viewed items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.time import DAY_S, floor_to, utc_date
from trendrank.operators.events import select_behavior, select_signed_in_views
from trendrank.operators.joins import materialize_lookup, salted_join
from trendrank.operators.ranking import top_items, top_n, top_n_of_spans
from trendrank.operators.windows import (
    SPAN_COLUMNS,
    sum_overlapping_spans,
    count_spans,
    explode_windows,
    first_occurrence_spans,
    aggregate_panes,
)
from trendrank.spec import BUY, CART, DEFAULT_SPEC, RankingSpec
from trendrank.storage import materialize


def summarize_traffic(
    actions: DataFrame, spec: RankingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each window's view count, exact distinct item and viewer counts, and the top items' share of views."""
    item_spans = count_spans(actions, spec)
    item_stats = item_spans.groupBy(*SPAN_COLUMNS).agg(
        F.sum("cnt").alias("view_count"), F.count("*").alias("viewed_items")
    )

    user_panes = aggregate_panes(
        select_signed_in_views(actions, spec.behavior), ["user_id"], spec
    )
    user_stats = (
        first_occurrence_spans(user_panes, ["user_id"], spec.slide_ms)
        .groupBy(*SPAN_COLUMNS)
        .agg(F.count("*").alias("viewers"))
    )

    top_item_counts = top_n_of_spans(
        item_spans, spec.top_n, spec.slide_ms
    ).withColumnRenamed("cnt", "top_five_views")
    partial_stats = explode_windows(
        item_stats.unionByName(user_stats, allowMissingColumns=True), spec.slide_ms
    )
    agg_exprs = [
        F.sum(name).alias(name)
        for name in ("view_count", "viewed_items", "viewers", "top_five_views")
    ]
    return (
        partial_stats.unionByName(top_item_counts, allowMissingColumns=True)
        .groupBy("window_end_ms")
        .agg(*agg_exprs)
        .fillna(0, ["viewers"])
        .withColumn("top_five_share", F.col("top_five_views") / F.col("view_count"))
    )


def rollup(actions: DataFrame) -> DataFrame:
    """Count views and exact distinct viewers at the ``item``, ``category``, ``day`` and ``all`` grains."""
    levels = ["view_date", "category_id", "item_id"]
    views = select_behavior(actions).withColumn("view_date", utc_date("ts_s"))
    grain = F.lit(["item", "category", "day", "all"])[F.bit_count(F.grouping_id())]
    totals = views.rollup(*levels).agg(
        grain.alias("grain"),
        F.count("*").alias("view_count"),
        F.count_distinct("user_id").alias("viewers"),
    )
    return totals.select("grain", *levels, "view_count", "viewers")


def compute_funnel(
    actions: DataFrame, within_s: int = DAY_S, spec: RankingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count each ranked item's viewers and how many of them added it to the cart or bought it.

    An action counts if it occurs less than ``within_s`` seconds after the user's first view of the item in that window.
    """
    item_window_keys = ["item_id", "window_end_ms"]
    user_item_keys = ["user_id", "item_id"]
    ranking = materialize(top_items(actions, spec).drop("cnt"))
    top_item_actions = actions.join(
        materialize_lookup(ranking.select("item_id").distinct()), "item_id", "left_semi"
    )
    panes = aggregate_panes(
        select_signed_in_views(top_item_actions, spec.behavior),
        user_item_keys,
        spec,
        viewed_at=F.min("ts_s"),
    )
    first_views = first_occurrence_spans(
        panes, user_item_keys, spec.slide_ms
    ).withColumn("block_s", floor_to("viewed_at", within_s))

    def count_converted_users(step: str) -> Column:
        in_same_block = F.col(f"last_{step}_s") >= F.col("viewed_at")
        in_next_block = F.col(f"next_{step}_s") < F.col("viewed_at") + within_s
        return F.count_if(in_same_block | in_next_block).alias(f"{step}_users")

    views_with_steps = first_views.join(
        _aggregate_funnel_steps(top_item_actions, within_s),
        [*user_item_keys, "block_s"],
        "left",
    )
    spans = views_with_steps.groupBy("item_id", *SPAN_COLUMNS).agg(
        F.count("*").alias("viewers"),
        count_converted_users(CART),
        count_converted_users(BUY),
    )
    counts = explode_windows(
        sum_overlapping_spans(spans, ["item_id"], spec.slide_ms), spec.slide_ms
    )
    return ranking.join(counts, item_window_keys, "left").fillna(0)


def _aggregate_funnel_steps(actions: DataFrame, within_s: int) -> DataFrame:
    """Return each funnel step's last timestamp in a time block and first in the next, per user, item and block.

    Blocks are ``within_s`` seconds long. An interval of that length starting in the block contains a step if and only
    if it contains one of these two timestamps, so each view joins to at most one row, avoiding a many-to-many join.
    """
    steps = actions.filter(F.col("behavior").isin(CART, BUY)).dropna(
        subset=["user_id", "item_id", "ts_s"]
    )
    event_block_s = floor_to("ts_s", within_s)
    steps_by_block = steps.withColumn(
        "block_s", F.explode(F.array(event_block_s, event_block_s - within_s))
    )
    agg_exprs = []
    for step in (CART, BUY):
        ts_s = F.when(F.col("behavior") == step, F.col("ts_s"))
        agg_exprs.append(
            F.max(F.when(F.col("block_s") == event_block_s, ts_s)).alias(
                f"last_{step}_s"
            )
        )
        agg_exprs.append(
            F.min(F.when(F.col("block_s") < event_block_s, ts_s)).alias(
                f"next_{step}_s"
            )
        )
    return steps_by_block.groupBy("user_id", "item_id", "block_s").agg(*agg_exprs)


def find_co_viewed_items(
    actions: DataFrame, num_top_items: int = 5, num_co_viewed: int = 5
) -> DataFrame:
    """For each UTC day's most viewed items, return the other items with the most shared viewers that day.

    A user's items are paired only with the few top items that user viewed, so the cost is linear in the view count.
    """
    views = select_behavior(actions).select(
        utc_date("ts_s").alias("view_date"), "item_id", "user_id"
    )
    date_item_keys = ["view_date", "item_id"]
    daily_top_items = top_n(
        views.groupBy(*date_item_keys).agg(F.count("*").alias("cnt")),
        num_top_items,
        ["view_date"],
    ).select(*date_item_keys)

    signed_in_views = views.dropna(subset=["user_id"])
    top_item_viewers = signed_in_views.join(
        materialize_lookup(daily_top_items), date_item_keys
    ).distinct()
    candidate_views = signed_in_views.withColumnRenamed(
        "item_id", "other_item_id"
    ).distinct()
    pairs = salted_join(
        candidate_views, top_item_viewers, ["view_date", "user_id"]
    ).filter("item_id <> other_item_id")
    pair_counts = pairs.groupBy(*date_item_keys, "other_item_id").agg(
        F.count("*").alias("shared_viewers")
    )
    return top_n(
        pair_counts,
        num_co_viewed,
        date_item_keys,
        by="shared_viewers",
        key="other_item_id",
    )
