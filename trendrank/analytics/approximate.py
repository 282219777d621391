"""Approximate analytics using bounded-size sketches, for item and user cardinalities too high to count exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendrank.functions.time import utc_date
from trendrank.operators import sketches
from trendrank.operators.events import select_behavior, select_signed_in_views
from trendrank.operators.joins import materialize_lookup
from trendrank.operators.ranking import top_n_of_spans
from trendrank.operators.windows import SPAN_COLUMNS, sum_overlapping_spans, with_span
from trendrank.spec import DEFAULT_SPEC, RankingSpec


def approx_top_items(actions: DataFrame, spec: RankingSpec = DEFAULT_SPEC) -> DataFrame:
    """Estimate the top items in each window using one sketch per pane.

    The error in ``est_cnt`` is less than 1/500 of the window's total views.
    """
    views = with_span(
        select_behavior(actions, spec.behavior), spec.size_s, spec.slide_s
    )
    spans = sum_overlapping_spans(
        sketches.find_frequent_keys(views, SPAN_COLUMNS, "item_id"),
        ["item_id"],
        spec.slide_ms,
    )
    ranked = top_n_of_spans(spans, spec.top_n, spec.slide_ms, by="est_cnt")
    return ranked.select("window_end_ms", "row_num", "item_id", "est_cnt")


def build_daily_viewer_sketches(actions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct viewers (``audience``) per item and UTC date."""
    by_day = select_signed_in_views(actions).groupBy(
        "item_id", utc_date("ts_s").alias("view_date")
    )
    return by_day.agg(sketches.distinct_sketch("user_id").alias("audience"))


def estimate_reach(viewer_sketches: DataFrame, days: int = 3) -> DataFrame:
    """Estimate each item's distinct viewers per date and over the trailing ``days`` days, including that date.

    Uses only the output of ``build_daily_viewer_sketches``.
    """
    trailing_window = (
        Window.partitionBy("item_id")
        .orderBy(F.unix_date("view_date"))
        .rangeBetween(1 - days, 0)
    )
    return viewer_sketches.select(
        "item_id",
        "view_date",
        sketches.distinct_estimate("audience").alias("est_day_viewers"),
        sketches.distinct_estimate(
            F.hll_union_agg("audience").over(trailing_window)
        ).alias("est_period_viewers"),
    )


def build_daily_view_sketches(actions: DataFrame) -> DataFrame:
    """Build a count-min sketch of item views per UTC date."""
    views = select_behavior(actions).select(
        utc_date("ts_s").alias("view_date"), "item_id"
    )
    return sketches.build_count_min_sketches(views, ["view_date"], "item_id", F.lit(1))


def estimate_views(view_sketches: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Estimate views for each ``view_date, item_id`` in ``lookup_keys`` and add the total views for that date.

    Counts come only from the output of ``build_daily_view_sketches``.
    """
    estimates = sketches.count_min_estimates(
        lookup_keys, view_sketches, ["view_date"], "item_id"
    )
    daily_totals = sketches.count_min_totals(
        view_sketches, ["view_date"]
    ).withColumnRenamed("total", "day_views")
    return estimates.join(materialize_lookup(daily_totals), "view_date", "left").fillna(
        0, ["day_views"]
    )
