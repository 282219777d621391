"""Alternatives to the default item ranking by count per sliding window."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendrank.functions.time import (
    DAY_S,
    HOUR_S,
    first_window_end_ms,
    floor_to,
    to_local_timestamp,
)
from trendrank.operators.events import select_behavior, select_signed_in_views
from trendrank.operators.joins import materialize_lookup, join_lookup
from trendrank.operators.ranking import (
    KEYS_PER_TASK,
    compute_key_bounds,
    rank_all_rows,
    top_n,
    top_n_of_spans,
)
from trendrank.operators.windows import (
    SPAN_COLUMNS,
    sum_overlapping_spans,
    count_spans,
    explode_windows,
    drop_empty_spans,
    aggregate_panes,
    spread,
    defer_measure_starts,
    window_counts,
    with_first_new_end,
)
from trendrank.spec import (
    BUY,
    CART,
    DEFAULT_SPEC,
    FAVOURITE,
    VIEW_BEHAVIOR,
    RankingSpec,
)
from trendrank.storage import materialize

RANKING_COLUMNS = ["item_id", "window_end_ms", "cnt", "row_num"]
ENGAGEMENT_WEIGHTS = {VIEW_BEHAVIOR: 1, FAVOURITE: 2, CART: 3, BUY: 5}


def rank_all_items(
    actions: DataFrame,
    spec: RankingSpec = DEFAULT_SPEC,
    items_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """Return every item's count and rank in every window, with no top-N limit."""
    item_bounds = compute_key_bounds(
        select_behavior(actions, spec.behavior), "item_id", items_per_task
    )
    return rank_all_rows(window_counts(actions, spec), item_bounds)


def top_per_category(actions: DataFrame, spec: RankingSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the top items per category and window, using each view's own ``category_id`` and skipping nulls."""
    spans = count_spans(
        actions.filter(F.col("category_id").isNotNull()),
        spec,
        ["category_id", "item_id"],
    )
    return top_n_of_spans(spans, spec.top_n, spec.slide_ms, ["category_id"]).select(
        "category_id", *RANKING_COLUMNS
    )


def top_by_viewers(actions: DataFrame, spec: RankingSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the top items per window by distinct signed-in viewers, so page reloads cannot inflate an item's rank."""
    keys = ["item_id", "user_id"]
    panes = with_first_new_end(
        aggregate_panes(select_signed_in_views(actions, spec.behavior), keys, spec),
        keys,
        spec.slide_ms,
    )
    panes = panes.groupBy("item_id", *SPAN_COLUMNS, "first_new_end_ms").agg(
        F.sum("cnt").alias("cnt"), F.count("*").alias("viewers")
    )
    deferred_spans = defer_measure_starts(
        panes, ["item_id"], spec.slide_ms, {"viewers": "first_new_end_ms"}
    )
    spans = sum_overlapping_spans(deferred_spans, ["item_id"], spec.slide_ms)
    ranked = top_n_of_spans(spans, spec.top_n, spec.slide_ms, by="viewers")
    return ranked.select("item_id", "window_end_ms", "viewers", "cnt", "row_num")


def top_by_engagement(
    actions: DataFrame,
    weights: Mapping[str, int] = ENGAGEMENT_WEIGHTS,
    spec: RankingSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the top items per window by ``score``, the sum of their actions' behavior weights (must be positive)."""
    behavior = F.col("behavior")
    weighted_actions = actions.filter(behavior.isin(list(weights))).dropna(
        subset=["item_id", "ts_s"]
    )
    weight = F.coalesce(
        *[F.when(behavior == name, value) for name, value in weights.items()]
    )
    aggregations = {
        "score": F.sum(weight),
        "view_count": F.count_if(behavior == VIEW_BEHAVIOR),
        "buy_count": F.count_if(behavior == BUY),
    }
    spans = sum_overlapping_spans(
        aggregate_panes(weighted_actions, ["item_id"], spec, **aggregations),
        ["item_id"],
        spec.slide_ms,
    )
    ranked = top_n_of_spans(spans, spec.top_n, spec.slide_ms, by="score")
    return ranked.select("item_id", "window_end_ms", *aggregations, "row_num")


def top_with_ties(actions: DataFrame, spec: RankingSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the top items per window, including ties. Equal counts share a ``place``, as with SQL ``RANK``.

    A tie can include every item in a window, so ranks are computed from a histogram of counts and then joined back to
    the items as a lookup table.
    """
    spans = materialize(count_spans(actions, spec))
    items_per_count = explode_windows(
        spans.groupBy(*SPAN_COLUMNS, "cnt").agg(F.count("*").alias("items")),
        spec.slide_ms,
    )
    histogram = items_per_count.groupBy("window_end_ms", "cnt").agg(
        F.sum("items").alias("tied_items")
    )
    cumulative_items = F.sum("tied_items").over(
        Window.partitionBy("window_end_ms").orderBy(F.desc("cnt"))
    )
    ranks = histogram.withColumn(
        "place", cumulative_items - F.col("tied_items") + 1
    ).filter(F.col("place") <= spec.top_n)
    ranked = join_lookup(
        explode_windows(spans, spec.slide_ms), ranks, ["window_end_ms", "cnt"]
    )
    return ranked.select("item_id", "window_end_ms", "cnt", "place", "tied_items")


def find_crawlers(actions: DataFrame, max_hourly_views: int = 60) -> DataFrame:
    """Find users who exceed ``max_hourly_views`` in any clock hour, with their peak hourly view count."""
    hourly_counts = (
        select_signed_in_views(actions)
        .groupBy("user_id", floor_to("ts_s", HOUR_S))
        .agg(F.count("*").alias("views"))
    )
    over_threshold = hourly_counts.filter(F.col("views") > max_hourly_views)
    return over_threshold.groupBy("user_id").agg(
        F.max("views").alias("peak_hour_views")
    )


def top_excluding_users(
    actions: DataFrame, excluded_users: DataFrame, spec: RankingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the top items after removing all views by ``excluded_users``, with each item's ``removed_cnt``.

    ``excluded_users`` must be unique on ``user_id``.
    """
    flagged_views = select_behavior(actions, spec.behavior).join(
        materialize_lookup(
            excluded_users.select("user_id", F.lit(True).alias("removed"))
        ),
        "user_id",
        "left",
    )
    removed_cnt = F.count("removed")
    panes = aggregate_panes(
        flagged_views,
        ["item_id"],
        spec,
        cnt=F.count("*") - removed_cnt,
        removed_cnt=removed_cnt,
    )
    spans = sum_overlapping_spans(panes, ["item_id"], spec.slide_ms).filter(
        F.col("cnt") > 0
    )
    return top_n_of_spans(spans, spec.top_n, spec.slide_ms).select(
        *RANKING_COLUMNS, "removed_cnt"
    )


def top_new_items(
    actions: DataFrame, max_age_s: int = DAY_S, spec: RankingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the top items among those first viewed at most ``max_age_s`` before the window end."""
    views = select_behavior(actions, spec.behavior)
    panes = spread(
        aggregate_panes(
            views, ["item_id"], spec, cnt=F.count("*"), first_ts_s=F.min("ts_s")
        ),
        ["item_id"],
    )
    panes = panes.withColumn(
        "first_ts_s", F.min("first_ts_s").over(Window.partitionBy("item_id"))
    )
    first_expired_end_ms = first_window_end_ms(
        F.col("first_ts_s") + max_age_s, spec.size_s, spec.slide_s
    )
    clipped_panes = panes.withColumn(
        "last_end_ms", F.least("last_end_ms", first_expired_end_ms - spec.slide_ms)
    )
    spans = sum_overlapping_spans(
        drop_empty_spans(clipped_panes),
        ["item_id", "first_ts_s"],
        spec.slide_ms,
        spread_by=["item_id"],
    )
    return top_n_of_spans(spans, spec.top_n, spec.slide_ms).select(
        *RANKING_COLUMNS, "first_ts_s"
    )


def top_by_growth(actions: DataFrame, spec: RankingSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the top items per window by count increase over the window that ends where it starts."""
    spec.require_whole_slides()
    panes = aggregate_panes(select_behavior(actions, spec.behavior), ["item_id"], spec)
    zero = F.lit(0).cast("bigint")
    as_current = F.struct(*SPAN_COLUMNS, "cnt", zero.alias("prev_cnt"))
    shifted_span_cols = [
        (F.col(name) + spec.size_ms).alias(name) for name in SPAN_COLUMNS
    ]
    as_previous = F.struct(
        *shifted_span_cols, zero.alias("cnt"), F.col("cnt").alias("prev_cnt")
    )
    spans = sum_overlapping_spans(
        panes.select("item_id", F.inline(F.array(as_current, as_previous))),
        ["item_id"],
        spec.slide_ms,
    )
    positive_growth = spans.withColumn("gain", F.col("cnt") - F.col("prev_cnt")).filter(
        F.col("gain") > 0
    )
    ranked = top_n_of_spans(positive_growth, spec.top_n, spec.slide_ms, by="gain")
    return ranked.select(
        "item_id", "window_end_ms", "cnt", "prev_cnt", "gain", "row_num"
    )


def top_per_day(actions: DataFrame, timezone: str, n: int = 5) -> DataFrame:
    """Return the most viewed items per calendar day in ``timezone``, with their share of the day's views."""
    local_date = (
        to_local_timestamp(F.timestamp_seconds("ts_s"), timezone)
        .cast("date")
        .alias("local_date")
    )
    counts = (
        select_behavior(actions)
        .groupBy(local_date, "item_id")
        .agg(F.count("*").alias("cnt"))
    )
    daily_totals = counts.groupBy("local_date").agg(F.sum("cnt").alias("day_views"))
    ranked = top_n(counts, n, ["local_date"]).join(daily_totals, "local_date")
    return ranked.withColumn("view_share", F.col("cnt") / F.col("day_views")).drop(
        "day_views"
    )


def compute_decayed_scores(
    actions: DataFrame, half_life_s: int = 6 * HOUR_S, horizon_s: int = 30 * DAY_S
) -> DataFrame:
    """Compute each item's exponentially decayed view count, with a half-life of ``half_life_s``.

    Age is measured from the latest view in the input. Views older than ``horizon_s`` have zero weight.
    """
    views = select_behavior(actions)
    latest_ts_s = views.agg(F.max("ts_s")).first()[0] or 0
    age_s = latest_ts_s - F.col("ts_s")
    weight = F.when(age_s <= horizon_s, F.pow(0.5, age_s / half_life_s)).otherwise(0.0)
    return views.groupBy("item_id").agg(
        F.sum(weight).alias("score"), F.count("*").alias("view_count")
    )
