"""Analytics on how rankings and item counts change over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendrank.functions.time import HOUR_S, floor_to
from trendrank.operators.events import select_behavior
from trendrank.operators.joins import salted_join
from trendrank.operators.ranking import top_items, top_n
from trendrank.operators.windows import (
    sum_overlapping_spans,
    explode_windows,
    aggregate_panes,
    spread,
    with_span,
)
from trendrank.spec import DEFAULT_SPEC, RankingSpec

EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def compute_rank_changes(
    ranking: DataFrame, spec: RankingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Label each item's rank change since the previous window: ``entered``, ``left``, ``up``, ``down`` or ``same``."""
    rank = F.col("row_num")
    prev_rank = F.col("prev_row_num")
    with_offsets = ranking.select(
        "*", F.explode(F.lit([0, spec.slide_ms])).alias("ahead_ms")
    )
    ranks = with_offsets.groupBy(
        "item_id", (F.col("window_end_ms") + F.col("ahead_ms")).alias("window_end_ms")
    ).agg(
        F.max(F.when(F.col("ahead_ms") == 0, rank)).alias("row_num"),
        F.max(F.when(F.col("ahead_ms") > 0, rank)).alias("prev_row_num"),
    )
    movement = (
        F.when(prev_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < prev_rank, "up")
        .when(rank > prev_rank, "down")
        .otherwise("same")
    )
    return ranks.withColumn("movement", movement)


def find_ranking_streaks(
    ranking: DataFrame, spec: RankingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Find each run of consecutive windows in which an item is ranked, with its best rank and peak count."""
    # Gaps and islands: the window end minus row number * slide is constant within a streak.
    appearance_num = (
        F.row_number()
        .over(Window.partitionBy("item_id").orderBy("window_end_ms"))
        .cast("bigint")
    )
    return (
        ranking.withColumn(
            "run", F.col("window_end_ms") - appearance_num * spec.slide_ms
        )
        .groupBy("item_id", "run")
        .agg(
            F.min("window_end_ms").alias("first_window_end_ms"),
            F.max("window_end_ms").alias("last_window_end_ms"),
            F.count("*").alias("window_count"),
            F.min("row_num").alias("best_row_num"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("run")
    )


def backtest_hit_rates(
    actions: DataFrame, spec: RankingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Backtest each window's ranking against the views in the next slide interval, when it is displayed.

    ``hits`` is how many of the ``next_views`` went to ranked items. ``best_hits`` is the same for an optimal ranking.
    """
    displayed_window_end = (F.col("first_end_ms") - spec.slide_ms).alias(
        "window_end_ms"
    )
    views = with_span(
        select_behavior(actions, spec.behavior), spec.size_s, spec.slide_s
    )
    next_slide_counts = views.groupBy("item_id", displayed_window_end).agg(
        F.count("*").alias("views")
    )
    hits = top_items(actions, spec).join(
        next_slide_counts, ["item_id", "window_end_ms"], "left"
    )
    optimal_ranking = top_n(next_slide_counts, spec.top_n, by="views")

    def sum_views_per_window(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("window_end_ms").agg(F.sum("views").alias(output_col))

    return (
        sum_views_per_window(hits, "hits")
        .join(
            sum_views_per_window(next_slide_counts, "next_views"),
            "window_end_ms",
            "left",
        )
        .join(
            sum_views_per_window(optimal_ranking, "best_hits"), "window_end_ms", "left"
        )
        .fillna(0)
        .select("window_end_ms", "next_views", "hits", "best_hits")
        .withColumn("hit_rate", F.try_divide("hits", "next_views"))
    )


def build_refresh_changelog(
    actions: DataFrame, refresh_s: int = HOUR_S, spec: RankingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the add/retract changelog for a ranking of all windows, refreshed every ``refresh_s`` of arrival time.

    Snapshots are ranked incrementally. Counts only increase, so an item can move up only at a refresh that changes its
    count, and only if it is in the top N of the items changed by that refresh. Only those candidates are replayed for
    each window.
    """
    snapshot_ms = (
        floor_to(F.unix_seconds("received_at"), refresh_s) + refresh_s
    ) * 1000
    arrivals = select_behavior(actions, spec.behavior).withColumn(
        "snapshot_ms", snapshot_ms
    )
    keys = ["item_id", "snapshot_ms"]
    spans = sum_overlapping_spans(
        aggregate_panes(arrivals, keys, spec),
        keys,
        spec.slide_ms,
        spread_by=["item_id"],
    )
    deltas = explode_windows(spans, spec.slide_ms)
    running_window = Window.partitionBy("item_id", "window_end_ms").orderBy(
        "snapshot_ms"
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates = top_n(
        deltas.withColumn("cnt", F.sum("cnt").over(running_window)),
        spec.top_n,
        ["window_end_ms", "snapshot_ms"],
    )

    ranks = _rank_before_and_after_refresh(
        spread(candidates, ["window_end_ms"]), spec.top_n
    )
    changed = ranks.filter(~F.col("before").eqNullSafe(F.col("after")))
    changelog = changed.selectExpr(
        "*", "stack(2, false, before, true, after) AS (is_add, held)"
    )
    return changelog.filter(F.col("held").isNotNull()).select(
        "snapshot_ms",
        "is_add",
        F.bitwise_not("held.tiebreak").alias("item_id"),
        "window_end_ms",
        "held.cnt",
        "row_num",
    )


def _rank_before_and_after_refresh(candidates: DataFrame, n: int) -> DataFrame:
    """Return the entry at each of a window's top ``n`` ranks ``before`` and ``after`` every refresh with candidates.

    This is an insertion sort over a window's candidates in arrival order. Each rank keeps the best entry it has seen
    and passes the lower entry of each comparison to the next rank, unless that is a stale entry for the incoming
    item. All ranks are computed as running maxima over a single sort order.
    """
    arrival_window = Window.partitionBy("window_end_ms").orderBy(
        "snapshot_ms", "row_num"
    )
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    entries = candidates.withColumn("tiebreak", F.bitwise_not("item_id")).withColumn(
        "offer", F.struct("cnt", "tiebreak")
    )
    rank_structs = []
    for rank in range(1, n + 1):
        before = F.col(f"before_{rank}")
        after = F.col(f"after_{rank}")
        should_propagate = F.col("offer").isNotNull() & (
            before["tiebreak"] != F.col("tiebreak")
        )
        entries = entries.withColumn(
            f"before_{rank}", F.max("offer").over(preceding_window)
        ).withColumns(
            {
                f"after_{rank}": F.greatest(before, "offer"),
                "offer": F.when(should_propagate, F.least(before, "offer")),
            }
        )
        first_before = F.min_by(before, "row_num").alias("before")
        rank_structs.append(
            F.struct(
                F.lit(rank).cast("bigint").alias("row_num"),
                first_before,
                F.max(after).alias("after"),
            )
        )
    refreshes = entries.groupBy("window_end_ms", "snapshot_ms").agg(
        F.array(*rank_structs).alias("places")
    )
    return refreshes.select("window_end_ms", "snapshot_ms", F.inline("places"))


def find_peak_windows(
    actions: DataFrame, spec: RankingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Find each item's peak window (earliest on ties), with its total views and number of non-empty windows."""
    spec.require_whole_slides()
    panes = aggregate_panes(select_behavior(actions, spec.behavior), ["item_id"], spec)
    windows_per_span = F.expr(f"(last_end_ms - first_end_ms) div {spec.slide_ms} + 1")
    peak = F.max(F.struct("cnt", (-F.col("first_end_ms")).alias("earliness")))
    # Every view falls in the same number of windows, so the total can be derived from the spans without another pass.
    total_windowed_views = F.sum(F.col("cnt") * windows_per_span)
    return (
        sum_overlapping_spans(panes, ["item_id"], spec.slide_ms)
        .groupBy("item_id")
        .agg(
            (-peak["earliness"]).alias("window_end_ms"),
            peak["cnt"].alias("peak_cnt"),
            F.call_function(
                "div", total_windowed_views, F.lit(spec.size_s // spec.slide_s)
            ).alias("view_count"),
            F.sum(windows_per_span).alias("window_count"),
        )
    )


def detect_spikes(
    actions: DataFrame,
    history_hours: int = 24,
    z_threshold: int = 3,
    min_views: int = 5,
) -> DataFrame:
    """Find clock hours where an item's views exceed its trailing mean by more than ``z_threshold`` standard deviations.

    Hours without views count as 0. The comparison uses integer arithmetic, so rounding cannot affect borderline cases.
    """
    hour_start_ms = (floor_to("ts_s", HOUR_S) * 1000).alias("hour_start_ms")
    hourly_counts = (
        select_behavior(actions)
        .groupBy("item_id", hour_start_ms)
        .agg(F.count("*").alias("cnt"))
    )
    history_window = (
        Window.partitionBy("item_id")
        .orderBy("hour_start_ms")
        .rangeBetween(-history_hours * HOUR_S * 1000, -1)
    )
    cnt = F.col("cnt").cast(EXACT_DECIMAL_TYPE)
    powers = {"total": cnt, "squares": cnt * cnt}
    rolling_sums = hourly_counts.withColumns(
        {
            name: F.zeroifnull(F.sum(power).over(history_window))
            for name, power in powers.items()
        }
    )

    scaled_deviation = cnt * history_hours - F.col("total")
    scaled_variance = F.col("squares") * history_hours - F.col("total") * F.col("total")
    return rolling_sums.filter(
        (F.col("cnt") >= min_views)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
    ).select(
        "item_id",
        "hour_start_ms",
        "cnt",
        (F.col("total").cast("double") / history_hours).alias("mean_cnt"),
        (F.sqrt(scaled_variance) / history_hours).alias("sd_cnt"),
    )


def compute_trailing_counts(actions: DataFrame, lookback_s: int = HOUR_S) -> DataFrame:
    """Return each view with ``hour_cnt``, its item's views in the last ``lookback_s`` seconds, current second included.

    Time is bucketed into blocks of ``lookback_s``. A view's lookback covers the start of its own block and the rest of
    the previous one, so a window partition holds at most two blocks of per-second counts, however popular the item is.
    """
    views = select_behavior(actions).select("action_id", "item_id", "ts_s")
    per_second_counts = views.groupBy("item_id", "ts_s").agg(
        F.count("*").alias("views")
    )
    entry_exit_expr = f"stack(2, ts_s, views, 0L, ts_s + {lookback_s}, 0L, views) AS (ts_s, came, went)"
    deltas = per_second_counts.selectExpr("item_id", entry_exit_expr)

    block_window = Window.partitionBy("item_id", floor_to("ts_s", lookback_s)).orderBy(
        "ts_s"
    )
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trailing_count = F.sum("went").over(full_block_window) + F.sum(
        F.col("came") - F.col("went")
    ).over(block_window)
    counts = deltas.withColumn("hour_cnt", trailing_count).filter(F.col("came") > 0)
    return salted_join(views, counts, ["item_id", "ts_s"]).select(
        *views.columns, "hour_cnt"
    )
