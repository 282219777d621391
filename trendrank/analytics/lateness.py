"""Exact analysis of how watermarks affect out-of-order data, based on the recorded arrival order.

An action's watermark is the maximum ``ts_s`` over all actions, of any behavior, received strictly before it. A view is
dropped from a window if its watermark has reached the window end plus the allowed delay.

Replaying the actions in order would require a global sort. Instead, window close times are computed from a table with
one row per pane, and each view is compared with the close times of its own windows, whichever partition it is in.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.time import HOUR_S, first_window_end_ms, floor_to, floor_div
from trendrank.operators.events import select_behavior
from trendrank.operators.joins import join_materialized
from trendrank.operators.ranking import top_n, top_n_of_spans
from trendrank.operators.running import (
    ARRIVAL_BLOCK_BITS,
    WINDOW_BLOCK_BITS,
    with_max_before,
)
from trendrank.operators.windows import (
    SPAN_COLUMNS,
    sum_overlapping_spans,
    explode_windows,
    drop_empty_spans,
    aggregate_panes,
    defer_measure_starts,
    window_ends,
    with_span,
)
from trendrank.spec import DEFAULT_SPEC, RankingSpec
from trendrank.storage import materialize

CANDIDATE_DELAYS_S = (0, 10, 60, 300, 1800, 7200, 86400)


def find_watermark_advances(actions: DataFrame) -> DataFrame:
    """Find arrivals that advanced the watermark, with the new ``watermark_s`` and ``advance_s`` (null for the first)."""
    watermarks = _compute_watermarks(_get_first_arrivals(actions))
    advance_s = F.col("latest_ts_s") - F.col("watermark_s")
    return watermarks.filter(advance_s.isNull() | (advance_s > 0)).select(
        "received_us",
        F.col("latest_ts_s").alias("watermark_s"),
        advance_s.alias("advance_s"),
    )


def compute_window_close_times(
    actions: DataFrame, delays_s: Sequence[int] = (0,), spec: RankingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute ``closed_at_us`` per ``delay_s`` and non-empty window: the arrival time of the first action to close it."""
    per_delay = _with_received_us(actions).withColumn(
        "delay_s", F.explode(F.lit(list(delays_s)))
    )
    last_closed_end_ms = (
        first_window_end_ms(F.col("ts_s") - F.col("delay_s"), spec.size_s, spec.slide_s)
        - spec.slide_ms
    )
    first_arrivals = aggregate_panes(
        per_delay.withColumn("closes_ms", last_closed_end_ms),
        ["delay_s", "closes_ms"],
        spec,
        first_us=F.min("received_us"),
    )
    windows = (
        first_arrivals.withColumn(
            "window_end_ms",
            F.explode(F.array_append(window_ends(spec.slide_ms), F.col("closes_ms"))),
        )
        .groupBy("delay_s", "window_end_ms")
        .agg(
            F.max(
                F.when(F.col("window_end_ms") == F.col("closes_ms"), -F.col("first_us"))
            ).alias("earliness")
        )
    )
    # An action that closes a window also closes all earlier ones, so propagate the earliest arrival backwards in time.
    reversed_windows = windows.withColumn("position", -F.col("window_end_ms"))
    propagated = with_max_before(
        reversed_windows,
        "earliness",
        "position",
        "of_later",
        WINDOW_BLOCK_BITS,
        ["delay_s"],
    )
    return propagated.select(
        "delay_s",
        "window_end_ms",
        (-F.greatest("earliness", "of_later")).alias("closed_at_us"),
    )


def summarize_window_closures(
    actions: DataFrame, spec: RankingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each window's close time, view count and late view count with no watermark delay."""
    close_times = materialize(compute_window_close_times(actions, [0], spec))
    spans = (
        _with_first_open_window_end(actions, close_times, [0], spec)
        .groupBy(*SPAN_COLUMNS, "open_0")
        .agg(F.count("*").alias("cnt"))
    )
    late_count = F.when(
        F.col("window_end_ms") < F.col("open_0"), F.col("cnt")
    ).otherwise(0)
    return (
        explode_windows(spans, spec.slide_ms)
        .groupBy("window_end_ms")
        .agg(F.sum("cnt").alias("view_count"), F.sum(late_count).alias("late_count"))
        .join(close_times, "window_end_ms")
        .select(
            "window_end_ms",
            floor_div("closed_at_us", 1000).alias("closed_at_ms"),
            "view_count",
            "late_count",
        )
    )


def count_on_time_views(
    actions: DataFrame, delay_s: int = 0, spec: RankingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count views per item and window, dropping late views only from windows that had already closed."""
    views = _with_first_open_window_end(
        actions, compute_window_close_times(actions, [delay_s], spec), [delay_s], spec
    )
    on_time_views = drop_empty_spans(
        views.withColumn("first_end_ms", F.col(f"open_{delay_s}"))
    )
    spans = sum_overlapping_spans(
        on_time_views.groupBy("item_id", *SPAN_COLUMNS).agg(F.count("*").alias("cnt")),
        ["item_id"],
        spec.slide_ms,
    )
    return explode_windows(spans, spec.slide_ms).select(
        "item_id", "window_end_ms", "cnt"
    )


def find_late_views(actions: DataFrame, spec: RankingSpec = DEFAULT_SPEC) -> DataFrame:
    """Find views that miss at least one window at zero delay, with their watermark and number of missed windows."""
    first_arrivals = materialize(_get_first_arrivals(actions))
    views = _with_first_open_window_end(
        actions, compute_window_close_times(first_arrivals, [0], spec), [0], spec
    )
    windows_missed = floor_div(
        F.col("open_0") - F.col("first_end_ms"), spec.slide_ms
    ).alias("windows_missed")
    late_views = materialize(
        views.select(
            "action_id", "item_id", "ts_s", "received_at", windows_missed
        ).filter("windows_missed > 0")
    )

    watermarks = _compute_watermarks(
        first_arrivals.unionByName(late_views.select(*first_arrivals.columns))
    )
    with_watermarks = _with_received_us(late_views).join(watermarks, "received_us")
    return with_watermarks.select(
        "action_id", "item_id", "ts_s", "watermark_s", "windows_missed"
    )


def evaluate_watermark_delays(
    actions: DataFrame,
    delays_s: Sequence[int] = CANDIDATE_DELAYS_S,
    spec: RankingSpec = DEFAULT_SPEC,
) -> DataFrame:
    """For each candidate delay, report views that miss any or all windows, lost counts and changed rankings."""
    delays_s = sorted(set(delays_s))
    views = _with_first_open_window_end(
        actions, compute_window_close_times(actions, delays_s, spec), delays_s, spec
    )
    open_end_cols = [f"open_{delay_s}" for delay_s in delays_s]
    panes = materialize(
        views.groupBy("item_id", *SPAN_COLUMNS, *open_end_cols).agg(
            F.count("*").alias("cnt")
        )
    )

    def sum_weighted_by_views(value: Column) -> Column:
        return F.coalesce(F.sum(F.col("cnt") * value.cast("bigint")), F.lit(0))

    loss_metrics = [
        F.struct(
            F.lit(d).cast("bigint").alias("delay_s"),
            sum_weighted_by_views(F.col(f"open_{d}") > F.col("first_end_ms")).alias(
                "views_hit"
            ),
            sum_weighted_by_views(F.col(f"open_{d}") > F.col("last_end_ms")).alias(
                "views_lost"
            ),
            sum_weighted_by_views(
                F.expr(f"(open_{d} - first_end_ms) div {spec.slide_ms}")
            ).alias("counts_lost"),
        )
        for d in delays_s
    ]
    totals = panes.agg(F.array(*loss_metrics).alias("losses")).select(
        F.inline("losses")
    )
    return totals.join(
        _count_changed_rankings(panes, delays_s, spec), "delay_s", "left"
    ).fillna(0)


def compute_delay_quantiles(actions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate delay percentiles per clock hour of arrival, with relative rank error ``1 / accuracy``."""
    received_s = F.unix_seconds("received_at")
    delay_s = received_s - F.col("ts_s")
    quantiles = F.percentile_approx(delay_s, [0.5, 0.95, 0.99], accuracy)
    return (
        actions.dropna(subset=["ts_s"])
        .groupBy((floor_to(received_s, HOUR_S) * 1000).alias("hour_start_ms"))
        .agg(
            F.count("*").alias("event_count"),
            *[
                quantiles[i].alias(name)
                for i, name in enumerate(["p50_s", "p95_s", "p99_s"])
            ],
            F.max(delay_s).alias("max_delay_s"),
        )
    )


def _with_received_us(actions: DataFrame) -> DataFrame:
    return actions.dropna(subset=["ts_s"]).withColumn(
        "received_us", F.unix_micros("received_at")
    )


def _get_first_arrivals(actions: DataFrame) -> DataFrame:
    """Return the earliest arrival for each second of event time. Only these arrivals can advance the watermark."""
    return actions.groupBy("ts_s").agg(F.min("received_at").alias("received_at"))


def _compute_watermarks(actions: DataFrame) -> DataFrame:
    """For each arrival time, compute the ``latest_ts_s`` received and the ``watermark_s`` in effect just before it."""
    arrivals = (
        _with_received_us(actions)
        .groupBy("received_us")
        .agg(F.max("ts_s").alias("latest_ts_s"))
    )
    return with_max_before(
        arrivals, "latest_ts_s", "received_us", "watermark_s", ARRIVAL_BLOCK_BITS
    )


def _with_first_open_window_end(
    actions: DataFrame,
    close_times: DataFrame,
    delays_s: Sequence[int],
    spec: RankingSpec,
) -> DataFrame:
    """Return each view with its span and, per delay, ``open_<delay>``: the end of its first window open on arrival.

    If all its windows had closed, the value is one slide past the span. Most views arrive before any of their windows
    close, which can be checked with one timestamp per pane. Only late views are joined with the full close time lists.
    """
    # For each window end, collect the close times of ``windows_per_event`` consecutive windows starting there.
    windows_per_event = math.ceil(spec.size_s / spec.slide_s)
    lookback_ms = (windows_per_event - 1) * spec.slide_ms
    first_window_ends = F.sequence(
        F.col("window_end_ms") - lookback_ms,
        "window_end_ms",
        F.lit(spec.slide_ms).cast("bigint"),
    )
    pane_close_times = materialize(
        close_times.withColumn("first_end_ms", F.explode(first_window_ends))
        .groupBy("first_end_ms")
        .pivot("delay_s", list(delays_s))
        .agg(F.sort_array(F.collect_list("closed_at_us")))
    )
    pane_count = pane_close_times.count()
    first_close_times = pane_close_times.select(
        "first_end_ms", F.get(str(min(delays_s)), 0).alias("first_closed_us")
    )

    def get_first_open_end(close_times_us: Column) -> Column:
        received_us = F.col("received_us")
        windows_missed = F.size(
            F.filter(close_times_us, lambda closed_at_us: closed_at_us < received_us)
        ).cast("bigint")
        missed_ms = F.when(
            F.get(close_times_us, 0) < received_us, windows_missed * spec.slide_ms
        ).otherwise(0)
        return F.least(
            F.col("first_end_ms") + missed_ms, F.col("last_end_ms") + spec.slide_ms
        )

    views = with_span(
        select_behavior(_with_received_us(actions), spec.behavior),
        spec.size_s,
        spec.slide_s,
    )
    with_first_close = join_materialized(
        views, first_close_times, ["first_end_ms"], max_rows=pane_count
    )
    is_late = (F.col("first_closed_us") < F.col("received_us")).eqNullSafe(True)
    max_entries = pane_count * windows_per_event * len(delays_s)
    late_views = join_materialized(
        with_first_close.filter(is_late),
        pane_close_times,
        ["first_end_ms"],
        max_rows=max_entries,
    )
    late_views = late_views.select(
        *views.columns,
        *(get_first_open_end(F.col(str(d))).alias(f"open_{d}") for d in delays_s),
    )
    return late_views.union(
        with_first_close.filter(~is_late).select(
            *views.columns, *["first_end_ms"] * len(delays_s)
        )
    )


def _count_changed_rankings(
    panes: DataFrame, delays_s: Sequence[int], spec: RankingSpec
) -> DataFrame:
    """Count the windows whose top-N ranking changes under each delay, as ``windows_changed``.

    ``delays_s`` must be sorted in ascending order. Delays that change no ranking are omitted.
    """
    measure_start_cols = {f"kept_{delay_s}": f"open_{delay_s}" for delay_s in delays_s}
    deferred_spans = defer_measure_starts(
        panes.withColumns(dict.fromkeys(measure_start_cols, F.col("cnt"))),
        ["item_id"],
        spec.slide_ms,
        measure_start_cols,
    )
    spans = sum_overlapping_spans(deferred_spans, ["item_id"], spec.slide_ms)

    # Among items with no dropped views even at the shortest delay, only the top N can be ranked at any delay.
    spans = spans.withColumn(
        "loser_id",
        F.when(F.col(f"kept_{delays_s[0]}") < F.col("cnt"), F.col("item_id")),
    )
    candidates = top_n_of_spans(spans, spec.top_n, spec.slide_ms, ["loser_id"])

    # Scenario 0 is the baseline with all views. Scenario i counts the views retained under the i-th delay.
    scenarios = F.posexplode(F.array("cnt", *measure_start_cols)).alias(
        "scenario", "cnt"
    )
    counts = candidates.select("item_id", "window_end_ms", scenarios).filter(
        F.col("cnt") > 0
    )

    def get_ranked_item(scenario: int) -> Column:
        return F.max(F.when(F.col("scenario") == scenario, F.col("item_id")))

    changed_by = [
        F.when(~get_ranked_item(i).eqNullSafe(get_ranked_item(0)), delay_s)
        for i, delay_s in enumerate(delays_s, 1)
    ]
    return (
        top_n(counts, spec.top_n, ["window_end_ms", "scenario"])
        .groupBy("window_end_ms", "row_num")
        .agg(F.array_compact(F.array(*changed_by)).alias("changed_by"))
        .select("window_end_ms", F.explode("changed_by").alias("delay_s"))
        .groupBy("delay_s")
        .agg(F.count_distinct("window_end_ms").alias("windows_changed"))
    )
