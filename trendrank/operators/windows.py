"""Sliding event-time windows.

``aggregate_windows`` supports any aggregate on batch or streaming input. It replicates each event into all of its
windows.

Batch sums use a cheaper approach. A *span* is a row that represents consecutive windows, from ``first_end_ms`` to
``last_end_ms``, with the same values in each. ``aggregate_panes`` reduces events to one span per key and pane,
``sum_overlapping_spans`` sums them into disjoint spans, and ``explode_windows`` expands those to one row per window
only at the end, often after most spans have been pruned. Shuffle size is then independent of how many windows
overlap, and a key has at most two spans per pane regardless of its event count.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendrank.functions.time import first_window_end_ms, last_window_end_ms, floor_div
from trendrank.operators.events import select_behavior, with_event_time
from trendrank.session import parallelism
from trendrank.spec import DEFAULT_SPEC, RankingSpec

SPAN_COLUMNS = ["first_end_ms", "last_end_ms"]


def sliding_window(spec: RankingSpec = DEFAULT_SPEC) -> Column:
    """Return the sliding windows over ``event_time`` as a column named ``window``."""
    return F.window("event_time", f"{spec.size_s} seconds", f"{spec.slide_s} seconds")


def assign_windows(events: DataFrame, spec: RankingSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one row per event and containing window, with ``window_start_ms`` and ``window_end_ms``."""
    windowed = with_event_time(events).select(*events.columns, sliding_window(spec))
    return windowed.select(
        *events.columns,
        F.unix_millis("window.start").alias("window_start_ms"),
        F.unix_millis("window.end").alias("window_end_ms"),
    )


def aggregate_windows(
    events: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spec: RankingSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Apply ``aggregates`` per key and window, returning the keys, ``window_end_ms`` and the aggregates.

    The aggregates may use ``window.start`` and ``window.end``. Spark's partial aggregation reduces hot keys before
    the shuffle. On a watermarked stream in append mode, each row is emitted once, when its window closes.
    """
    grouped = (
        with_event_time(events)
        .select("*", sliding_window(spec))
        .groupBy(*keys, "window")
        .agg(*aggregates)
    )
    return grouped.withColumn("window", F.unix_millis("window.end")).withColumnRenamed(
        "window", "window_end_ms"
    )


def with_span(
    events: DataFrame, size_s: Column | int, slide_s: Column | int
) -> DataFrame:
    """Add the end times of the first and last windows that contain each event."""
    return events.withColumns(
        {
            "first_end_ms": first_window_end_ms("ts_s", size_s, slide_s),
            "last_end_ms": last_window_end_ms("ts_s", size_s, slide_s),
        }
    )


def aggregate_panes(
    events: DataFrame, keys: Sequence[str], spec: RankingSpec, **aggregates: Column
) -> DataFrame:
    """Aggregate to one span per key and pane (events that share all their windows). Defaults to a count, ``cnt``."""
    aggregates = aggregates or {"cnt": F.count("*")}
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        with_span(events, spec.size_s, spec.slide_s)
        .groupBy(*keys, *SPAN_COLUMNS)
        .agg(*agg_exprs)
    )


def sum_overlapping_spans(
    spans: DataFrame,
    keys: Sequence[str],
    slide_ms: Column | int,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Sum each key's overlapping spans into disjoint spans. All columns except the keys and bounds are summed.

    Each span emits a positive delta at its first window and a negative delta after its last, so a running sum gives
    the totals between consecutive boundaries. Spans whose totals are all zero are dropped. The result is partitioned
    by ``keys``, or by the subset in ``spread_by``, which can avoid a shuffle in the next step.
    """
    measures = _measure_columns(spans, keys)
    start_delta = F.struct(F.col("first_end_ms").alias("edge_ms"), *measures)
    end_delta = F.struct(
        (F.col("last_end_ms") + slide_ms).alias("edge_ms"),
        *[(-F.col(m)).alias(m) for m in measures],
    )
    deltas = spread(spans, spread_by or keys).select(
        *keys, F.inline(F.array(start_delta, end_delta))
    )

    key_window = Window.partitionBy(*keys).orderBy("edge_ms")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = deltas.select(
        *keys,
        F.col("edge_ms").alias("first_end_ms"),
        (F.lead("edge_ms").over(key_window) - slide_ms).alias("last_end_ms"),
        *[F.sum(name).over(cumulative_window).alias(name) for name in measures],
    )
    return drop_empty_spans(totals).filter(
        reduce(operator.or_, [F.col(name) != 0 for name in measures])
    )


def defer_measure_starts(
    spans: DataFrame, keys: Sequence[str], slide_ms: int, starts: Mapping[str, str]
) -> DataFrame:
    """Defer each measure in ``starts`` to the window whose end time is in the mapped column.

    The original spans are kept, and a negative span is added to cancel the measure in the earlier windows.
    """
    measures = _measure_columns(spans, [*keys, *starts.values()])

    def build_negative_span(measure: str, start_column: str) -> Column:
        deltas = [
            (-F.col(name) if name == measure else F.lit(0)).alias(name)
            for name in measures
        ]
        return F.struct(
            "first_end_ms",
            (F.col(start_column) - slide_ms).alias("last_end_ms"),
            *deltas,
        )

    span_structs = [
        F.struct(*SPAN_COLUMNS, *measures),
        *[build_negative_span(m, start) for m, start in starts.items()],
    ]
    return drop_empty_spans(spans.select(*keys, F.inline(F.array(*span_structs))))


def drop_empty_spans(spans: DataFrame) -> DataFrame:
    """Keep only spans that cover at least one window."""
    return spans.filter(F.col("first_end_ms") <= F.col("last_end_ms"))


def clip_spans_from(spans: DataFrame, end_ms: Column | int) -> DataFrame:
    """Clip spans to the windows ending at or after ``end_ms``."""
    return drop_empty_spans(
        spans.withColumn("first_end_ms", F.greatest("first_end_ms", F.lit(end_ms)))
    )


def clip_spans_before(
    spans: DataFrame, end_ms: Column | int, slide_ms: int
) -> DataFrame:
    """Clip spans to the windows before the one ending at ``end_ms``."""
    return drop_empty_spans(
        spans.withColumn(
            "last_end_ms", F.least("last_end_ms", F.lit(end_ms - slide_ms))
        )
    )


def count_windows_before(end_ms: Column | int, slide_ms: int) -> Column:
    """Count a span's windows before the one ending at ``end_ms``. Assumes ``first_end_ms <= end_ms``."""
    return floor_div(
        F.least(F.lit(end_ms), F.col("last_end_ms") + slide_ms) - F.col("first_end_ms"),
        slide_ms,
    )


def with_first_new_end(
    panes: DataFrame, keys: Sequence[str], slide_ms: int
) -> DataFrame:
    """Add ``first_new_end_ms``: the end of a pane's first window not covered by an earlier pane of the same key.

    Counting from that window includes each key once per window, which turns an exact distinct count into a sum.
    """
    prev_end_ms = F.lag("last_end_ms").over(
        Window.partitionBy(*keys).orderBy(*SPAN_COLUMNS)
    )
    return panes.withColumn(
        "first_new_end_ms", F.greatest("first_end_ms", prev_end_ms + slide_ms)
    )


def first_occurrence_spans(
    panes: DataFrame, keys: Sequence[str], slide_ms: int
) -> DataFrame:
    """Clip each pane's span to the windows in which it is the earliest pane for its key."""
    clipped = with_first_new_end(panes, keys, slide_ms).withColumn(
        "first_end_ms", F.col("first_new_end_ms")
    )
    return drop_empty_spans(clipped).drop("first_new_end_ms")


def window_ends(slide_ms: Column | int) -> Column:
    """Return the end times of all windows in a span as an array column."""
    return F.sequence("first_end_ms", "last_end_ms", F.lit(slide_ms).cast("bigint"))


def explode_windows(spans: DataFrame, slide_ms: Column | int) -> DataFrame:
    """Explode each span into one row per window, replacing its bounds with ``window_end_ms``."""
    return spans.withColumn("window_end_ms", F.explode(window_ends(slide_ms))).drop(
        *SPAN_COLUMNS
    )


def count_spans(
    events: DataFrame,
    spec: RankingSpec = DEFAULT_SPEC,
    keys: Sequence[str] = ("item_id",),
) -> DataFrame:
    """Count events matching ``spec.behavior`` per key, returning disjoint spans with a ``cnt`` column."""
    return sum_overlapping_spans(
        aggregate_panes(select_behavior(events, spec.behavior), keys, spec),
        keys,
        spec.slide_ms,
    )


def window_counts(
    events: DataFrame,
    spec: RankingSpec = DEFAULT_SPEC,
    keys: Sequence[str] = ("item_id",),
) -> DataFrame:
    """Count matching batch or streaming events per key and window, returning keys, ``window_end_ms`` and ``cnt``."""
    if events.isStreaming:
        return aggregate_windows(
            select_behavior(events, spec.behavior),
            keys,
            [F.count("*").alias("cnt")],
            spec,
        )
    return explode_windows(count_spans(events, spec, keys), spec.slide_ms).select(
        *keys, "window_end_ms", "cnt"
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` before a fan-out, which AQE cannot anticipate and would run with too few tasks."""
    return df.repartition(parallelism(df.sparkSession), *keys)


def _measure_columns(spans: DataFrame, excluded_columns: Sequence[str]) -> list[str]:
    return [
        name for name in spans.columns if name not in (*SPAN_COLUMNS, *excluded_columns)
    ]
