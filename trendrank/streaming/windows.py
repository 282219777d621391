"""Streaming jobs over typed events that append each window's result once, when the watermark closes the window.

When a window closes, its state is evicted and all of its rows are emitted in one micro-batch, so they can be ranked
as a static DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.operators.events import select_behavior
from trendrank.operators.ranking import top_n_of_spans
from trendrank.operators.sketches import distinct_estimate, distinct_sketch
from trendrank.operators.windows import aggregate_windows, explode_windows
from trendrank.schemas import COUNTS_SCHEMA, RANKING_SCHEMA
from trendrank.sinks.batch_log import BatchLog
from trendrank.spec import DEFAULT_SPEC, RankingSpec
from trendrank.streaming.closing import window_counts_job
from trendrank.streaming.event_time import with_watermark
from trendrank.streaming.job import BatchWriter, StreamJob

EVENT_DEDUP_KEYS = ["user_id", "item_id", "category_id", "ts_s"]


def aggregates_job(
    events: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    table: str,
    checkpoint: str,
    spec: RankingSpec = DEFAULT_SPEC,
    delay_s: int = 0,
) -> StreamJob:
    """Append the given aggregates of events matching ``spec.behavior``, per key and closed window."""
    filtered_events = select_behavior(with_watermark(events, delay_s), spec.behavior)
    aggregated = aggregate_windows(filtered_events, keys, aggregates, spec)
    return StreamJob(
        aggregated,
        BatchLog(events.sparkSession, table, aggregated.schema).append,
        checkpoint,
    )


def counts_job(
    events: DataFrame,
    table: str,
    checkpoint: str,
    spec: RankingSpec = DEFAULT_SPEC,
    delay_s: int = 0,
) -> StreamJob:
    """Append each item's count per window, with a watermark delay of ``delay_s`` for late events."""
    sink = BatchLog(events.sparkSession, table, COUNTS_SCHEMA)

    def append_counts(closed_counts: DataFrame, batch_id: int) -> None:
        sink.append(explode_windows(closed_counts, spec.slide_ms), batch_id)

    return window_counts_job(events, append_counts, table, checkpoint, spec, delay_s)


def category_audience_job(
    events: DataFrame,
    table: str,
    checkpoint: str,
    spec: RankingSpec = DEFAULT_SPEC,
    delay_s: int = 0,
) -> StreamJob:
    """Append each category's view count and approximate distinct viewer count per window, using bounded state."""
    audience_aggs = [
        F.count("*").alias("view_count"),
        distinct_estimate(distinct_sketch("user_id")).alias("est_viewers"),
    ]
    has_category = F.col("category_id").isNotNull()
    # Events without a category must still advance the watermark, so null their item_id instead of filtering them out.
    events = events.withColumn("item_id", F.when(has_category, F.col("item_id")))
    return aggregates_job(
        events, ["category_id"], audience_aggs, table, checkpoint, spec, delay_s
    )


def ranking_job(
    events: DataFrame,
    table: str,
    checkpoint: str,
    spec: RankingSpec = DEFAULT_SPEC,
    delay_s: int = 0,
) -> StreamJob:
    """Append each window's top N items. ``finish`` closes the windows that are still open."""
    return window_counts_job(
        events,
        make_top_items_writer(events.sparkSession, table, spec),
        table,
        checkpoint,
        spec,
        delay_s,
    )


def deduplicated_ranking_job(
    events: DataFrame,
    table: str,
    checkpoint: str,
    spec: RankingSpec = DEFAULT_SPEC,
    delay_s: int = 0,
) -> StreamJob:
    """Append each window's top N items, deduplicating events that the producer retried."""
    append_top_items = make_top_items_writer(events.sparkSession, table, spec)
    return window_counts_job(
        events,
        append_top_items,
        table,
        checkpoint,
        spec,
        delay_s,
        identity=EVENT_DEDUP_KEYS,
    )


def make_top_items_writer(
    spark: SparkSession, table: str, spec: RankingSpec
) -> BatchWriter:
    """Return a batch writer that appends the top N items of each closed window to ``table``."""
    sink = BatchLog(spark, table, RANKING_SCHEMA)
    return lambda closed_counts, batch_id: sink.append(
        top_n_of_spans(closed_counts, spec.top_n, spec.slide_ms), batch_id
    )
