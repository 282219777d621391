"""Streaming jobs that consume a message topic. Redelivered messages are deduplicated."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.time import utc_date
from trendrank.operators.ranking import format_reports, top_n_of_spans
from trendrank.schemas import EVENTS_SCHEMA, REPORTS_SCHEMA
from trendrank.sinks.batch_log import BatchLog
from trendrank.sinks.console import print_reports
from trendrank.sinks.output import rebalance_for_write
from trendrank.sinks.quarantine import (
    validate_lines,
    quarantine_log,
    make_quarantine_handler,
    extract_rejects,
)
from trendrank.sinks.versioned import VersionedTable
from trendrank.sources.topics import (
    COMMITTED,
    EARLIEST,
    LATEST,
    StartingOffsets,
    Topic,
    decode_messages,
    resolve_group_offsets,
)
from trendrank.spec import DEFAULT_SPEC, RankingSpec
from trendrank.storage import Folder, cached
from trendrank.streaming.closing import window_counts_job
from trendrank.streaming.job import BatchWriter, StreamJob
from trendrank.streaming.windows import make_top_items_writer

MESSAGE_ID_COLUMNS = ["partition_no", "msg_offset"]

# Maps offset ranges to the batch and archive version that wrote them: one row per batch and block of 4,096 offsets.
OFFSET_BLOCK_BITS = 12
OFFSET_INDEX_SCHEMA = "partition_no BIGINT, block BIGINT, first_offset BIGINT, last_offset BIGINT, batch_id BIGINT, written_in BIGINT"


def report_job(
    spark: SparkSession,
    topic: Topic,
    table: str,
    quarantine: str,
    checkpoint: str,
    start: StartingOffsets = COMMITTED,
    spec: RankingSpec = DEFAULT_SPEC,
    zone: str = "UTC",
    strict: bool = False,
    console: bool = False,
    delay_s: int = 0,
) -> StreamJob:
    """Consume a topic continuously and append each window's text report once event time has passed the window end."""
    messages = topic.stream(
        _get_or_init_start_position(
            spark, checkpoint, lambda: _resolve_start_position(topic, start)
        )
    )
    sink = BatchLog(spark, table, REPORTS_SCHEMA)

    def append_reports(closed_counts: DataFrame, batch_id: int) -> None:
        sink.append(
            format_reports(
                top_n_of_spans(closed_counts, spec.top_n, spec.slide_ms), zone
            ),
            batch_id,
        )
        if console:
            print_reports(sink.read([batch_id]))

    # Timestamps are whole seconds, so add one second of delay to require event time strictly past the window end.
    on_reject = make_quarantine_handler(spark, quarantine, strict)
    return _topic_counts_job(
        topic, messages, append_reports, on_reject, table, checkpoint, spec, delay_s + 1
    )


def takeover_job(
    spark: SparkSession,
    topic: Topic,
    table: str,
    quarantine: str,
    checkpoint: str,
    uncommitted: str = LATEST,
    spec: RankingSpec = DEFAULT_SPEC,
    delay_s: int = 0,
) -> StreamJob:
    """Resume from a stopped consumer group's offsets and append rankings for the unconsumed messages.

    Each partition starts at the group's committed offset, falling back to the ``uncommitted`` position. Committed
    offsets are fetched only on the first run; later runs resume from the checkpoint.
    """
    _require_consumer_group(topic)
    messages = topic.stream(
        _get_or_init_start_position(
            spark, checkpoint, lambda: resolve_group_offsets(topic, uncommitted)
        )
    )
    on_close = make_top_items_writer(spark, table, spec)
    on_reject = make_quarantine_handler(spark, quarantine)
    return _topic_counts_job(
        topic, messages, on_close, on_reject, table, checkpoint, spec, delay_s
    )


def consumed_table(spark: SparkSession, table: str) -> VersionedTable:
    """Return the table written by ``consume_job``. ``run_no`` numbers the checkpoints that wrote to it, from 1."""
    return VersionedTable(
        spark,
        table,
        "partition_no BIGINT, msg_offset BIGINT, run_no INT, line_text STRING",
    )


def consume_job(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    uncommitted: str = LATEST,
) -> StreamJob:
    """Write a topic's messages to a table as text lines and commit the offsets to the consumer group.

    Partitions start at the group's committed offsets; any without one are first initialized to ``uncommitted``.
    Offsets are committed after the write, so a commit never skips an unwritten message. The table tracks its own
    high-water marks, so any consumer can resume with a new checkpoint without writing duplicates, even after a stop
    between the write and the commit.
    """
    _require_consumer_group(topic)
    target_table = consumed_table(spark, table)

    def init_group_offsets() -> StartingOffsets:
        offsets = resolve_group_offsets(topic, uncommitted)
        topic.commit(offsets)
        return offsets

    messages = topic.stream(
        _get_or_init_start_position(spark, checkpoint, init_group_offsets)
    )
    run_metadata = Folder(spark, checkpoint).settle(
        "run.json", lambda: {"run_no": target_table.progress().get("run_no", 0) + 1}
    )
    if run_metadata["run_no"] > target_table.progress().get("run_no", 0):
        target_table.append(target_table.read_parts([]), **run_metadata)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        high_water_marks = {
            int(partition): offset
            for partition, offset in target_table.progress().get("reached", {}).items()
        }
        with cached(
            decode_messages(batch_df)
            .select(*MESSAGE_ID_COLUMNS, "line_text")
            .distinct()
        ) as lines:
            offset_ranges = (
                lines.groupBy("partition_no")
                .agg(F.min("msg_offset"), F.max("msg_offset") + 1)
                .collect()
            )
            overlap_filters = [
                f"partition_no = {partition} AND msg_offset >= {start} AND msg_offset < {end}"
                for partition, start, end in offset_ranges
                if start < high_water_marks.get(partition, start)
            ]
            new_lines = (
                lines.join(
                    target_table.read().filter(" OR ".join(overlap_filters)),
                    MESSAGE_ID_COLUMNS,
                    "left_anti",
                )
                if overlap_filters
                else lines
            )
            end_offsets = {partition: end for partition, _, end in offset_ranges}
            target_table.append(
                new_lines.withColumn("run_no", F.lit(run_metadata["run_no"])),
                reached=high_water_marks
                | _get_advanced_offsets(high_water_marks, end_offsets),
            )
        topic.commit(_get_advanced_offsets(topic.committed(), end_offsets))
        target_table.merge_small_parts(lambda df: df.orderBy(*MESSAGE_ID_COLUMNS))

    return StreamJob(messages, write_batch, checkpoint, stateful=False)


def archive_table(spark: SparkSession, table: str) -> VersionedTable:
    """Return the table written by ``archive_job``."""
    schema = f"partition_no BIGINT, msg_offset BIGINT, {EVENTS_SCHEMA}, event_date DATE"
    return VersionedTable(spark, table, schema, "event_date")


def archive_job(
    spark: SparkSession,
    topic: Topic,
    table: str,
    quarantine: str,
    checkpoint: str,
    start: StartingOffsets = EARLIEST,
) -> StreamJob:
    """Archive a topic's messages exactly once, as typed events partitioned by UTC event date.

    A message can be redelivered after any delay, so the job does not keep per-message deduplication state. Instead, a
    small index maps offset ranges to the batches that wrote them, limiting the duplicate lookup to those batches and
    the message's date partition. The small files that each batch adds to a partition are compacted as they accumulate.
    """
    archive = archive_table(spark, table)
    quarantine_sink = quarantine_log(spark, quarantine)
    offset_index = VersionedTable(
        spark, f"{checkpoint}/offset-index", OFFSET_INDEX_SCHEMA
    )

    def rebalance_by_date(events: DataFrame) -> DataFrame:
        return rebalance_for_write(events.select(*archive.schema.names), ["event_date"])

    def drop_already_written(messages: DataFrame) -> DataFrame:
        if not offset_index.parts():
            return messages
        in_indexed_range = F.col("msg_offset").between(
            F.col("first_offset"), F.col("last_offset")
        )
        duplicate_candidates = messages.select(
            *MESSAGE_ID_COLUMNS, "block", "event_date"
        ).join(offset_index.read(), ["partition_no", "block"])
        location_aggs = F.collect_set("batch_id"), F.collect_set(
            F.struct("event_date", "written_in")
        )
        batch_ids, partition_versions = (
            duplicate_candidates.filter(in_indexed_range).agg(*location_aggs).first()
        )
        archived_events = archive.read_parts(archive.holding(partition_versions))
        existing_ids = archived_events.select(*MESSAGE_ID_COLUMNS).union(
            quarantine_sink.read(batch_ids).select(*MESSAGE_ID_COLUMNS)
        )
        return messages.join(existing_ids, MESSAGE_ID_COLUMNS, "left_anti")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if offset_index.has_batch(batch_id):
            return
        lookup_cols = {
            "block": F.shiftright("msg_offset", OFFSET_BLOCK_BITS),
            "event_date": utc_date("ts_s"),
        }
        with cached(
            validate_lines(decode_messages(batch_df))
            .distinct()
            .withColumns(lookup_cols)
        ) as messages:
            new_messages = drop_already_written(messages)
            quarantine_sink.append(extract_rejects(new_messages), batch_id)
            if not archive.has_batch(batch_id):
                archive.append(
                    rebalance_by_date(new_messages.filter("reject IS NULL")),
                    batch_id=batch_id,
                )
            offset_ranges = new_messages.groupBy("partition_no", "block").agg(
                F.min("msg_offset"),
                F.max("msg_offset"),
                F.lit(batch_id),
                F.lit(archive.version()),
            )
            offset_index.append(
                offset_ranges.toDF(*offset_index.schema.names), batch_id=batch_id
            )
        archive.merge_small_parts(rebalance_by_date)
        offset_index.merge_small_parts(lambda df: df.hint("rebalance"))

    messages = topic.stream(
        _get_or_init_start_position(
            spark, checkpoint, lambda: _resolve_start_position(topic, start)
        )
    )
    return StreamJob(messages, write_batch, checkpoint, stateful=False)


def _topic_counts_job(
    topic: Topic,
    messages: DataFrame,
    on_close: BatchWriter,
    on_reject: BatchWriter,
    table: str,
    checkpoint: str,
    spec: RankingSpec,
    delay_s: int,
) -> StreamJob:
    events = validate_lines(decode_messages(messages))
    dedup_keys = MESSAGE_ID_COLUMNS if topic.redelivers else ()
    return window_counts_job(
        events,
        on_close,
        table,
        checkpoint,
        spec,
        delay_s,
        identity=dedup_keys,
        on_reject=on_reject,
    )


def _get_advanced_offsets(
    current_offsets: dict[int, int], end_offsets: dict[int, int]
) -> dict[int, int]:
    """Return the end offsets that exceed their partition's current offset, or whose partition has none."""
    return {
        partition: end
        for partition, end in end_offsets.items()
        if end > current_offsets.get(partition, end - 1)
    }


def _require_consumer_group(topic: Topic) -> None:
    if topic.group is None:
        raise ValueError("name the consumer group")


def _resolve_start_position(topic: Topic, start: StartingOffsets) -> StartingOffsets:
    if start == COMMITTED:
        return (
            resolve_group_offsets(topic, LATEST)
            if topic.group
            else topic.pinned(LATEST)
        )
    return topic.pinned(start)


def _get_or_init_start_position(
    spark: SparkSession, checkpoint: str, resolve_start: Callable[[], StartingOffsets]
) -> StartingOffsets:
    """Return the job's starting offsets, resolving them on the first run and persisting them with the checkpoint."""
    start = Folder(spark, checkpoint).settle(
        "start-position.json", lambda: {"start": resolve_start()}
    )["start"]
    return (
        start
        if isinstance(start, str)
        else {int(partition): offset for partition, offset in start.items()}
    )
