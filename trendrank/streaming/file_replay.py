"""Rank each log file independently and in line order, matching a sequential line-by-line reader.

A view misses a window if an earlier line in its file has reached the window's end. A streaming watermark advances only
between micro-batches and is shared by all files, so this job iterates over the files itself: each step processes the
next chunk of every file and computes a watermark for each line. The result does not depend on the chunk size.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.time import first_window_end_ms, floor_div
from trendrank.operators.events import select_behavior
from trendrank.operators.joins import materialize_lookup, salted_join
from trendrank.operators.ranking import top_n_of_spans
from trendrank.operators.running import LINE_BLOCK_BITS, with_max_before
from trendrank.operators.windows import (
    SPAN_COLUMNS,
    sum_overlapping_spans,
    clip_spans_before,
    clip_spans_from,
    count_windows_before,
    with_span,
)
from trendrank.schemas import RANKING_SCHEMA
from trendrank.sinks.batch_log import BatchLog
from trendrank.sinks.ownership import claim_table
from trendrank.sinks.quarantine import (
    validate_lines,
    make_quarantine_handler,
    extract_rejects,
)
from trendrank.sinks.versioned import VersionedTable
from trendrank.sources.lines import (
    compute_line_offsets,
    read_lines_with_positions,
    with_line_numbers,
)
from trendrank.spec import DEFAULT_SPEC, RankingSpec
from trendrank.storage import Folder, cached, scratch_tables
from trendrank.streaming.closing import OPEN_PANES, late_views_table
from trendrank.streaming.event_time import END_OF_TIME_S
from trendrank.streaming.job import BatchWriter

LATE_LINES_SCHEMA = "file_name STRING, line_no BIGINT, item_id BIGINT, ts_s BIGINT, windows_missed BIGINT"

# State per unfinished file: its open panes, plus one row with ``clock_s``, the max event time seen so far.
STATE_SCHEMA = "file_name STRING, item_id BIGINT, first_end_ms BIGINT, last_end_ms BIGINT, cnt BIGINT, clock_s BIGINT"


def file_rankings_table(spark: SparkSession, output: str) -> BatchLog:
    """Return the ranking table written by ``replay_files``."""
    return BatchLog(spark, f"{output}/ranking", f"file_name STRING, {RANKING_SCHEMA}")


def replay_files(
    spark: SparkSession,
    input_dir: str,
    output: str,
    checkpoint: str,
    piece_lines: int = 1_000_000,
    spec: RankingSpec = DEFAULT_SPEC,
    strict: bool = False,
) -> None:
    """Replay each log file in line order and append each window's top items when the window closes.

    The end of a file closes all its windows. Writes ``ranking``, ``quarantine`` and the late views under ``output``.
    Given the same checkpoint and files, the job resumes after the last completed chunk, using the original chunk size.
    """
    if piece_lines < 1:
        raise ValueError(f"need piece_lines >= 1, got {piece_lines}")
    metadata = Folder(spark, checkpoint).settle(
        "replay.json", lambda: {"id": uuid.uuid4().hex, "lines": piece_lines}
    )
    claim_table(Folder(spark, output), metadata["id"])
    piece_lines = metadata["lines"]
    processor = _ChunkProcessor(
        VersionedTable(spark, f"{checkpoint}/{OPEN_PANES}", STATE_SCHEMA),
        file_rankings_table(spark, output),
        late_views_table(spark, output, LATE_LINES_SCHEMA),
        make_quarantine_handler(spark, f"{output}/quarantine", strict),
        spec,
    )
    next_chunk_id = processor.state.progress().get("piece", -1) + 1
    with scratch_tables(spark) as scratch:
        validated = scratch.table(
            validate_lines(read_lines_with_positions(spark, input_dir)).drop(
                "user_id", "category_id"
            )
        )
        lines = with_line_numbers(
            validated, materialize_lookup(compute_line_offsets(validated))
        )
        lines = lines.withColumn("piece", floor_div(F.col("line_no") - 1, piece_lines))
        chunks = scratch.table(
            lines.filter(F.col("piece") >= next_chunk_id), partition_by="piece"
        )
        scratch.drop(validated)
        (last_chunk_id,) = chunks.agg(F.coalesce(F.max("piece"), F.lit(-1))).first()
        for chunk_id in range(next_chunk_id, last_chunk_id + 1):
            processor.advance(chunks.filter(F.col("piece") == chunk_id), chunk_id)


@dataclass(frozen=True)
class _ChunkProcessor:
    state: VersionedTable
    ranking: BatchLog
    late: BatchLog
    on_reject: BatchWriter
    spec: RankingSpec

    def advance(self, lines: DataFrame, chunk_id: int) -> None:
        spec, prev_state = self.spec, self.state.read()
        self.on_reject(extract_rejects(lines), chunk_id)

        # Represent each file's earlier chunks by its saved watermark, as a synthetic event before the first line.
        prev_watermarks = prev_state.filter("clock_s IS NOT NULL").selectExpr(
            "file_name", "0L AS line_no", "clock_s AS ts_s"
        )
        events = lines.select(
            "file_name", "line_no", "is_last", "item_id", "behavior", "ts_s"
        )
        events = events.unionByName(prev_watermarks, allowMissingColumns=True)
        watermarks = events.groupBy("file_name").agg(
            F.expr(f"max(if(is_last, {END_OF_TIME_S}, ts_s)) AS clock_s")
        )

        with cached(self._tally(events)) as view_counts:
            windows_missed = count_windows_before(
                F.col("open_ms"), spec.slide_ms
            ).alias("windows_missed")
            self.late.append(
                view_counts.filter("line_no IS NOT NULL").select("*", windows_missed),
                chunk_id,
            )

            pane_keys = ["file_name", "item_id", *SPAN_COLUMNS]
            panes = clip_spans_from(view_counts, F.col("open_ms")).select(
                *pane_keys, "cnt"
            )
            panes = panes.unionByName(
                prev_state.filter("clock_s IS NULL").drop("clock_s")
            )
            panes = salted_join(
                panes.groupBy(*pane_keys).agg(F.sum("cnt").alias("cnt")),
                watermarks,
                ["file_name"],
            )
            open_from_ms = first_window_end_ms("clock_s", spec.size_s, spec.slide_s)

            closed_panes = clip_spans_before(panes, open_from_ms, spec.slide_ms).drop(
                "clock_s"
            )
            counts = sum_overlapping_spans(
                closed_panes, ["file_name", "item_id"], spec.slide_ms
            )
            self.ranking.append(
                top_n_of_spans(counts, spec.top_n, spec.slide_ms, ["file_name"]),
                chunk_id,
            )

            active_watermarks = watermarks.filter(F.col("clock_s") < END_OF_TIME_S)
            self.state.replace(
                clip_spans_from(panes, open_from_ms)
                .drop("clock_s")
                .unionByName(active_watermarks, True),
                piece=chunk_id,
            )

    def _tally(self, events: DataFrame) -> DataFrame:
        """Count views per file, item and pane. A late view gets its own row with ``open_ms``, its first open window."""
        spec = self.spec
        watermarked = with_max_before(
            events, "ts_s", "line_no", "watermark_s", LINE_BLOCK_BITS, ["file_name"]
        )
        views = with_span(
            select_behavior(watermarked, spec.behavior), spec.size_s, spec.slide_s
        )
        views = views.withColumn(
            "open_ms", first_window_end_ms("watermark_s", spec.size_s, spec.slide_s)
        )
        is_late = F.col("first_end_ms") < F.col("open_ms")
        late_cols = (
            F.when(is_late, F.col(name)).alias(name)
            for name in ("line_no", "ts_s", "open_ms")
        )
        return views.groupBy("file_name", "item_id", *SPAN_COLUMNS, *late_cols).agg(
            F.count("*").alias("cnt")
        )
