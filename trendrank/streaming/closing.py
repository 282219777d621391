"""Count a stream's views in sliding windows and emit each window once, when it closes in event time.

A watermarked aggregation would keep a state row for every item and window in a micro-batch, and drop late views without
identifying them. Instead, each batch is pre-aggregated to one count per item and pane in a single pass, and the windows
it closes are computed with batch operators. Only the panes of open windows are retained, in a state table next to the
checkpoint. State therefore covers one window plus the delay regardless of batch size, and every late view is recorded.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.time import first_window_end_ms
from trendrank.operators.events import is_counted
from trendrank.operators.windows import (
    SPAN_COLUMNS,
    sum_overlapping_spans,
    clip_spans_before,
    clip_spans_from,
    count_windows_before,
    with_span,
)
from trendrank.session import configured
from trendrank.sinks.batch_log import BatchLog
from trendrank.sinks.quarantine import extract_rejects
from trendrank.sinks.versioned import VersionedTable
from trendrank.sources.lines import (
    line_offsets_from_splits,
    with_line_numbers,
    with_row_ids,
)
from trendrank.spec import RankingSpec
from trendrank.storage import STEP_SPARK_CONF, cached, scratch_tables
from trendrank.streaming.event_time import EndOfInput
from trendrank.streaming.job import BatchWriter, StreamJob

OPEN_PANES = "open-panes"
LATE_VIEWS_SCHEMA = "item_id BIGINT, ts_s BIGINT, views BIGINT, windows_missed BIGINT"
INITIAL_WATERMARK_MS = -(2**62)

# The batch summary is cached because it is read several times. Let AQE coalesce its partitions to fit its size.
BATCH_SPARK_CONF = STEP_SPARK_CONF | {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

logger = logging.getLogger(__name__)


def late_views_table(
    spark: SparkSession, output: str, schema: str = LATE_VIEWS_SCHEMA
) -> BatchLog:
    """Return the side output table of late-arriving views under a job's ``output``."""
    return BatchLog(spark, f"{output}/_late/views", schema)


def window_counts_job(
    events: DataFrame,
    on_close: BatchWriter,
    output: str,
    checkpoint: str,
    spec: RankingSpec,
    delay_s: int,
    keys: Sequence[str] = ("item_id",),
    identity: Sequence[str] = (),
    on_reject: BatchWriter | None = None,
) -> StreamJob:
    """Build a job that passes ``on_close`` the counts per ``keys`` of the windows each batch closes, as disjoint spans.

    A window closes once an event of any behavior is at least ``delay_s`` past its end. A view that arrives in a later
    batch still counts in its open windows, and is written to the ``late_views_table`` of ``output``.

    If ``identity`` is set, views are deduplicated on those columns; each stays in state until its last window closes.
    If ``on_reject`` is set, the events must come from ``validate_lines``, and the callback receives the rejected rows.
    These include line numbers if the input has a ``split`` column.
    """
    group_cols = list(dict.fromkeys([*keys, *identity]))

    def emit_counts(panes: DataFrame, batch_id: int) -> None:
        if identity:
            panes = (
                panes.select(*group_cols, *SPAN_COLUMNS)
                .distinct()
                .groupBy(*keys, *SPAN_COLUMNS)
                .agg(F.count("*").alias("cnt"))
            )
        on_close(sum_overlapping_spans(panes, keys, spec.slide_ms), batch_id)

    events_with_spans = with_span(events, spec.size_s, spec.slide_s)
    views = events_with_spans.withColumns(
        {name: F.when(is_counted(spec.behavior), F.col(name)) for name in SPAN_COLUMNS}
    )
    return span_counts_job(
        views,
        emit_counts,
        output,
        checkpoint,
        spec,
        delay_s,
        group_cols,
        bool(identity),
        on_reject,
    )


def span_counts_job(
    events: DataFrame,
    on_close: BatchWriter,
    output: str,
    checkpoint: str,
    spec: RankingSpec,
    delay_s: int,
    group_cols: Sequence[str] = ("item_id",),
    deduplicate: bool = False,
    on_reject: BatchWriter | None = None,
) -> StreamJob:
    """Build a job like ``window_counts_job`` for events with precomputed spans.

    Events with a null span only advance the watermark. Events with the same span and ``group_cols`` are aggregated
    into one pane with their ``cnt``. ``on_close`` receives the panes clipped to the closing windows but not summed,
    so a pane may appear in several rows.
    """
    spark = events.sparkSession
    end_of_input = EndOfInput(spark, checkpoint)
    state_schema = events.select(
        *group_cols,
        *(F.lit(0).cast("bigint").alias(name) for name in (*SPAN_COLUMNS, "cnt")),
    ).schema
    state = VersionedTable(spark, f"{checkpoint}/{OPEN_PANES}", state_schema)
    late_log = late_views_table(spark, output)
    finalizer = _WindowFinalizer(
        state, late_log, on_close, on_reject, spec, delay_s, group_cols, deduplicate
    )
    return StreamJob(
        end_of_input.follow(events),
        finalizer.advance,
        checkpoint,
        stateful=False,
        end_of_input=end_of_input,
    )


@dataclass(frozen=True)
class _WindowFinalizer:
    state: VersionedTable
    late: BatchLog
    on_close: BatchWriter
    on_reject: BatchWriter | None
    spec: RankingSpec
    delay_s: int
    view: Sequence[str]
    drops_repeats: bool

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.has_batch(batch_id):
            return
        spec = self.spec
        prev_open_from_ms = self.state.progress().get(
            "open_from_ms", INITIAL_WATERMARK_MS
        )
        with configured(batch.sparkSession, BATCH_SPARK_CONF), cached(
            self._tally(batch, prev_open_from_ms)
        ) as summary:
            batch_open_from_ms = first_window_end_ms(
                F.max("latest_s") - self.delay_s, spec.size_s, spec.slide_s
            )
            open_from_ms, missed_updates, reject_count = summary.agg(
                F.greatest(batch_open_from_ms, F.lit(prev_open_from_ms)),
                F.expr("sum(cnt * windows_missed)"),
                F.count("reject"),
            ).first()
            if reject_count:
                self._report_rejects(summary, batch_id)

            prev_state = self.state.read()
            if missed_updates:
                logger.warning(
                    "%d updates came after their windows had closed; see %s",
                    missed_updates,
                    self.late.folder.path,
                )
                self.late.append(self._late_views(summary, prev_state), batch_id)

            panes = summary.select(*prev_state.columns).unionByName(prev_state)
            panes = clip_spans_from(
                panes.filter("last_end_ms IS NOT NULL"), prev_open_from_ms
            )
            if open_from_ms > prev_open_from_ms:
                self.on_close(
                    clip_spans_before(panes, open_from_ms, spec.slide_ms), batch_id
                )
            self.state.replace(
                self._merged(clip_spans_from(panes, open_from_ms)),
                batch_id=batch_id,
                open_from_ms=open_from_ms,
            )

    def _tally(self, batch: DataFrame, open_from_ms: int) -> DataFrame:
        """Summarize a batch: view counts per pane, late view counts per second, max event time and rejected rows.

        If the input has a ``split`` column, the result also has one row per split with its line count.
        """
        is_view = F.col("first_end_ms").isNotNull()
        is_late = F.col("first_end_ms") < open_from_ms
        reject = F.col("reject") if self.on_reject else F.lit(None).cast("boolean")
        # Identical lines in a file are separate rejects, whereas redelivered messages are deduplicated.
        is_file_reject = reject["source"] == "file" if self.on_reject else F.lit(False)
        key_exprs = {
            **{
                name: F.when(is_view, F.col(name))
                for name in (*self.view, *SPAN_COLUMNS)
            },
            "late_ts_s": F.when(is_view & is_late, F.col("ts_s")),
            "reject": reject,
            "reject_id": F.when(is_file_reject, F.col("row_id")),
        }
        keyed_rows = with_row_ids(batch).withColumns(
            key_exprs | {"latest_s": F.col("ts_s")}
        )
        agg_exprs = F.count("*").alias("cnt"), F.max("latest_s").alias("latest_s")
        if "split" in batch.columns:
            keyed_rows = keyed_rows.withColumn(
                "reject_split", F.when(is_file_reject, F.col("split"))
            )
            pane_keys = [*key_exprs, "reject_split"]
            split_keys = ["file_name", "split"]
            groups = keyed_rows.groupingSets(
                [pane_keys, split_keys], *pane_keys, *split_keys
            )
            summary = groups.agg(*agg_exprs, F.max("row_id").alias("last_id"))
        else:
            summary = keyed_rows.groupBy(*key_exprs).agg(*agg_exprs)
        windows_missed = F.when(
            F.col("late_ts_s").isNotNull(),
            count_windows_before(open_from_ms, self.spec.slide_ms),
        )
        return summary.withColumn("windows_missed", windows_missed)

    def _report_rejects(self, summary: DataFrame, batch_id: int) -> None:
        if "split" not in summary.columns:
            self.on_reject(extract_rejects(summary), batch_id)
            return
        with scratch_tables(summary.sparkSession) as scratch:
            # Materialize first: a self-join of the summary would miss the cache and rescan the files.
            line_offsets = scratch.table(
                line_offsets_from_splits(
                    summary.filter("split IS NOT NULL").withColumnRenamed("cnt", "size")
                )
            )
            rejects = summary.filter("reject IS NOT NULL")
            rejects_with_positions = rejects.selectExpr(
                "reject", "reject_split AS split", "reject_id AS row_id"
            )
            self.on_reject(
                extract_rejects(
                    with_line_numbers(rejects_with_positions, line_offsets)
                ),
                batch_id,
            )

    def _late_views(self, summary: DataFrame, prev_state: DataFrame) -> DataFrame:
        late_views = summary.filter("windows_missed > 0")
        if self.drops_repeats:
            join_condition = [
                late_views[name].eqNullSafe(prev_state[name]) for name in self.view
            ]
            late_views = late_views.join(
                prev_state, join_condition, "left_anti"
            ).withColumn("cnt", F.lit(1))
        return late_views.selectExpr(
            "item_id", "late_ts_s AS ts_s", "cnt AS views", "windows_missed"
        )

    def _merged(self, panes: DataFrame) -> DataFrame:
        return panes.groupBy(*self.view, *SPAN_COLUMNS).agg(
            (F.lit(1) if self.drops_repeats else F.sum("cnt")).alias("cnt")
        )
