"""Streaming jobs over a directory of log files. Every line is validated, regardless of its behavior."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.time import utc_date
from trendrank.operators.changelog import as_additions
from trendrank.operators.events import parse_valid_events, with_event_time
from trendrank.operators.ranking import top_n_of_spans
from trendrank.operators.sql import (
    COUNT_STREAM_SQL,
    PANES_VIEW,
    RANK_COUNTS_SQL,
    STREAM_SPANS_SQL,
    create_counts_view,
    create_events_view,
    run_sql,
)
from trendrank.operators.windows import explode_windows
from trendrank.schemas import (
    COUNTS_SCHEMA,
    COUNTS_LABEL,
    EVENTS_SCHEMA,
    RANKING_SCHEMA,
    RANKING_CHANGELOG_SCHEMA,
    RESULT_LABEL,
)
from trendrank.sinks.batch_log import BatchLog
from trendrank.sinks.console import print_changes, print_rows
from trendrank.sinks.output import with_label
from trendrank.sinks.quarantine import (
    validate_lines,
    extract_numbered_rejects,
    select_quarantine_rows,
    make_quarantine_handler,
    extract_rejects,
)
from trendrank.sources.lines import stream_lines, with_row_ids
from trendrank.spec import DEFAULT_SPEC, RankingSpec
from trendrank.storage import cached
from trendrank.streaming.closing import window_counts_job, span_counts_job
from trendrank.streaming.event_time import EndOfInput
from trendrank.streaming.job import StreamJob


def counts_table(spark: SparkSession, output: str) -> BatchLog:
    """Return the table of final counts written by ``counts_and_ranking_job``."""
    return BatchLog(spark, f"{output}/{COUNTS_LABEL}", f"label STRING, {COUNTS_SCHEMA}")


def ranking_changelog_table(spark: SparkSession, output: str) -> BatchLog:
    """Return the ranking changelog written by ``counts_and_ranking_job`` and ``sql_ranking_job``."""
    return BatchLog(
        spark, f"{output}/{RESULT_LABEL}", f"label STRING, {RANKING_CHANGELOG_SCHEMA}"
    )


def counts_and_ranking_job(
    spark: SparkSession,
    input_dir: str,
    output: str,
    spec: RankingSpec = DEFAULT_SPEC,
    strict: bool = False,
    console: bool = False,
    delay_s: int = 0,
    line_numbers: bool = False,
) -> StreamJob:
    """Stream log files into two outputs: each window's final counts, and a changelog of its top items.

    Writes ``agg``, ``result``, ``quarantine``, the late views and the checkpoint under ``output``. Files available at
    the same time are counted in one batch, so they may overlap in event time and be of any size. A window is ranked
    once its counts are final, so the changelog needs no retractions. ``finish`` closes the remaining open windows.

    If ``line_numbers`` is set, invalid lines are quarantined with line numbers, at the cost of an extra step per batch.
    """
    counts_log = counts_table(spark, output)
    result_log = ranking_changelog_table(spark, output)

    def write_batch(closed_spans: DataFrame, batch_id: int) -> None:
        counts_log.append(
            with_label(explode_windows(closed_spans, spec.slide_ms), COUNTS_LABEL),
            batch_id,
        )
        counts = counts_table(closed_spans.sparkSession, output).read([batch_id])
        _append_sql_ranking(counts, result_log, batch_id, spec)
        if console:
            print_rows(counts.orderBy("window_end_ms", "item_id"))
            print_changes(result_log.read([batch_id]))

    events = validate_lines(stream_lines(spark, input_dir, with_split=line_numbers))
    on_reject = make_quarantine_handler(spark, f"{output}/quarantine", strict)
    return window_counts_job(
        events,
        write_batch,
        output,
        f"{output}/_checkpoint",
        spec,
        delay_s,
        on_reject=on_reject,
    )


def sql_ranking_job(
    spark: SparkSession,
    input_dir: str,
    output: str,
    checkpoint: str,
    spec: RankingSpec = DEFAULT_SPEC,
    strict: bool = False,
    console: bool = False,
    delay_s: int = 0,
) -> StreamJob:
    """Count and rank a stream of log files in SQL, appending to a changelog as windows close.

    Writes ``result``, ``quarantine`` and the late views under ``output``. The stream is registered as the view
    ``item_events``. Only the panes of open windows are kept in state, so earlier files and changes are never reread.
    ``finish`` closes the remaining open windows.
    """
    lines = stream_lines(spark, input_dir)
    result_log = ranking_changelog_table(spark, output)
    on_reject = make_quarantine_handler(spark, f"{output}/quarantine", strict)
    create_events_view(parse_valid_events(lines))

    # Union events and rejects into one stream so that a single checkpoint covers both.
    rejects = select_quarantine_rows(lines).select(F.struct("*").alias("reject"))
    rows = run_sql(spark, STREAM_SPANS_SQL, spec).unionByName(
        rejects, allowMissingColumns=True
    )

    def write_batch(panes: DataFrame, batch_id: int) -> None:
        panes.createOrReplaceTempView(PANES_VIEW)
        _append_sql_ranking(
            run_sql(panes.sparkSession, COUNT_STREAM_SQL, spec),
            result_log,
            batch_id,
            spec,
        )
        if console:
            print_changes(result_log.read([batch_id]))

    return span_counts_job(
        rows, write_batch, output, checkpoint, spec, delay_s, on_reject=on_reject
    )


def _append_sql_ranking(
    counts: DataFrame, changelog: BatchLog, batch_id: int, spec: RankingSpec
) -> None:
    create_counts_view(counts)
    changelog.append(
        with_label(
            as_additions(run_sql(counts.sparkSession, RANK_COUNTS_SQL, spec)),
            RESULT_LABEL,
        ),
        batch_id,
    )


def folder_watch_ranking_table(spark: SparkSession, table: str) -> BatchLog:
    """Return the ranking table written by ``folder_watch_job``."""
    return BatchLog(spark, table, f"{RANKING_SCHEMA}, flushed BOOLEAN")


def folder_watch_job(
    spark: SparkSession,
    input_dir: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    spec: RankingSpec = DEFAULT_SPEC,
    strict: bool = False,
    delay_s: int = 0,
    line_numbers: bool = False,
) -> StreamJob:
    """Watch a directory for log files and append each window's top items when it closes.

    A view that arrives after the batch that closed one of its windows is written to the table's late views. Files
    that overlap in event time but arrive separately therefore need a ``delay_s`` that covers the overlap.

    ``finish`` closes the remaining open windows. Their rows are marked ``flushed``: event time never reached their
    end, so they may cover only part of a window. See ``counts_and_ranking_job`` for ``line_numbers``.
    """
    end_of_input = EndOfInput(spark, checkpoint)
    ranking_log = folder_watch_ranking_table(spark, table)

    def write_batch(closed_spans: DataFrame, batch_id: int) -> None:
        top_items = top_n_of_spans(closed_spans, spec.top_n, spec.slide_ms)
        # End of input is declared only after all windows closed by event time are written, so later rows are flushed.
        ranking_log.append(
            top_items.withColumn("flushed", F.lit(end_of_input.is_declared())), batch_id
        )

    events = validate_lines(stream_lines(spark, input_dir, with_split=line_numbers))
    on_reject = make_quarantine_handler(spark, quarantine, strict)
    return window_counts_job(
        events, write_batch, table, checkpoint, spec, delay_s, on_reject=on_reject
    )


def event_table(spark: SparkSession, table: str) -> BatchLog:
    """Return the event table written by ``load_job``."""
    return BatchLog(
        spark,
        table,
        f"{EVENTS_SCHEMA}, event_time TIMESTAMP, file_name STRING, event_date DATE",
        ["event_date"],
    )


def load_job(
    spark: SparkSession,
    input_dir: str,
    table: str,
    quarantine: str,
    max_files: int | None = None,
) -> StreamJob:
    """Load log files into a typed event table partitioned by UTC event date, so that they are parsed only once.

    The table's checkpoint tracks loaded files, so later runs read only new ones. Loads are append-only: late lines are
    added to their date partition without rewriting existing rows. Invalid lines are quarantined with line numbers.
    """
    events_log = event_table(spark, table)
    on_reject = make_quarantine_handler(spark, quarantine)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(validate_lines(with_row_ids(lines))) as validated:
            on_reject(extract_numbered_rejects(validated), batch_id)
            events = with_event_time(validated.filter("reject IS NULL"))
            events_log.append(
                events.withColumn("event_date", utc_date("ts_s")), batch_id
            )

    source = stream_lines(spark, input_dir, max_files, with_split=True)
    return StreamJob(source, write_batch, f"{table}/_checkpoint", stateful=False)
