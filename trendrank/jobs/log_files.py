"""Jobs that rank items from log files. Every line is validated, regardless of its behavior value.

Invalid lines are written to ``output/quarantine`` with their file and line number. In strict mode, the job then fails
before publishing any other output.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.operators.changelog import compute_changelog, materialize_changelog
from trendrank.operators.events import select_behavior, parse_valid_events
from trendrank.operators.ranking import format_reports, top_items, top_n_of_spans
from trendrank.operators.sql import RANK_EVENTS_SQL, create_events_view, run_sql
from trendrank.operators.windows import sum_overlapping_spans, aggregate_panes
from trendrank.schemas import RANKING_CHANGELOG_SCHEMA, RESULT_LABEL
from trendrank.sinks.batch_log import BatchLog
from trendrank.sinks.console import print_changes, print_reports
from trendrank.sinks.output import with_label, publish_table
from trendrank.sinks.quarantine import (
    validate_lines,
    extract_numbered_rejects,
    publish_quarantine,
    select_quarantine_rows,
)
from trendrank.sinks.reports import write_reports
from trendrank.sources.lines import read_lines_with_positions
from trendrank.sources.topics import decode_messages, filter_by_topic
from trendrank.spec import DEFAULT_SPEC, RankingSpec
from trendrank.storage import scratch_tables


def report_files(
    spark: SparkSession,
    input_dir: str,
    output: str,
    spec: RankingSpec = DEFAULT_SPEC,
    zone: str = "UTC",
    strict: bool = False,
    console: bool = False,
) -> None:
    """Write a text report of each window's top items to ``output/reports``, or to the console."""
    with _parse_and_quarantine(spark, input_dir, output, strict) as events:
        reports = format_reports(top_items(events, spec), zone)
        if console:
            print_reports(reports)
        else:
            write_reports(reports, f"{output}/reports")


def sql_changelog(spark: SparkSession, output: str) -> BatchLog:
    """Return the changelog written by ``rank_files_with_sql``, which has one batch per run."""
    return BatchLog(
        spark, f"{output}/{RESULT_LABEL}", f"label STRING, {RANKING_CHANGELOG_SCHEMA}"
    )


def rank_files_with_sql(
    spark: SparkSession,
    input_dir: str,
    output: str,
    spec: RankingSpec = DEFAULT_SPEC,
    strict: bool = False,
    console: bool = False,
) -> None:
    """Rank items from log files with one SQL query and append changes since the last run as add and retract rows."""
    with _parse_and_quarantine(spark, input_dir, output, strict) as events:
        changelog = sql_changelog(spark, output)
        batch_id = max(changelog.batch_ids(), default=-1) + 1
        create_events_view(events)
        changes = compute_changelog(
            materialize_changelog(changelog.read().drop("label")),
            run_sql(spark, RANK_EVENTS_SQL, spec),
        )
        changelog.append(with_label(changes, RESULT_LABEL), batch_id)
    if console:
        print_changes(changelog.read([batch_id]))


def rank_all_feeds(
    lines: DataFrame,
    messages: DataFrame,
    topic: str,
    output: str,
    spec: RankingSpec = DEFAULT_SPEC,
    strict: bool = False,
) -> DataFrame:
    """Rank items over the union of log lines and one topic's messages, with counts broken down by source.

    Redelivered messages are deduplicated. Returns the table written to ``output/ranking``.
    """
    message_lines = decode_messages(filter_by_topic(messages, topic))
    rejected = select_quarantine_rows(lines).unionByName(
        select_quarantine_rows(message_lines).distinct()
    )
    publish_quarantine(rejected, f"{output}/quarantine", strict)

    file_events = select_behavior(parse_valid_events(lines), spec.behavior).select(
        "item_id", "ts_s"
    )
    topic_events = select_behavior(parse_valid_events(message_lines), spec.behavior)
    topic_events = topic_events.select(
        "item_id", "ts_s", "partition_no", "msg_offset"
    ).distinct()
    events = file_events.unionByName(topic_events, allowMissingColumns=True)

    panes = aggregate_panes(
        events, ["item_id"], spec, cnt=F.count("*"), topic_cnt=F.count("msg_offset")
    )
    ranking = top_n_of_spans(
        sum_overlapping_spans(panes, ["item_id"], spec.slide_ms),
        spec.top_n,
        spec.slide_ms,
    )
    file_cnt = (F.col("cnt") - F.col("topic_cnt")).alias("file_cnt")
    ranking = ranking.select(
        "item_id", "window_end_ms", "cnt", "row_num", file_cnt, "topic_cnt"
    )
    return publish_table(ranking, f"{output}/ranking")


@contextmanager
def _parse_and_quarantine(
    spark: SparkSession, input_dir: str, output: str, strict: bool
) -> Iterator[DataFrame]:
    """Parse the files in one pass, quarantine invalid lines, and yield events that are readable until context exit."""
    with scratch_tables(spark) as scratch:
        validated = scratch.table(
            validate_lines(read_lines_with_positions(spark, input_dir)).drop(
                "user_id", "category_id"
            )
        )
        publish_quarantine(
            extract_numbered_rejects(validated), f"{output}/quarantine", strict
        )
        yield validated.select("item_id", "behavior", "ts_s")
