"""Queries over the log lines in ``action_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.analytics.feeds import audit_log_files
from trendrank.jobs.log_files import rank_files_with_sql, report_files, sql_changelog
from trendrank.operators.changelog import materialize_changelog
from trendrank.operators.events import parse_valid_events, with_event_time
from trendrank.sinks.quarantine import publish_quarantine, select_quarantine_rows
from trendrank.sinks.reports import read_reports
from trendrank.sources.lines import read_lines, write_lines
from trendrank.sources.replay import Replay
from trendrank.sources.tables import read_table
from trendrank.storage import create_scratch_dir
from trendrank.streaming import file_replay, files


def text_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line with its file name, as the jobs read them from a log directory."""
    return read_lines(spark, _write_log_folder(spark, data_dir))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed events with their source location and event time in epoch milliseconds."""
    events = parse_valid_events(_read_action_lines(spark, data_dir))
    return with_event_time(events).select(
        *events.columns, F.unix_millis("event_time").alias("event_ms")
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines and return them with their source location and rejection reason."""
    quarantine = publish_quarantine(
        select_quarantine_rows(_read_action_lines(spark, data_dir)),
        create_scratch_dir(spark, "quarantine"),
    )
    return quarantine.select("file_name", "line_no", "line_text", "reason")


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for malformed lines and out-of-order event times."""
    return audit_log_files(_read_action_lines(spark, data_dir))


def trending_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build text reports of the past hour's five most viewed items in the log files, at five-minute intervals."""
    output_dir = create_scratch_dir(spark, "report")
    report_files(spark, _write_log_folder(spark, data_dir), output_dir)
    return read_reports(spark, f"{output_dir}/reports")


def trending_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's top five with one SQL statement and return the materialized changelog."""
    output_dir = create_scratch_dir(spark, "sql")
    rank_files_with_sql(spark, _write_log_folder(spark, data_dir), output_dir)
    return materialize_changelog(sql_changelog(spark, output_dir).read().drop("label"))


def trending_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both outputs of one log file stream: final counts (``agg``) and the materialized top five (``result``)."""
    replay = Replay.of_lines(_read_action_lines(spark, data_dir))
    output_dir = create_scratch_dir(spark, "two-outputs")
    files.counts_and_ranking_job(spark, replay.inbox, output_dir).play(
        replay, finish=True
    )
    counts = files.counts_table(spark, output_dir).read()
    ranking = materialize_changelog(
        files.ranking_changelog_table(spark, output_dir).read()
    )
    combined = counts.unionByName(ranking, allowMissingColumns=True)
    return combined.select("label", "item_id", "cnt", "window_end_ms", "row_num")


def trending_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's top five with SQL over a log file stream and return the materialized changelog."""
    replay = Replay.of_lines(_read_action_lines(spark, data_dir))
    work_dir = create_scratch_dir(spark, "sql-stream")
    files.sql_ranking_job(
        spark, replay.inbox, f"{work_dir}/output", f"{work_dir}/checkpoint"
    ).play(replay, finish=True)
    return materialize_changelog(
        files.ranking_changelog_table(spark, f"{work_dir}/output").read().drop("label")
    )


def trending_file_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each file in line order and return its top five per window, excluding late views from closed windows."""
    work_dir = create_scratch_dir(spark, "file-replay")
    file_replay.replay_files(
        spark,
        _write_log_folder(spark, data_dir),
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
    )
    return file_replay.file_rankings_table(spark, f"{work_dir}/output").read()


def trending_folder_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's top five from a watched directory, restarting the job midway and flushing at the end."""
    replay = Replay.of_lines(_read_action_lines(spark, data_dir))
    work_dir = create_scratch_dir(spark, "folder-watch")
    job = files.folder_watch_job(
        spark,
        replay.inbox,
        f"{work_dir}/table",
        f"{work_dir}/quarantine",
        f"{work_dir}/checkpoint",
    )
    replay.deliver()
    job.catch_up()
    job.play(replay, finish=True)
    return files.folder_watch_ranking_table(spark, f"{work_dir}/table").read()


def load_lines_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all log files into the typed event table and summarize it by date and behavior."""
    work_dir = create_scratch_dir(spark, "load")
    files.load_job(
        spark,
        _write_log_folder(spark, data_dir),
        f"{work_dir}/table",
        f"{work_dir}/quarantine",
    ).catch_up()
    events = files.event_table(spark, f"{work_dir}/table").read()
    return events.groupBy("event_date", "behavior").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("file_name").alias("file_count"),
        F.min("ts_s").alias("first_ts_s"),
        F.max("ts_s").alias("last_ts_s"),
    )


def _read_action_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "action_lines")


def _write_log_folder(spark: SparkSession, data_dir: str) -> str:
    return write_lines(
        _read_action_lines(spark, data_dir),
        f"{create_scratch_dir(spark, 'logs')}/files",
    )
