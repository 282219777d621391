"""Command-line interface: ``python -m trendrank COMMAND ...``. Options are derived from each job's parameters."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from trendrank.jobs import (
    boards,
    count_history,
    count_table,
    event_table,
    log_files,
    ranking_table,
    ring_review,
)
from trendrank.plans.catalog import QUERIES
from trendrank.session import build_session
from trendrank.sinks.output import publish_table
from trendrank.sinks.versioned import list_superseded_folders
from trendrank.sources.lines import read_lines
from trendrank.sources.tables import read_parquet, stream_parquet
from trendrank.sources.topics import (
    COMMITTED,
    EARLIEST,
    LATEST,
    KafkaTopic,
    RecordedTopic,
    StartingOffsets,
    Topic,
)
from trendrank.spec import RankingSpec
from trendrank.streaming import (
    file_replay,
    files,
    serving,
    sessions,
    signals,
    topics,
    windows,
)
from trendrank.streaming.job import StreamJob


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query over a folder of tables, and publish its result or show its first rows."""
    result = QUERIES[name](spark, data_dir)
    if output:
        publish_table(result, output)
    else:
        result.show(truncate=False)


def list_superseded(spark: SparkSession, table: str) -> None:
    """Print the folders of a versioned table that contain no current rows and can be deleted."""
    for path in list_superseded_folders(spark, table):
        print(path)


COMMANDS: dict[str, Callable] = {
    "report": log_files.report_files,
    "sql": log_files.rank_files_with_sql,
    "table": files.counts_and_ranking_job,
    "sql-stream": files.sql_ranking_job,
    "replay": file_replay.replay_files,
    "topic-report": topics.report_job,
    "watch": files.folder_watch_job,
    "load": files.load_job,
    "take-over": topics.takeover_job,
    "consume": topics.consume_job,
    "archive": topics.archive_job,
    "all-feeds": log_files.rank_all_feeds,
    "boards": boards.publish_boards,
    "rings": ring_review.publish_rings,
    "load-actions": event_table.load_actions,
    "compact": event_table.compact,
    "merge-counts": count_table.merge_load,
    "publish-rankings": ranking_table.publish_rankings,
    "backfill": ranking_table.backfill,
    "write-history": count_history.write_history,
    "downsample-history": count_history.downsample_history,
    "counts": windows.counts_job,
    "ranking": windows.ranking_job,
    "dedup-ranking": windows.deduplicated_ranking_job,
    "category-audience": windows.category_audience_job,
    "leader-changes": signals.leader_changes_job,
    "alerts": signals.threshold_alerts_job,
    "purchases": signals.purchase_attribution_job,
    "sessions": sessions.sessions_job,
    "live-ranking": serving.live_ranking_job,
    "category-leaderboard": serving.category_leaderboard_job,
    "item-totals": serving.item_totals_job,
    "query": run_query,
    "superseded": list_superseded,
}

DEFAULT_RUN_MODES = {"table": "finish", "load": "catch-up"}

# Readers for the DataFrame parameters that are passed as paths on the command line.
INPUT_READERS = {
    "actions": lambda spark, path: read_parquet(spark, path, "shop_actions"),
    "events": lambda spark, path: stream_parquet(spark, path, "shop_actions"),
    "messages": lambda spark, path: read_parquet(spark, path, "action_messages"),
    "settings": lambda spark, path: read_parquet(spark, path, "board_settings"),
    "lines": read_lines,
}

HELP = {
    "actions": "Parquet table of typed actions",
    "events": "folder in which Parquet files of typed actions appear",
    "messages": "Parquet table of recorded messages",
    "settings": "Parquet table of board settings",
    "lines": "log file, or folder of log files",
    "input_dir": "folder of log files",
    "output": "folder for the job's results",
    "table": "folder of the table that the job keeps",
    "quarantine": "folder for invalid lines and messages",
    "checkpoint": "folder for the job's progress; give the same one to resume",
    "strict": "fail on an invalid line",
    "line_numbers": "give invalid lines their line numbers, which takes a further step per batch",
    "console": "print the results",
    "zone": "time zone of the reports",
    "delay_s": "seconds of event time to wait for stragglers",
    "max_files": "most files to take in one micro-batch",
    "start": 'committed (by the group), earliest, latest, or first offsets by partition such as {"0": 120, "1": 88}',
    "uncommitted": "where partitions without a commit start",
    "topic": "name of the topic",
    "changelog": "folder for the add and retract rows",
    "threshold": "count at which an item raises an alert",
    "piece_lines": "lines of each file to take at a time, fixed by the first run",
    "rows_per_file": "rows wanted in a file",
    "min_marks": "fewest pairs of item and hour that an account must have viewed",
    "min_percent": "percentage of those that two linked accounts share",
    "load_date": "date that names the load, as YYYY-MM-DD",
    "first_date": "first UTC date to recompute, as YYYY-MM-DD",
    "last_date": "last UTC date to recompute",
    "hourly_before": "fold earlier UTC dates into hours, as YYYY-MM-DD",
    "daily_before": "fold earlier UTC dates into days",
    "name": "the query to run",
    "data_dir": "folder of the shop's Parquet tables",
    "behavior": "the behavior to count",
    "size_s": "window length in seconds",
    "slide_s": "seconds between windows",
    "top_n": "places per window",
}
CHOICES = {"uncommitted": [LATEST, EARLIEST], "name": list(QUERIES)}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(f"trendrank {args.command}")
    job = COMMANDS[args.command]
    try:
        result = job(
            **{
                name: _resolve_argument(spark, args, p)
                for name, p in inspect.signature(job).parameters.items()
            }
        )
        if isinstance(result, StreamJob):
            _run_stream(result, args)
    except ValueError as exc:
        raise SystemExit(f"trendrank {args.command}: {exc}") from exc


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trendrank", description="Find trending items in clickstream data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        signature = inspect.signature(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in signature.parameters.values():
            _add_options(subparser, parameter)
        if signature.return_annotation is StreamJob:
            _add_run_options(subparser, DEFAULT_RUN_MODES.get(name, "forever"))
    return parser


def start_position(text: str) -> StartingOffsets:
    if text in (COMMITTED, EARLIEST, LATEST):
        return text
    return {
        int(partition): int(offset) for partition, offset in json.loads(text).items()
    }


TYPE_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    date: date.fromisoformat,
    StartingOffsets: start_position,
}


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    annotation = parameter.annotation
    flag = f"--{name.replace('_', '-')}"
    help_text = HELP.get(name, "")
    if annotation is RankingSpec:
        for spec_parameter in inspect.signature(RankingSpec).parameters.values():
            _add_options(parser, spec_parameter)
    elif annotation is Topic:
        parser.add_argument("--topic", required=True, help=HELP["topic"])
        parser.add_argument("--group", help="consumer group")
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--brokers", help="Kafka brokers as host:port,...")
        source_group.add_argument(
            "--recorded",
            help="folder in which Parquet files of recorded messages appear",
        )
        parser.add_argument(
            "--commits",
            help="Parquet table of the groups' commits, for recorded messages",
        )
        parser.add_argument(
            "--source-option",
            nargs=2,
            action="append",
            default=[],
            metavar=("KEY", "VALUE"),
            help="for Kafka",
        )
    elif annotation is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif annotation is not SparkSession:
        required = parameter.default is parameter.empty
        if not required and parameter.default is not None:
            help_text += " (default: %(default)s)"
        type_parser = str if name in INPUT_READERS else TYPE_PARSERS[annotation]
        parser.add_argument(
            flag,
            type=type_parser,
            choices=CHOICES.get(name),
            required=required,
            default=parameter.default,
            help=help_text,
        )


def _add_run_options(parser: argparse.ArgumentParser, default_mode: str) -> None:
    help_text = "keep running, stop once caught up, or take the input as complete (default: %(default)s)"
    parser.add_argument(
        "--run",
        choices=["forever", "catch-up", "finish"],
        default=default_mode,
        help=help_text,
    )
    parser.add_argument(
        "--every-s",
        type=int,
        default=0,
        help="least seconds between micro-batches while running",
    )


def _run_stream(job: StreamJob, args: argparse.Namespace) -> None:
    if args.run == "finish":
        job.finish()
    elif args.run == "catch-up":
        job.catch_up()
    else:
        job.run(processingTime=f"{args.every_s} seconds")


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, parameter: inspect.Parameter
) -> object:
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is RankingSpec:
        return RankingSpec(
            **{field.name: getattr(args, field.name) for field in fields(RankingSpec)}
        )
    if parameter.annotation is Topic:
        if args.brokers:
            return KafkaTopic(
                spark, args.brokers, args.topic, args.group, dict(args.source_option)
            )
        commits = (
            read_parquet(spark, args.commits, "offset_commits")
            if args.commits
            else None
        )
        return RecordedTopic.in_folder(
            spark, args.recorded, args.topic, args.group, commits
        )
    value = getattr(args, parameter.name)
    return (
        INPUT_READERS[parameter.name](spark, value)
        if parameter.name in INPUT_READERS
        else value
    )
