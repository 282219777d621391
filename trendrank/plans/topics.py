"""Queries over the ``action_messages`` table, which simulates the message broker."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.analytics.feeds import audit_partitions, compute_consumer_lag
from trendrank.functions.time import midnight_s
from trendrank.jobs.log_files import rank_all_feeds
from trendrank.schemas import RANKING_SCHEMA, REPORTS_SCHEMA
from trendrank.sinks.batch_log import BatchLog
from trendrank.sources.replay import Replay
from trendrank.sources.tables import read_table
from trendrank.sources.topics import (
    EARLIEST,
    LATEST,
    RecordedTopic,
    filter_by_topic,
    position_in,
)
from trendrank.storage import create_scratch_dir
from trendrank.streaming import topics

SHOP_TOPIC = "shop-actions"
RANKING_GROUP = "consumer-group"
HANDOVER_DAY = date(2025, 10, 28)


def topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shop topic as a new consumer group and return the deduplicated messages, decoded to text lines."""
    work_dir = create_scratch_dir(spark, "lines")
    _consume(
        _read_shop_messages(spark, data_dir),
        None,
        work_dir,
        f"{work_dir}/checkpoint",
        EARLIEST,
    )
    return topics.consumed_table(spark, f"{work_dir}/table").read().drop("run_no")


def consumer_group_handover(
    spark: SparkSession, data_dir: str, day: date = HANDOVER_DAY
) -> DataFrame:
    """Return the messages stored by two successive ranking group consumers, with start and committed offsets per run.

    The first consumer sees only messages appended before ``day``. The second has its own checkpoint and resumes from
    the offsets that the first committed.
    """
    messages = _read_shop_messages(spark, data_dir)
    commits = read_table(spark, data_dir, "offset_commits")
    work_dir = create_scratch_dir(spark, "handover")
    runs = []
    for visible_messages in (
        messages.filter(F.unix_seconds("appended_at") < midnight_s(day)),
        messages,
    ):
        runs.append(
            _consume(
                visible_messages,
                commits,
                work_dir,
                f"{work_dir}/checkpoint-{len(runs)}",
                LATEST,
            )
        )
    start, committed = (
        F.element_at(F.array(*map(position_in, offsets)), F.col("run_no"))
        for offsets in zip(*runs)
    )
    offset_cols = start.alias("start_offset"), committed.alias("committed_offset")
    consumed_df = topics.consumed_table(spark, f"{work_dir}/table").read()
    return consumed_df.select(
        *topics.MESSAGE_ID_COLUMNS, "run_no", *offset_cols, "line_text"
    )


def trending_report_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-five text report for each window closed by the topic's event time."""
    topic, replay = _replay_topic(spark, data_dir)
    work_dir = create_scratch_dir(spark, "topic-report")
    topics.report_job(
        spark,
        topic,
        f"{work_dir}/table",
        f"{work_dir}/quarantine",
        f"{work_dir}/checkpoint",
        EARLIEST,
    ).play(replay)
    return BatchLog(spark, f"{work_dir}/table", REPORTS_SCHEMA).read()


def trending_resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the stopped ranking group's committed offsets and return the top five for each closed window."""
    topic, replay = _replay_topic(spark, data_dir)
    work_dir = create_scratch_dir(spark, "takeover")
    topics.takeover_job(
        spark,
        topic,
        f"{work_dir}/table",
        f"{work_dir}/quarantine",
        f"{work_dir}/checkpoint",
    ).play(replay)
    return BatchLog(spark, f"{work_dir}/table", RANKING_SCHEMA).read()


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic in broker append order and return the deduplicated valid messages."""
    messages = _read_shop_messages(spark, data_dir)
    work_dir = create_scratch_dir(spark, "archive")
    replay = Replay(messages.drop("msg_key"), "appended_at")
    topic = RecordedTopic(SHOP_TOPIC, messages, replay.stream())
    topics.archive_job(
        spark,
        topic,
        f"{work_dir}/table",
        f"{work_dir}/quarantine",
        f"{work_dir}/checkpoint",
    ).play(replay)
    return topics.archive_table(spark, f"{work_dir}/table").read().drop("event_date")


def trending_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five per window across the log files and the topic, with view counts by source."""
    lines = read_table(spark, data_dir, "action_lines")
    messages = read_table(spark, data_dir, "action_messages")
    return rank_all_feeds(
        lines, messages, SHOP_TOPIC, create_scratch_dir(spark, "all-feeds")
    )


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redeliveries, offset gaps, invalid messages and event-time lag for each partition."""
    return audit_partitions(read_table(spark, data_dir, "action_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag that each consumer group would have on restart, per partition."""
    messages = read_table(spark, data_dir, "action_messages")
    return compute_consumer_lag(messages, read_table(spark, data_dir, "offset_commits"))


def _read_shop_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_topic(read_table(spark, data_dir, "action_messages"), SHOP_TOPIC)


def _replay_topic(spark: SparkSession, data_dir: str) -> tuple[RecordedTopic, Replay]:
    messages = _read_shop_messages(spark, data_dir)
    commits = read_table(spark, data_dir, "offset_commits")
    replay = Replay.of_messages(messages)
    return (
        RecordedTopic(SHOP_TOPIC, messages, replay.stream(), RANKING_GROUP, commits),
        replay,
    )


def _consume(
    messages: DataFrame,
    commits: DataFrame | None,
    work_dir: str,
    checkpoint: str,
    uncommitted: str,
) -> tuple[dict[int, int], dict[int, int]]:
    """Consume ``messages`` in offset order and return the group's committed offsets before and after the run."""
    replay = Replay(messages.drop("msg_key"), "msg_offset")
    topic = RecordedTopic(
        SHOP_TOPIC,
        messages,
        replay.stream(),
        RANKING_GROUP,
        commits,
        f"{work_dir}/commits",
    )
    job = topics.consume_job(
        messages.sparkSession, topic, f"{work_dir}/table", checkpoint, uncommitted
    )
    start_offsets = topic.committed()
    job.play(replay)
    return start_offsets, topic.committed()
