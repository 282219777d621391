"""Health checks on the raw feeds: log files, topic partitions and consumer groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendrank.operators.events import with_valid_ts
from trendrank.operators.joins import materialize_lookup
from trendrank.operators.running import LINE_BLOCK_BITS, with_max_before
from trendrank.sources.topics import decode_messages, latest_commits

PARTITION_KEYS = ["topic", "partition_no"]


def audit_log_files(lines: DataFrame) -> DataFrame:
    """Summarize unparseable lines and out-of-order timestamps for each log file."""
    timestamped = with_valid_ts(lines).select("file_name", "line_no", "ts_s")
    with_running_max = with_max_before(
        timestamped, "ts_s", "line_no", "latest_ts_s", LINE_BLOCK_BITS, ["file_name"]
    )
    is_invalid = F.col("ts_s").isNull()
    lag_s = F.col("latest_ts_s") - F.col("ts_s")
    return with_running_max.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_invalid).alias("invalid_lines"),
        F.min(F.when(is_invalid, F.col("line_no"))).alias("first_invalid_line"),
        F.count_if(lag_s > 0).alias("out_of_order_lines"),
        F.greatest(F.max(lag_s), F.lit(0)).alias("max_lag_s"),
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Summarize each partition's redeliveries, offset gaps, invalid messages and event-time lag behind its topic."""
    deliveries = with_valid_ts(decode_messages(messages))
    deduplicated = deliveries.groupBy(*PARTITION_KEYS, "msg_offset").agg(
        F.count("*").alias("copies"), F.max("ts_s").alias("ts_s")
    )
    partition_stats = deduplicated.groupBy(*PARTITION_KEYS).agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("message_count"),
        F.count_if(F.col("ts_s").isNull()).alias("invalid_messages"),
        (F.max("msg_offset") - F.min("msg_offset") - (F.count("*") - 1)).alias(
            "missing_offsets"
        ),
        F.max("ts_s").alias("max_ts_s"),
    )
    return partition_stats.withColumn(
        "behind_s",
        F.max("max_ts_s").over(Window.partitionBy("topic")) - F.col("max_ts_s"),
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the backlog on restart per consumer group and partition: unread message count and oldest append time."""
    committed_offsets = latest_commits(commits)
    unread = messages.join(
        materialize_lookup(committed_offsets), PARTITION_KEYS
    ).filter(F.col("msg_offset") >= F.col("next_offset"))
    backlog = unread.groupBy("group_name", *PARTITION_KEYS).agg(
        F.count_distinct("msg_offset").alias("unread_messages"),
        F.unix_millis(F.min("appended_at")).alias("oldest_unread_ms"),
    )
    return committed_offsets.join(
        backlog, ["group_name", *PARTITION_KEYS], "left"
    ).fillna(0, ["unread_messages"])
