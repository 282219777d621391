"""Schemas and readers for the shop's Parquet tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

ACTIONS = (
    "action_id BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts_s BIGINT, "
    "received_at TIMESTAMP"
)

SCHEMAS = {
    "shop_actions": ACTIONS,
    "referral_actions": ACTIONS,
    "action_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "action_messages": (
        "topic STRING, partition_no BIGINT, msg_offset BIGINT, appended_at TIMESTAMP, msg_key BINARY, msg_value BINARY"
    ),
    "offset_commits": (
        "group_name STRING, topic STRING, partition_no BIGINT, next_offset BIGINT, committed_at TIMESTAMP"
    ),
    "board_settings": "board_id BIGINT, key_field STRING, behavior STRING, size_s BIGINT, slide_s BIGINT, top_n INT",
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
}

# By default, Spark skips files more than a week older than the newest, but late-arriving files must still be read.
UNLIMITED_FILE_AGE = "36500d"


def folder_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Return a stream reader for all files under a folder, with at most ``max_files`` files per micro-batch."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files with the schema of ``table_name``. Timestamps stored without a time zone are read as UTC."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(str(path))


def stream_parquet(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``, using the schema of ``table_name``."""
    return folder_stream_reader(spark).schema(SCHEMAS[table_name]).parquet(str(folder))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``shop_actions`` table from ``data_dir``."""
    return read_table(spark, data_dir, "shop_actions")
