"""A table of actions with hourly incremental loads and periodic small-file compaction."""

import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.time import HOUR_S, floor_to, utc_date
from trendrank.sinks.output import rebalance_for_write
from trendrank.sinks.versioned import Part, VersionedTable
from trendrank.sources.tables import SCHEMAS

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def action_table(spark: SparkSession, table: str) -> VersionedTable:
    """Return the table of full action records, partitioned by UTC event date (null if the timestamp is missing)."""
    return VersionedTable(
        spark, table, f"{SCHEMAS['shop_actions']}, event_date DATE", "event_date"
    )


def load_actions(actions: DataFrame, table: str) -> None:
    """Append actions to the table as one load per UTC arrival hour, skipping hours that are already loaded.

    The input must contain complete hours. A backlog is written in one pass, but each load has its own files and is
    committed atomically.
    """
    target = action_table(actions.sparkSession, table)
    partition_columns = ["load_s", "event_date"]
    staging_dir = target.folder.staging()
    loads = actions.withColumns(
        {"load_s": _load_hour_s(), "event_date": utc_date("ts_s")}
    )
    rebalance_for_write(
        loads.select(*target.schema.names, "load_s"), partition_columns
    ).write.parquet(staging_dir.path, partitionBy=partition_columns)

    committed_loads = target.progress()
    load_names = (f"load_s={hour}" for hour in staging_dir.values_of("load_s"))
    target.adopt(
        {name: staging_dir / name for name in load_names if name not in committed_loads}
    )
    staging_dir.remove()


def compact(spark: SparkSession, table: str, rows_per_file: int = 1_000_000) -> None:
    """Compact the date partitions that have more files than their row count requires, superseding the old files.

    The files are replaced atomically, so readers always see each row exactly once, concurrent loads are preserved,
    and an interrupted compaction leaves the table unchanged.
    """
    if rows_per_file < 1:
        raise ValueError(f"need rows_per_file >= 1, got {rows_per_file}")
    target = action_table(spark, table)
    parts = target.parts()
    file_counts = _count_files(parts)
    row_counts = (
        target.read_parts([part for part in parts if file_counts[part.partition] > 1])
        .groupBy(_partition_value())
        .count()
    )
    new_file_counts = {
        date: math.ceil(n_rows / rows_per_file) for date, n_rows in row_counts.collect()
    }
    new_file_counts = {
        date: count
        for date, count in new_file_counts.items()
        if count < file_counts[date]
    }

    def repartition_by_file(df: DataFrame) -> DataFrame:
        first_file_ids = dict(
            zip(new_file_counts, accumulate(new_file_counts.values(), initial=0))
        )
        file_id = _lookup_by_partition(first_file_ids) + F.pmod(
            F.xxhash64("action_id"), _lookup_by_partition(new_file_counts)
        )
        return df.repartitionById(sum(new_file_counts.values()), file_id.cast("int"))

    target.rewrite(
        [part for part in parts if part.partition in new_file_counts],
        repartition_by_file,
    )


def describe_dates(spark: SparkSession, table: str) -> DataFrame:
    """Return each date partition's event time range and its counts of rows, distinct actions, loads and live files."""
    source = action_table(spark, table)
    parts = source.parts()
    by_date = source.read_parts(parts).groupBy("event_date")
    return by_date.agg(
        F.count("*").alias("event_count"),
        F.count_distinct("action_id").alias("action_count"),
        F.count_distinct(_load_hour_s()).alias("load_count"),
        F.min("ts_s").alias("first_ts_s"),
        F.max("ts_s").alias("last_ts_s"),
    ).withColumn("file_count", _lookup_by_partition(_count_files(parts)))


def _load_hour_s() -> Column:
    return floor_to(F.unix_seconds("received_at"), HOUR_S)


def _partition_value() -> Column:
    return F.coalesce(F.col("event_date").cast("string"), F.lit(NULL_PARTITION))


def _lookup_by_partition(values_by_partition: dict[str, int]) -> Column:
    entries = ",".join(f"{date}:{value}" for date, value in values_by_partition.items())
    return F.str_to_map(F.lit(entries)).cast("map<string, bigint>")[_partition_value()]


def _count_files(parts: list[Part]) -> Counter:
    file_counts = Counter()
    for part in parts:
        file_counts[part.partition] += part.files
    return file_counts
