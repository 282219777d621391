"""A table of window counts, updated incrementally by merging daily loads."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.time import utc_date, utc_date_of_ms
from trendrank.operators.events import select_behavior
from trendrank.operators.windows import window_counts, with_span
from trendrank.sinks.versioned import VersionedTable
from trendrank.spec import DEFAULT_SPEC, RankingSpec
from trendrank.storage import Folder, create_scratch_dir

ROWS_PER_TASK = 1_000_000


def count_table(spark: SparkSession, table: str) -> VersionedTable:
    """Return the table of counts, each with its first and last load date, partitioned by UTC window end date."""
    schema = "item_id BIGINT, window_end_ms BIGINT, cnt BIGINT, first_load DATE, last_load DATE, window_date DATE"
    return VersionedTable(spark, table, schema, "window_date")


def merge_load(
    actions: DataFrame, table: str, load_date: date, spec: RankingSpec = DEFAULT_SPEC
) -> None:
    """Merge one load of actions into the stored counts, skipping it if that load date has already been merged.

    Only the affected date partitions are read and rewritten, in one atomic commit. Counts compress so well that file
    size is a poor estimate of memory use, so the number of tasks is based on the row count.
    """
    target = count_table(actions.sparkSession, table)
    merged_loads = target.progress().get("loads", [])
    if load_date.isoformat() in merged_loads:
        return

    spans = with_span(
        select_behavior(actions, spec.behavior), spec.size_s, spec.slide_s
    )
    span_dates = F.sequence(
        *[F.unix_date(utc_date_of_ms(end)) for end in ("first_end_ms", "last_end_ms")]
    )
    days = spans.select(F.explode(span_dates).alias("day"))
    affected_dates = target.partitions_of(
        days.select(F.date_from_unix_date("day").alias("window_date"))
    )

    new_counts = window_counts(actions, spec).withColumns(
        {
            "first_load": F.lit(load_date),
            "last_load": F.lit(load_date),
            "window_date": utc_date_of_ms("window_end_ms"),
        }
    )
    existing_counts = target.read(affected_dates)
    max_rows = existing_counts.count() + spans.count() * math.ceil(
        spec.size_s / spec.slide_s
    )
    n_tasks = max(
        math.ceil(max_rows / ROWS_PER_TASK),
        actions.sparkSession.sparkContext.defaultParallelism,
    )
    merged = (
        new_counts.unionByName(existing_counts)
        # Hot items cause no skew: an item has at most two rows per window, however often it is viewed.
        .repartition(n_tasks, "window_date", "item_id")
        .groupBy("window_date", "window_end_ms", "item_id")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
    )
    target.replace(merged, affected_dates, loads=[*merged_loads, load_date.isoformat()])


def merge_daily_loads(
    actions: DataFrame, table: str, spec: RankingSpec = DEFAULT_SPEC
) -> None:
    """Merge a backlog of actions as one load per UTC arrival date, oldest first. The backlog is scanned once."""
    spark = actions.sparkSession
    views = select_behavior(actions, spec.behavior)
    views = views.select(
        "item_id",
        "behavior",
        "ts_s",
        utc_date(F.unix_seconds("received_at")).alias("load_date"),
    )
    staging_dir = Folder(spark, create_scratch_dir(spark, "loads")) / "data"
    views.write.partitionBy("load_date").parquet(staging_dir.path)
    reader = spark.read.schema(views.drop("load_date").schema)
    for day in staging_dir.values_of("load_date"):
        merge_load(
            reader.parquet((staging_dir / f"load_date={day}").path),
            table,
            date.fromisoformat(day),
            spec,
        )
