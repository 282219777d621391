"""Queries for late-arriving data: events dropped by a watermark, and stored tables updated to include them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.analytics import lateness
from trendrank.functions.time import midnight_s
from trendrank.jobs.count_history import (
    downsample_history,
    history_table,
    write_history,
)
from trendrank.jobs.count_table import count_table, merge_daily_loads
from trendrank.jobs.event_table import compact, describe_dates, load_actions
from trendrank.jobs.ranking_table import backfill, publish_rankings, ranking_table
from trendrank.sinks.output import publish_table
from trendrank.sources.tables import read_actions
from trendrank.storage import create_scratch_dir


def ascending_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every watermark advance in arrival order, across actions of all behaviors."""
    return lateness.find_watermark_advances(read_actions(spark, data_dir))


def window_close_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's close time and late view count under a zero-delay watermark."""
    return lateness.summarize_window_closures(read_actions(spark, data_dir))


def late_data_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window counts for actions processed in arrival order with a zero-delay watermark."""
    return lateness.count_on_time_views(read_actions(spark, data_dir))


def late_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a side table of the views that a zero-delay watermark drops from some or all of their windows."""
    return publish_table(
        lateness.find_late_views(read_actions(spark, data_dir)),
        create_scratch_dir(spark, "late-views"),
    )


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the dropped views and changed rankings for each candidate watermark delay."""
    return lateness.evaluate_watermark_delays(read_actions(spark, data_dir))


def merge_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily load, including late views, and return the stored window counts."""
    table_path = create_scratch_dir(spark, "counts")
    merge_daily_loads(read_actions(spark, data_dir), table_path)
    return count_table(spark, table_path).read().drop("window_date")


def backfill_rankings(
    spark: SparkSession,
    data_dir: str,
    published_on: date = date(2025, 10, 27),
    first_date: date = date(2025, 10, 25),
    last_date: date = date(2025, 10, 26),
) -> DataFrame:
    """Publish the ranking table as of the start of ``published_on``, then backfill a date range from all views."""
    actions = read_actions(spark, data_dir)
    table_path = create_scratch_dir(spark, "rankings")
    publish_rankings(
        actions.filter(
            F.col("received_at") < F.timestamp_seconds(F.lit(midnight_s(published_on)))
        ),
        table_path,
    )
    backfill(actions, table_path, first_date, last_date)
    return ranking_table(spark, table_path).read().drop("window_date")


def downsample_count_history(
    spark: SparkSession,
    data_dir: str,
    hourly_before: date = date(2025, 10, 28),
    daily_before: date = date(2025, 10, 25),
) -> DataFrame:
    """Store five-minute counts, then downsample those before the cutoff dates to hourly and daily granularity."""
    table_path = create_scratch_dir(spark, "history")
    write_history(read_actions(spark, data_dir), table_path)
    downsample_history(spark, table_path, hourly_before, daily_before)
    return history_table(spark, table_path).read().drop("period_date")


def compact_event_table(
    spark: SparkSession, data_dir: str, day: date = date(2025, 10, 27)
) -> DataFrame:
    """Summarize the action table by date after hourly loads, compacting before ``day`` and after the final load."""
    actions = read_actions(spark, data_dir)
    table_path = create_scratch_dir(spark, "actions")
    is_before_cutoff = F.unix_seconds("received_at") < midnight_s(day)
    for batch in (actions.filter(is_before_cutoff), actions.filter(~is_before_cutoff)):
        load_actions(batch, table_path)
        compact(spark, table_path)
    return describe_dates(spark, table_path)
