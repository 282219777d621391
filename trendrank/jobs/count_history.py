"""Per-item view count history, downsampled from five-minute to hourly and then daily granularity as it ages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.time import DAY_S, HOUR_S, floor_to, utc_date_of_ms
from trendrank.operators.events import select_behavior
from trendrank.sinks.output import rebalance_for_write
from trendrank.sinks.versioned import VersionedTable

FINEST_PERIOD_S = 300


def history_table(spark: SparkSession, table: str) -> VersionedTable:
    """Return the table of counts per item and period, partitioned by UTC date."""
    schema = "item_id BIGINT, period_start_ms BIGINT, period_s BIGINT, cnt BIGINT, period_date DATE"
    return VersionedTable(spark, table, schema, "period_date")


def write_history(actions: DataFrame, table: str) -> None:
    """Overwrite the table with the five-minute view counts of ``actions``."""
    period_start_ms = (floor_to("ts_s", FINEST_PERIOD_S) * 1000).alias(
        "period_start_ms"
    )
    counts = (
        select_behavior(actions)
        .groupBy("item_id", period_start_ms)
        .agg(F.count("*").alias("cnt"))
    )
    counts = counts.withColumns(
        {
            "period_s": F.lit(FINEST_PERIOD_S),
            "period_date": utc_date_of_ms("period_start_ms"),
        }
    )
    history_table(actions.sparkSession, table).replace(
        rebalance_for_write(counts, ["period_date"]), folded_to={}
    )


def downsample_history(
    spark: SparkSession, table: str, hourly_before: date, daily_before: date
) -> None:
    """Downsample counts to hourly for dates before ``hourly_before``, and to daily for dates before ``daily_before``.

    The table metadata tracks each date's granularity, so only partitions that need downsampling are read and rewritten.
    """
    target = history_table(spark, table)
    current_periods = target.progress().get("folded_to", {})
    desired_periods = {
        day: HOUR_S for day in target.partitions() if day < hourly_before.isoformat()
    }
    desired_periods |= {
        day: DAY_S for day in target.partitions() if day < daily_before.isoformat()
    }
    pending = {
        day: period_s
        for day, period_s in desired_periods.items()
        if period_s > current_periods.get(day, FINEST_PERIOD_S)
    }
    if not pending:
        return

    period_s = F.when(F.col("period_date") < daily_before, DAY_S).otherwise(HOUR_S)
    period_columns = [
        floor_to("period_start_ms", period_s * 1000).alias("period_start_ms"),
        period_s.alias("period_s"),
    ]
    downsampled = (
        target.read(pending)
        .groupBy("item_id", "period_date", *period_columns)
        .agg(F.sum("cnt").alias("cnt"))
    )
    target.replace(
        rebalance_for_write(downsampled, ["period_date"]),
        pending,
        folded_to=current_periods | pending,
    )
