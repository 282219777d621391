"""Publish the ranking table and backfill it to include late-arriving events."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.time import DAY_S, midnight_s, utc_date_of_ms
from trendrank.operators.ranking import top_items
from trendrank.schemas import RANKING_SCHEMA
from trendrank.sinks.output import rebalance_for_write
from trendrank.sinks.versioned import VersionedTable
from trendrank.spec import DEFAULT_SPEC, RankingSpec


def ranking_table(spark: SparkSession, table: str) -> VersionedTable:
    """Return the ranking table, partitioned by UTC window end date."""
    return VersionedTable(
        spark,
        table,
        f"{RANKING_SCHEMA}, backfilled BOOLEAN, window_date DATE",
        "window_date",
    )


def publish_rankings(
    actions: DataFrame, table: str, spec: RankingSpec = DEFAULT_SPEC
) -> None:
    """Overwrite the table with the rankings for all windows of ``actions``."""
    ranking_table(actions.sparkSession, table).replace(
        _build_partitioned_rankings(actions, spec, backfilled=False)
    )


def backfill(
    actions: DataFrame,
    table: str,
    first_date: date,
    last_date: date,
    spec: RankingSpec = DEFAULT_SPEC,
) -> None:
    """Recompute the windows that end within an inclusive UTC date range, leaving other partitions unchanged.

    Only the events that fall in those windows are read.
    """
    if last_date < first_date:
        raise ValueError(
            f"the range ends on {last_date}, before it begins on {first_date}"
        )
    dates = [
        first_date + timedelta(days)
        for days in range((last_date - first_date).days + 1)
    ]
    in_event_range = F.col("ts_s").between(
        midnight_s(first_date) - spec.size_s, midnight_s(last_date) + DAY_S - 1
    )
    rankings = _build_partitioned_rankings(
        actions.filter(in_event_range), spec, backfilled=True
    )
    in_date_range = F.col("window_date").between(first_date, last_date)
    ranking_table(actions.sparkSession, table).replace(
        rankings.filter(in_date_range), dates
    )


def _build_partitioned_rankings(
    actions: DataFrame, spec: RankingSpec, backfilled: bool
) -> DataFrame:
    rankings = top_items(actions, spec).withColumns(
        {
            "backfilled": F.lit(backfilled),
            "window_date": utc_date_of_ms("window_end_ms"),
        }
    )
    return rebalance_for_write(rankings, ["window_date"])
