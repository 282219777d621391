"""The stages of the ranking pipeline over ``shop_actions``, each exposed as a standalone query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.analytics.rankings import rank_all_items
from trendrank.operators import sql
from trendrank.operators.events import EVENT_FIELDS, select_behavior, with_event_time
from trendrank.operators.ranking import collect_ranked_lists, format_reports, top_items
from trendrank.operators.windows import aggregate_windows, assign_windows, window_counts
from trendrank.schemas import RESULT_LABEL
from trendrank.sinks.output import with_label, publish_table
from trendrank.sources.tables import read_actions
from trendrank.storage import create_scratch_dir


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and arrival times in epoch milliseconds for every action with a non-null event time."""
    events = with_event_time(read_actions(spark, data_dir).dropna(subset=["ts_s"]))
    return events.select(
        "action_id",
        F.unix_millis("event_time").alias("event_ms"),
        F.unix_millis("received_at").alias("received_ms"),
    )


def event_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the actions as a temp view and select item, behavior and event time."""
    sql.create_events_view(read_actions(spark, data_dir))
    return spark.sql(
        f"SELECT item_id, behavior, unix_millis(event_time) AS event_ms FROM {sql.EVENTS_VIEW}"
    )


def behavior_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select page views: actions whose behavior is exactly ``pv`` and whose item and event time are non-null."""
    return select_behavior(read_actions(spark, data_dir)).select(
        "action_id", *EVENT_FIELDS
    )


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every view to each of the twelve one-hour windows that contain it."""
    return assign_windows(
        select_behavior(read_actions(spark, data_dir)).select(
            "action_id", "item_id", "ts_s"
        )
    )


def window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item and window, identifying each window by its end time."""
    return window_counts(read_actions(spark, data_dir))


def window_count_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item and window using SQL over the events temp view."""
    sql.create_events_view(read_actions(spark, data_dir))
    return sql.run_sql(spark, sql.COUNT_EVENTS_SQL)


def counts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the counts as the temp view ``agg`` and compute each window's top five with SQL."""
    sql.create_counts_view(window_counts(read_actions(spark, data_dir)))
    return sql.run_sql(spark, sql.RANK_COUNTS_SQL).select(
        "item_id", "cnt", "window_end_ms", "row_num"
    )


def custom_window_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply custom aggregates per category and window: view count, max user ID, min and max time, and mean age."""
    views = select_behavior(read_actions(spark, data_dir)).dropna(
        subset=["category_id"]
    )
    aggregates = [
        F.count("*").alias("cnt"),
        F.max("user_id").alias("max_user_id"),
        F.min("ts_s").alias("first_ts_s"),
        F.max("ts_s").alias("last_ts_s"),
        F.avg(F.unix_seconds("window.end") - F.col("ts_s")).alias("mean_age_s"),
    ]
    return aggregate_windows(views, ["category_id"], aggregates)


def rank_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item's view count and rank per window, with no top-N limit."""
    return rank_all_items(read_actions(spark, data_dir))


def top_n_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each of the past hour's five most viewed items, at five-minute intervals."""
    return top_items(read_actions(spark, data_dir))


def top_n_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each window's top five into one row of ordered lists for serving."""
    return collect_ranked_lists(top_n_rows(spark, data_dir))


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window's top five as a text report."""
    return format_reports(top_n_rows(spark, data_dir))


def result_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each window's top five with the label ``result`` and return the published rows."""
    return publish_table(
        with_label(top_n_rows(spark, data_dir), RESULT_LABEL),
        create_scratch_dir(spark, "result"),
    )
