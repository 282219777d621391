"""Parse raw lines into typed events and filter the events used for ranking.

Each line is ``user_id,item_id,category_id,behavior,ts_s``, split on commas with no unquoting or trimming. Extra
fields are ignored. The four numeric fields must be plain integers that fit their types, regardless of behavior.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.text import parse_integer
from trendrank.spec import MAX_TS_S, VIEW_BEHAVIOR

EVENT_FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts_s"]

# Matches lines whose numbers are unsigned and too short to overflow. Nearly all lines match, and all matches are valid.
FAST_PATH_PATTERN = r"\A[0-9]{1,18},[0-9]{1,18},[0-9]{1,9},[^,]*,[0-9]{1,10}(?:,|\z)"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the five event fields and add ``reason``: the first validation error, or null."""
    fields = F.col("fields")
    parsed = F.struct(
        F.size(fields).alias("field_count"),
        parse_integer(F.get(fields, 0), "bigint").alias("user_id"),
        parse_integer(F.get(fields, 1), "bigint").alias("item_id"),
        parse_integer(F.get(fields, 2), "int").alias("category_id"),
        F.get(fields, 3).alias("behavior"),
        parse_integer(F.get(fields, 4), "bigint").alias("ts_s"),
    )
    reason = (
        F.when(F.col("line_text").isNull(), "no_value")
        .when(F.col("field_count") < len(EVENT_FIELDS), "too_few_fields")
        .when(F.col("user_id").isNull(), "bad_user_id")
        .when(F.col("item_id").isNull(), "bad_item_id")
        .when(F.col("category_id").isNull(), "bad_category_id")
        .when(F.col("ts_s").isNull() | ~F.col("ts_s").between(0, MAX_TS_S), "bad_ts_s")
    )
    # The single-row generator blocks predicate pushdown, which would otherwise re-split the line for every field.
    return (
        lines.withColumn("fields", F.split("line_text", ",", len(EVENT_FIELDS) + 1))
        .select(*lines.columns, F.inline(F.array(parsed)))
        .withColumn("reason", reason)
        .drop("field_count")
    )


def parse_valid_events(lines: DataFrame) -> DataFrame:
    """Return the valid lines, replacing ``line_text`` with the five parsed fields."""
    return (
        parse_lines(lines).filter(F.col("reason").isNull()).drop("line_text", "reason")
    )


def select_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the raw invalid lines with their ``reason``. Only lines that miss the fast path are fully parsed."""
    unmatched = lines.filter(
        F.col("line_text").isNull() | ~F.col("line_text").rlike(FAST_PATH_PATTERN)
    )
    return (
        parse_lines(unmatched).filter(F.col("reason").isNotNull()).drop(*EVENT_FIELDS)
    )


def with_valid_ts(lines: DataFrame) -> DataFrame:
    """Add the parsed ``ts_s`` to every line, or null if the line is invalid."""
    return parse_lines(lines).select(
        *lines.columns, F.when(F.col("reason").isNull(), F.col("ts_s")).alias("ts_s")
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add an ``event_time`` timestamp derived from ``ts_s``, unless the column already exists."""
    if "event_time" in events.columns:
        return events
    return events.withColumn("event_time", F.timestamp_seconds("ts_s"))


def is_counted(behavior: str = VIEW_BEHAVIOR) -> Column:
    """Return a predicate for events that match ``behavior`` exactly and have a non-null item and timestamp."""
    return (
        (F.col("behavior") == behavior)
        & F.col("item_id").isNotNull()
        & F.col("ts_s").isNotNull()
    )


def select_behavior(events: DataFrame, behavior: str = VIEW_BEHAVIOR) -> DataFrame:
    """Filter a batch or streaming DataFrame to the events counted in a ranking of ``behavior``.

    Events of every behavior must advance the watermark. Spark would push a plain filter below the watermark and drop
    the other behaviors too early, so the streaming predicate references the event-time column to prevent pushdown.
    """
    if events.isStreaming and "event_time" in events.columns:
        return events.filter(
            F.when(is_counted(behavior), F.col("event_time")).isNotNull()
        )
    return events.filter(is_counted(behavior))


def select_signed_in_views(
    events: DataFrame, behavior: str = VIEW_BEHAVIOR
) -> DataFrame:
    """Return the counted events with a non-null ``user_id``."""
    return select_behavior(events, behavior).filter(F.col("user_id").isNotNull())
