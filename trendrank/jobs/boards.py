"""Compute multiple configured leaderboards (boards) in a single pass over the actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.operators.joins import materialize_lookup
from trendrank.operators.ranking import GROUP_LIMIT_THRESHOLD, top_n_of_spans
from trendrank.operators.windows import SPAN_COLUMNS, sum_overlapping_spans, with_span
from trendrank.sinks.output import publish_table
from trendrank.spec import DEFAULT_SPEC
from trendrank.storage import materialize

KEY_FIELDS = ["item_id", "category_id", "user_id"]
AGGREGATION_KEYS = ["key_field", "behavior", "size_s", "slide_s"]
MIN_SLIDE_S = 60
MAX_SIZE_S = 86400

BOARD_DEFAULTS = {
    "key_field": "item_id",
    "behavior": DEFAULT_SPEC.behavior,
    "size_s": DEFAULT_SPEC.size_s,
    "slide_s": DEFAULT_SPEC.slide_s,
    "top_n": DEFAULT_SPEC.top_n,
}


def validate_boards(settings: DataFrame) -> DataFrame:
    """Fill in default settings and add a ``problem`` column with the validation error, or null for a valid board."""
    validation_error = (
        F.when(
            ~F.col("key_field").isin(KEY_FIELDS),
            f"key_field is not one of {', '.join(KEY_FIELDS)}",
        )
        .when(F.col("top_n") < 1, "top_n is below 1")
        .when(F.col("slide_s") < MIN_SLIDE_S, f"slide_s is below {MIN_SLIDE_S}")
        .when(F.col("slide_s") > F.col("size_s"), "slide_s is above size_s")
        .when(F.col("size_s") > MAX_SIZE_S, f"size_s is above {MAX_SIZE_S}")
    )
    return settings.fillna(BOARD_DEFAULTS).withColumn("problem", validation_error)


def rank_boards(actions: DataFrame, boards: DataFrame) -> DataFrame:
    """Compute rankings for valid boards, returning ``board_id, window_end_ms, key_value, cnt, row_num``.

    Boards with the same settings apart from ``top_n`` share one aggregation. Spark's window group limit prunes rows
    within each task only for small limits, so aggregations with a very large ``top_n`` are ranked separately to avoid
    slowing down the others.
    """
    aggregations = materialize_lookup(
        boards.groupBy(*AGGREGATION_KEYS).agg(
            F.min("board_id").alias("tally_id"), F.max("top_n").alias("places")
        )
    )
    is_large_n = F.col("places") >= int(
        actions.sparkSession.conf.get(GROUP_LIMIT_THRESHOLD)
    )
    small_n, large_n = aggregations.agg(
        *(
            F.max(F.when(condition, F.col("places")))
            for condition in (~is_large_n, is_large_n)
        )
    ).first()

    key_value = F.coalesce(
        *[
            F.when(F.col("key_field") == name, F.col(name).cast("bigint"))
            for name in KEY_FIELDS
        ]
    )
    keyed_actions = (
        actions.join(aggregations, "behavior")
        .withColumn("key_value", key_value)
        .dropna(subset=["key_value", "ts_s"])
    )
    keys = ["tally_id", "slide_s", "places", "key_value"]
    slide_ms = F.col("slide_s") * 1000
    panes = (
        with_span(keyed_actions, F.col("size_s"), F.col("slide_s"))
        .groupBy(*keys, *SPAN_COLUMNS)
        .agg(F.count("*").alias("cnt"))
    )

    def rank_panes(pane_counts: DataFrame, n: int) -> DataFrame:
        return top_n_of_spans(
            sum_overlapping_spans(pane_counts, keys, slide_ms),
            n,
            slide_ms,
            ["tally_id"],
            key="key_value",
        )

    if large_n:
        panes = materialize(panes)
        ranked = rank_panes(panes.filter(~is_large_n), small_n or 1).unionByName(
            rank_panes(panes.filter(is_large_n), large_n)
        )
    else:
        ranked = rank_panes(panes, small_n or 1)

    board_lookup = boards.join(aggregations, AGGREGATION_KEYS).select(
        "tally_id", "board_id", "top_n"
    )
    rankings = ranked.join(board_lookup, "tally_id").filter(
        F.col("row_num") <= F.col("top_n")
    )
    return rankings.select("board_id", "window_end_ms", "key_value", "cnt", "row_num")


def publish_boards(actions: DataFrame, settings: DataFrame, output: str) -> DataFrame:
    """Write rankings to ``output/rankings``, partitioned by board, and invalid boards to ``output/rejected``."""
    boards = validate_boards(settings)
    publish_table(boards.filter(F.col("problem").isNotNull()), f"{output}/rejected")
    rankings = rank_boards(actions, boards.filter(F.col("problem").isNull()))
    return publish_table(rankings, f"{output}/rankings", ["board_id"])
