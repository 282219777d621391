"""Rank rows within groups by descending value, breaking ties by ascending key. ``row_num`` starts at 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendrank.functions.text import format_report
from trendrank.operators.windows import SPAN_COLUMNS, count_spans, explode_windows
from trendrank.spec import DEFAULT_SPEC, RankingSpec

GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"
KEYS_PER_TASK = 1_000_000
KEY_QUANTILES = 1024


def top_n(
    df: DataFrame,
    n: int,
    groups: Sequence[str] = ("window_end_ms",),
    by: str = "cnt",
    key: str = "item_id",
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``row_num``.

    Each task keeps its local top ``n`` per group before the shuffle, so group size does not matter. Spark only applies
    this optimization up to a threshold for ``n``; larger rankings fall back to filtering ``rank_all_rows``.
    """
    if n < int(df.sparkSession.conf.get(GROUP_LIMIT_THRESHOLD)):
        ranked = _rank_in_one_pass(df, groups, by, key)
    else:
        ranked = rank_all_rows(df, compute_key_bounds(df, key), groups, by, key)
    return ranked.filter(F.col("row_num") <= n).withColumn(
        "row_num", F.col("row_num").cast("bigint")
    )


def top_n_of_spans(
    spans: DataFrame,
    n: int,
    slide_ms: Column | int,
    groups: Sequence[str] = (),
    by: str = "cnt",
    key: str = "item_id",
) -> DataFrame:
    """Return the top ``n`` keys per window and group, given spans that are disjoint per key.

    A span outranked by ``n`` others with the same bounds cannot reach the top ``n`` in any of its windows. This
    prunes the long tail of keys before spans are exploded into windows.
    """
    candidates = top_n(spans, n, [*groups, *SPAN_COLUMNS], by, key).drop("row_num")
    return top_n(
        explode_windows(candidates, slide_ms), n, ["window_end_ms", *groups], by, key
    )


def top_items(events: DataFrame, spec: RankingSpec = DEFAULT_SPEC) -> DataFrame:
    """Return ``item_id, window_end_ms, cnt, row_num`` for the top items in each window of an event table."""
    ranked = top_n_of_spans(count_spans(events, spec), spec.top_n, spec.slide_ms)
    return ranked.select("item_id", "window_end_ms", "cnt", "row_num")


def compute_key_bounds(
    df: DataFrame, key: str, keys_per_task: int = KEYS_PER_TASK
) -> list[int]:
    """Return split points for ranges of about ``keys_per_task`` distinct keys, or ``[]`` if one range is enough."""
    fractions = F.expr(
        f"array({', '.join(f'{i / KEY_QUANTILES}D' for i in range(1, KEY_QUANTILES))})"
    )
    key_count, quantiles = (
        df.select(key)
        .distinct()
        .agg(F.count(key), F.percentile_approx(key, fractions))
        .first()
    )
    if key_count <= keys_per_task:
        return []
    stride = max(1, KEY_QUANTILES * keys_per_task // key_count)
    return sorted(set(quantiles[stride - 1 :: stride]))


def rank_all_rows(
    df: DataFrame,
    key_bounds: Sequence[int],
    groups: Sequence[str] = ("window_end_ms",),
    by: str = "cnt",
    key: str = "item_id",
) -> DataFrame:
    """Rank every row in each group, limiting each window partition to a single key range.

    ``key_bounds`` comes from ``compute_key_bounds``. Rows are ranked within buckets of equal value and key range,
    then offset by the number of rows in the preceding buckets.
    """
    if not key_bounds:
        return _rank_in_one_pass(df, groups, by, key).withColumn(
            "row_num", F.col("row_num").cast("bigint")
        )

    bucket_cols = [*groups, by, "key_range"]
    bucketed = df.withColumn("key_range", _range_index(F.col(key), key_bounds))
    group_window = Window.partitionBy(*groups).orderBy(F.desc(by), "key_range")
    bucket_sizes = bucketed.groupBy(*bucket_cols).agg(F.count("*").alias("size"))
    offsets = bucket_sizes.select(
        *bucket_cols, (F.sum("size").over(group_window) - F.col("size")).alias("ahead")
    )
    ranked = _rank_in_one_pass(bucketed, bucket_cols, by, key).join(
        offsets, bucket_cols
    )
    return ranked.select(
        *df.columns, (F.col("ahead") + F.col("row_num")).alias("row_num")
    )


def collect_ranked_lists(ranked: DataFrame) -> DataFrame:
    """Collect a top-N ranking into one row per window, with ``item_ids`` and ``view_counts`` in rank order."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("row_num", "item_id", "cnt"))
    ).alias("places")
    return (
        ranked.groupBy("window_end_ms")
        .agg(sorted_entries)
        .select(
            "window_end_ms",
            F.col("places.item_id").alias("item_ids"),
            F.col("places.cnt").alias("view_counts"),
        )
    )


def format_reports(ranked: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Format a top-N ranking as one text ``report`` per window."""
    report = format_report(
        F.col("window_end_ms"), F.col("item_ids"), F.col("view_counts"), time_zone
    )
    return collect_ranked_lists(ranked).select("window_end_ms", report.alias("report"))


def _rank_in_one_pass(
    df: DataFrame, groups: Sequence[str], by: str, key: str
) -> DataFrame:
    return df.withColumn(
        "row_num",
        F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc(by), key)),
    )


def _range_index(value: Column, bounds: Sequence[int], first_index: int = 0) -> Column:
    """Build a binary search expression that counts the sorted ``bounds`` below ``value``."""
    if not bounds:
        return F.lit(first_index)
    middle = len(bounds) // 2
    lower = _range_index(value, bounds[:middle], first_index)
    upper = _range_index(value, bounds[middle + 1 :], first_index + middle + 1)
    return F.when(value <= bounds[middle], lower).otherwise(upper)
