"""Mergeable sketches whose size is independent of key cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 13 HyperLogLog registers: at most 8 KB, with a standard error of 1.2%. Nearly exact at low cardinality.
HLL_REGISTER_BITS = 13

# Hash collisions inflate a count-min counter by 1/16384 of the total on average. Estimates take the minimum of five.
COUNT_MIN_DEPTH = 5
COUNT_MIN_WIDTH = 16384

FREQUENT_KEYS_TRACKED = 6000
FREQUENT_KEYS_LISTED = 1000
WITNESSES = 32


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(column, HLL_REGISTER_BITS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the number of distinct values from a HyperLogLog sketch."""
    return F.hll_sketch_estimate(sketch)


def build_count_min_sketches(
    counts: DataFrame, groups: Sequence[str], key: str, weight: Column
) -> DataFrame:
    """Build a sparse count-min sketch per group, with one ``counter, total`` row for each counter in use."""
    hashed = counts.select(
        *groups,
        weight.alias("weight"),
        F.explode(_counter_indices(key)).alias("counter")
    )
    return hashed.groupBy(*groups, "counter").agg(F.sum("weight").alias("total"))


def count_min_estimates(
    keys: DataFrame, sketches: DataFrame, groups: Sequence[str], key: str
) -> DataFrame:
    """Return ``est_cnt`` for each group and key in ``keys``. Estimates are never below the true count."""
    probes = keys.select(
        *groups, key, F.explode(_counter_indices(key)).alias("counter")
    )
    counters = probes.join(sketches, [*groups, "counter"], "left")
    return counters.groupBy(*groups, key).agg(
        F.min(F.coalesce("total", F.lit(0))).alias("est_cnt")
    )


def count_min_totals(sketches: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return each group's exact ``total`` by summing the first sketch row, which counts every key exactly once."""
    return (
        sketches.filter(F.col("counter") < COUNT_MIN_WIDTH)
        .groupBy(*groups)
        .agg(F.sum("total").alias("total"))
    )


def find_frequent_keys(df: DataFrame, groups: Sequence[str], key: str) -> DataFrame:
    """Return each group's frequent keys with ``est_cnt``, using a Misra-Gries sketch with map-side aggregation.

    Estimation error is below 1/2000 of the group's rows, and any omitted key accounts for less than 1/700 of them.
    The sketch returns nothing for many equally rare keys, so a small sample of observed keys (witnesses) is added.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col(key),
        F.lit(FREQUENT_KEYS_LISTED),
        F.lit(FREQUENT_KEYS_TRACKED),
    )
    sample_keys = F.array(
        *[
            F.min(F.when(F.col("lot") == bucket, F.col(key)))
            for bucket in range(WITNESSES)
        ]
    )
    summaries = (
        df.withColumn("lot", F.pmod(F.hash(key), F.lit(WITNESSES)))
        .groupBy(*groups)
        .agg(top_k.alias("listed"), sample_keys.alias("witnesses"))
    )
    unlisted = F.array_except(F.array_compact("witnesses"), F.col("listed.item"))
    fallbacks = F.transform(
        unlisted,
        lambda item: F.struct(
            item.alias("item"), F.lit(1).cast("bigint").alias("count")
        ),
    )
    return summaries.select(
        *groups, F.inline(F.concat("listed", fallbacks)).alias(key, "est_cnt")
    )


def _counter_indices(key: str) -> Column:
    width = F.lit(COUNT_MIN_WIDTH)
    return F.array(
        *[
            row * width + F.pmod(F.xxhash64(F.lit(row), key), width)
            for row in range(COUNT_MIN_DEPTH)
        ]
    )
