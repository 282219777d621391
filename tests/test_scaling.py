"""Tests for query plan properties that affect scalability on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, assert_matches_sql, collect_sorted
from trendrank.analytics import lateness
from trendrank.operators.joins import (
    BROADCAST_ROWS_SETTING,
    ROWS_PER_SALT_SETTING,
    materialize_lookup,
    joined_repeatedly,
    salted_join,
)
from trendrank.plans.catalog import QUERIES
from trendrank.session import SHUFFLE_PARTITIONS, configured

NO_BROADCAST_SETTINGS = {
    BROADCAST_ROWS_SETTING: "0",
    ROWS_PER_SALT_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

SKEWED_JOIN_QUERIES = [
    "late_views",
    "late_data_counts",
    "trending_funnel",
    "trending_without_crawlers",
    "trending_with_ties",
    "trailing_hour_views",
    "viewed_with_trending",
    "browsed_item_groups",
    "item_flow_rank",
    "find_account_rings",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_ranking_prunes_columns_and_reduces_rows_before_each_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["top_n_list"](spark, sample_dir))
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts_s:bigint>" in plan
    assert re.search(r"PushedFilters: .*EqualTo\(behavior,pv\)", plan)
    assert "partial_count" in plan and plan.count("row_number(), 5, Partial") == 2


def test_sql_ranking_applies_partial_top_n_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        QUERIES["counts_view"](spark, sample_dir)
    )


def test_each_line_is_split_only_once(spark, sample_dir, plan_of):
    assert plan_of(QUERIES["parse_events"](spark, sample_dir)).count("split(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "ranking_report",
        "ranking_changelog",
        "trending_by_viewers",
        "trending_json_events",
        "trailing_hour_views",
        "window_traffic",
        "file_validation",
        "approx_trending",
    ],
)
def test_plan_has_no_python_udf_single_partition_or_cross_join(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "Python|Pandas|SinglePartition|CartesianProduct|NestedLoopJoin", plan
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, plan_of):
    with configured(spark, {BROADCAST_ROWS_SETTING: "10"}):
        assert "BroadcastHashJoin" in plan_of(
            spark.range(99).join(materialize_lookup(spark.range(10)), "id")
        )
        assert "Broadcast" not in plan_of(
            spark.range(99).join(materialize_lookup(spark.range(11)), "id")
        )


@pytest.mark.parametrize("name", SKEWED_JOIN_QUERIES)
def test_results_are_unchanged_with_broadcast_disabled(spark, odd_dir, name):
    with configured(spark, NO_BROADCAST_SETTINGS):
        assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, name)


def test_salted_join_distributes_skewed_key_without_aqe(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(29_000).toDF("key")
    with configured(
        spark,
        NO_BROADCAST_SETTINGS
        | {ROWS_PER_SALT_SETTING: "100", "spark.sql.adaptive.enabled": "false"},
    ):
        partition_sizes = (
            salted_join(skewed_df, lookup_df, ["key"], "left")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(size for _, size in partition_sizes) == 30_000
        and max(size for _, size in partition_sizes) < 5_000
    )


def test_repeated_join_does_not_reshuffle_cached_side(spark, capsys):
    with configured(spark, NO_BROADCAST_SETTINGS), joined_repeatedly(
        spark.range(99), ["id"], max_rows=9
    ) as join_with:
        join_with(spark.range(9)).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )


def test_on_time_views_are_not_shuffled_with_400_days_of_data(spark, capsys):
    views_df = spark.range(400 * 288).selectExpr(
        "1L AS item_id", "'pv' AS behavior", f"{T0} + 300 * id AS ts_s"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lateness.count_on_time_views(
            views_df.selectExpr("*", "timestamp_seconds(ts_s) AS received_at")
        ).explain()
    plan = capsys.readouterr().out
    on_time_plan = plan[plan.rindex("BroadcastHashJoin [first_end_ms") :]
    assert (
        plan.count("SortMergeJoin") == 1
        and "NOT" in on_time_plan
        and "Exchange hash" not in on_time_plan
    )


def test_stream_lateness_is_independent_of_partition_count(spark, sample_dir):
    results = []
    for num_partitions in ("2", "16"):
        with configured(spark, {SHUFFLE_PARTITIONS: num_partitions}):
            results.append(
                collect_sorted(QUERIES["stream_lateness_counts"](spark, sample_dir))
            )
    assert results[0] == results[1]


def test_repeated_join_does_not_over_partition_small_input(spark):
    cores = spark.sparkContext.defaultParallelism
    with configured(
        spark, NO_BROADCAST_SETTINGS | {SHUFFLE_PARTITIONS: str(5 * cores)}
    ):
        with joined_repeatedly(spark.range(999), ["id"], max_rows=999) as join_with:
            partition_sizes = (
                join_with(spark.range(999))
                .groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
    assert (
        sum(size for _, size in partition_sizes) == 999
        and len(partition_sizes) <= cores
    )
