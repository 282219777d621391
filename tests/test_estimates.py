"""Check that approximate results stay within their error bounds of the exact values."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, run_duckdb_query
from trendrank.analytics import approximate
from trendrank.operators import sketches
from trendrank.plans import estimates, streams
from trendrank.sources.tables import read_actions


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a dataset whose item and user cardinality per window exceeds the capacity of every sketch.

    The first five minutes have one hot item, a few moderately popular items and a long tail. Two hours later, 40,000
    items are viewed once each.
    """
    output_dir = tmp_path_factory.mktemp("crowded")
    spark.range(160_000).selectExpr(
        "id AS action_id",
        "id % 90001 AS user_id",
        "CASE WHEN id >= 120000 THEN id WHEN id % 3 = 0 THEN 1 WHEN id % 20 = 1 THEN 2 + id % 7 ELSE id END AS item_id",
        "CAST(id % 2 AS INT) AS category_id",
        "'pv' AS behavior",
        f"{T0} + id % 300 + if(id >= 120000, 7200, 0) AS ts_s",
        "timestamp_seconds(ts_s + pmod(hash(id), 5000) - 90) AS received_at",
    ).write.parquet(f"{output_dir}/shop_actions.parquet")
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(pairs):
    """Assert that all estimates are within max(20%, 3) of the exact count and at least 95% are within max(5%, 1)."""
    assert pairs and all(
        abs(estimate - exact) <= max(0.2 * exact, 3) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 1) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)


def test_approx_top_items_are_within_error_bounds_in_every_window(spark, data_dir):
    validation_sql = """
        SELECT count(row_num) = least(5, count(cnt)) AND count(cnt) = count(*),
               min(est_cnt) >= 1 AND max(abs(est_cnt - cnt)) <= sum(cnt) / 500,
               max(if(row_num IS NULL, cnt, 0)) - min(cnt) FILTER (row_num IS NOT NULL) <= sum(cnt) / 250,
               list(row_num ORDER BY est_cnt DESC, item_id) FILTER (row_num IS NOT NULL) = range(1, count(row_num) + 1)
        FROM counts FULL JOIN result USING (item_id, window_end_ms)
        GROUP BY window_end_ms
    """
    assert set(
        run_duckdb_query(
            data_dir, validation_sql, estimates.approx_trending(spark, data_dir)
        )
    ) == {(True,) * 4}


def test_streaming_viewer_estimates_are_close_and_view_counts_are_exact(
    spark, data_dir
):
    comparison_sql = """
        SELECT view_count IS NOT DISTINCT FROM views, est_viewers, viewers
        FROM result FULL JOIN (
            SELECT category_id, window_end_ms, count(*) AS views, count(DISTINCT user_id) AS viewers
            FROM windowed_views
            WHERE category_id IS NOT NULL AND window_end_ms <= (SELECT max(ts_s) * 1000 FROM shop_actions)
            GROUP BY ALL
        ) USING (category_id, window_end_ms)
    """
    rows = run_duckdb_query(
        data_dir, comparison_sql, streams.approx_window_viewers(spark, data_dir)
    )
    assert all(view_counts_match for view_counts_match, *_ in rows)
    assert_close_counts([row[1:] for row in rows])


def test_multi_day_reach_counts_returning_users_once(spark, data_dir):
    comparison_sql = """
        WITH viewed AS (SELECT DISTINCT item_id, view_date, user_id FROM page_views WHERE user_id IS NOT NULL)
        SELECT est_day_viewers, one_day, est_three_day_viewers, three_days
        FROM result FULL JOIN (
            SELECT d.*, count(*) FILTER (v.view_date = d.view_date) AS one_day, count(DISTINCT user_id) AS three_days
            FROM (SELECT DISTINCT item_id, view_date FROM viewed) AS d
            JOIN viewed AS v ON v.item_id = d.item_id AND d.view_date - v.view_date BETWEEN 0 AND 2
            GROUP BY ALL
        ) USING (item_id, view_date)
    """
    rows = run_duckdb_query(
        data_dir, comparison_sql, estimates.approx_reach_rollup(spark, data_dir)
    )
    assert_close_counts([row[:2] for row in rows])
    assert_close_counts([row[2:] for row in rows])


def test_daily_view_estimates_never_undercount_and_have_bounded_overcount(
    spark, data_dir
):
    comparison_sql = """
        SELECT est_cnt - cnt, day_views, sum(cnt) OVER (PARTITION BY view_date)
        FROM result FULL JOIN (SELECT view_date, item_id, count(*) AS cnt FROM page_views GROUP BY ALL)
        USING (view_date, item_id)
    """
    rows = run_duckdb_query(
        data_dir, comparison_sql, estimates.approx_item_views(spark, data_dir)
    )
    assert rows and all(
        day_views == total and 0 <= overcount <= total / 100
        for overcount, day_views, total in rows
    )
    assert sum(overcount <= total / 2000 for overcount, _, total in rows) >= 0.99 * len(
        rows
    )


def test_delay_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    rank_checks = [
        f"""count(*) FILTER (delay_s < {column}) <= ({q} + 0.002) * count(*)
            AND count(*) FILTER (delay_s <= {column}) >= ({q} - 0.002) * count(*) AND bool_or(delay_s = {column})"""
        for column, q in {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}.items()
    ]
    validation_sql = f"""
        SELECT count(*) = min(event_count), max(delay_s) = min(max_delay_s), {", ".join(rank_checks)}
        FROM result FULL JOIN (
            SELECT epoch_us(received_at) // 3600000000 * 3600000 AS hour_start_ms,
                   epoch_us(received_at) // 1000000 - ts_s AS delay_s
            FROM shop_actions
            WHERE ts_s IS NOT NULL
        ) USING (hour_start_ms)
        GROUP BY hour_start_ms
    """
    assert set(
        run_duckdb_query(
            data_dir, validation_sql, estimates.approx_delay_quantiles(spark, data_dir)
        )
    ) == {(True,) * 5}


def test_arrival_order_stream_counts_all_views_within_allowed_lateness(spark, data_dir):
    validation_sql = """
        WITH seen AS (
            SELECT received_at, max(max(ts_s)) OVER (ORDER BY received_at) AS seen_s FROM shop_actions GROUP BY 1
        )
        SELECT coalesce(cnt, 0) BETWEEN in_time AND views, cnt IS DISTINCT FROM 0,
               count(*) OVER (PARTITION BY item_id, window_end_ms) = 1
        FROM result FULL JOIN (
            SELECT item_id, window_end_ms, count(*) AS views,
                   count(*) FILTER (window_end_ms // 1000 + 600 > seen_s) AS in_time
            FROM windowed_views JOIN seen USING (received_at)
            WHERE window_end_ms // 1000 + 600 <= (SELECT max(ts_s) FROM shop_actions)
            GROUP BY ALL
        ) USING (item_id, window_end_ms)
    """
    assert set(
        run_duckdb_query(
            data_dir, validation_sql, streams.stream_lateness_counts(spark, data_dir)
        )
    ) == {(True,) * 3}


def test_sketch_size_is_bounded_for_high_cardinality_keys(spark, crowded_dir):
    actions_df = read_actions(spark, crowded_dir)
    assert (
        sketches.find_frequent_keys(actions_df, [], "item_id").count()
        <= sketches.FREQUENT_KEYS_LISTED + sketches.WITNESSES
    )
    assert (
        approximate.build_daily_view_sketches(actions_df).count()
        <= sketches.COUNT_MIN_DEPTH * sketches.COUNT_MIN_WIDTH
    )
    assert (
        approximate.build_daily_viewer_sketches(actions_df)
        .agg(F.max(F.length("audience")))
        .first()[0]
        < 10_000
    )
