"""Tests for the models against simple baselines on a held-out day, and on synthetic inputs with known results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    T0,
    make_action,
    make_actions_df,
    run_duckdb_query,
    collect_sorted,
)
from trendrank.functions.time import DAY_S, midnight_s
from trendrank.models import inflation, next_hour, profiles, recommend
from trendrank.operators.events import select_signed_in_views
from trendrank.plans import estimates
from trendrank.sources.tables import read_actions

CUTOFF_S = midnight_s(estimates.HELD_OUT_DAY)

ACTIVE_ITEMS_SQL = """
    WITH hours AS (
        SELECT item_id, ts_s // 3600 * 3600000 AS from_ms, count(*) AS n,
               row_number() OVER (PARTITION BY from_ms ORDER BY n DESC, item_id) <= 5 AS leads
        FROM page_views
        GROUP BY item_id, from_ms
    )
    SELECT p.item_id, p.from_ms + 3600000 AS hour_ms, p.n, p.leads, coalesce(h.n, 0), coalesce(h.leads, false)
    FROM hours AS p LEFT JOIN hours AS h ON h.item_id = p.item_id AND h.from_ms = p.from_ms + 3600000
    WHERE hour_ms // 1000 BETWEEN {cutoff_s} AND {cutoff_s} + 82800
"""

HISTORY_SQL = f"""
    WITH seen AS (SELECT DISTINCT user_id, item_id FROM page_views WHERE user_id IS NOT NULL AND ts_s < {CUTOFF_S}),
    next_day AS (
        SELECT DISTINCT user_id, item_id, true AS hit FROM page_views WHERE ts_s - {CUTOFF_S} BETWEEN 0 AND 86399
    )
"""

BRUTE_FORCE_TOP_ITEMS_SQL = """
    WITH seen AS (SELECT user_id, item_id, count(*) AS n FROM page_views WHERE user_id IS NOT NULL GROUP BY ALL),
    weights AS (SELECT user_id, item_id AS src, n / (sum(n) OVER (PARTITION BY user_id) + 3) AS weight FROM seen),
    shares AS (
        SELECT item_id, n / (n + 2) * n / (sum(n) OVER () + 10) AS share
        FROM (SELECT item_id, count(*) AS n FROM seen GROUP BY ALL)
    ),
    chances AS (
        SELECT src, dst AS item_id, n / (n + 2) * n / (sum(n) OVER (PARTITION BY src) + 10) AS chance
        FROM (
            SELECT src, dst, count(*) AS n
            FROM (SELECT src, dst FROM steps UNION ALL SELECT dst, src FROM steps) GROUP BY ALL
        )
    ),
    lifts AS (
        SELECT user_id, item_id, sum(weight * greatest(chance - share, 0)) AS lift
        FROM weights JOIN chances USING (src) JOIN shares USING (item_id) GROUP BY ALL
    )
    SELECT user_id, row_number() OVER by_score AS place, item_id
    FROM (SELECT DISTINCT user_id FROM seen) CROSS JOIN shares
        LEFT JOIN lifts USING (user_id, item_id) ANTI JOIN seen USING (user_id, item_id)
    WINDOW by_score AS (PARTITION BY user_id ORDER BY round(share + coalesce(lift, 0), 12) DESC, item_id)
    QUALIFY place <= 5
"""


@pytest.fixture
def held_out_dir(data_root):
    return str(data_root / "sf0.01")


def get_predictions_and_actuals(result_df, data_dir):
    """Return the prediction and ground-truth columns as arrays aligned by item and hour."""
    rows = collect_sorted(result_df)
    ground_truth = sorted(
        run_duckdb_query(data_dir, ACTIVE_ITEMS_SQL.format(cutoff_s=CUTOFF_S))
    )
    assert rows and [row[:3] for row in rows] == [row[:3] for row in ground_truth]
    return (
        np.array([row[3:] for row in rows], float).T,
        np.array([row[2:] for row in ground_truth], float).T,
    )


def test_forecast_beats_previous_hour_baseline(spark, held_out_dir):
    result_df = estimates.forecast_hourly_views(spark, held_out_dir)
    (predicted, reported), (previous, _, actual, _) = get_predictions_and_actuals(
        result_df, held_out_dir
    )
    assert (reported == actual).all() and (predicted >= 0).all()
    assert ((predicted - actual) ** 2).sum() < 0.8 * ((previous - actual) ** 2).sum()


def test_forecast_rises_when_views_surge_within_the_hour(spark, held_out_dir):
    surge = [make_action(-5, CUTOFF_S - 1 - 7 * user, user=user) for user in range(40)]
    forecast_df = next_hour.forecast_views(
        read_actions(spark, held_out_dir).union(make_actions_df(spark, surge)), CUTOFF_S
    )
    assert forecast_df.filter("item_id = -5").first().predicted_cnt > 40


def test_top_five_probabilities_beat_constant_and_previous_hour_baselines(
    spark, held_out_dir
):
    result_df = estimates.predict_next_top_five(spark, held_out_dir)
    (probability, reported), (_, previous, _, actual) = get_predictions_and_actuals(
        result_df, held_out_dir
    )
    assert (reported == actual).all() and (
        (probability >= 0) & (probability <= 1)
    ).all()
    assert ((probability - actual) ** 2).mean() < 0.8 * min(
        actual.var(), ((previous - actual) ** 2).mean()
    )


def test_top_five_probabilities_beat_baselines_on_earlier_day(spark, held_out_dir):
    actions_df = read_actions(spark, held_out_dir)
    rows = collect_sorted(next_hour.predict_leaders(actions_df, CUTOFF_S - DAY_S))
    ground_truth = sorted(
        run_duckdb_query(
            held_out_dir, ACTIVE_ITEMS_SQL.format(cutoff_s=CUTOFF_S - DAY_S)
        )
    )
    probability, (_, previous, _, actual) = (
        np.array([row[3] for row in rows]),
        np.array([row[2:] for row in ground_truth], float).T,
    )
    assert ((probability - actual) ** 2).mean() < min(
        actual.var(), ((previous - actual) ** 2).mean()
    )


@pytest.mark.parametrize("model", [next_hour.forecast_views, next_hour.predict_leaders])
def test_predictions_have_no_leakage_from_target_hour_or_later(
    spark, sample_dir, model
):
    noon_s = CUTOFF_S + 12 * 3600
    actions_df = read_actions(spark, sample_dir)
    with_future, without_future = (
        collect_sorted(
            model(input_df, CUTOFF_S).filter(F.col("hour_start_ms") <= noon_s * 1000)
        )
        for input_df in (actions_df, actions_df.filter(F.col("ts_s") < noon_s))
    )
    assert [row[:3] for row in with_future] == [row[:3] for row in without_future]
    assert [row[3] for row in with_future] == pytest.approx(
        [row[3] for row in without_future], abs=1e-5
    )


@pytest.mark.parametrize("model", [next_hour.forecast_views, next_hour.predict_leaders])
def test_predictions_are_finite_for_edge_cases_and_cold_start(spark, odd_dir, model):
    (predicted, _), _ = get_predictions_and_actuals(
        model(read_actions(spark, odd_dir), CUTOFF_S), odd_dir
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    ((*_, cold_start_prediction, _),) = collect_sorted(
        model(make_actions_df(spark, [make_action(1, CUTOFF_S)]), CUTOFF_S)
    )
    assert 0 <= cold_start_prediction <= 1


def test_clusters_have_lower_inertia_than_grouping_by_peak_six_hour_period(
    spark, held_out_dir
):
    hourly_counts_sql = ", ".join(
        f"count(*) FILTER (ts_s // 3600 % 24 = {hour})" for hour in range(24)
    )
    frequent_items_sql = f"SELECT item_id, {hourly_counts_sql} FROM page_views GROUP BY item_id HAVING count(*) >= 20"
    items = np.array(sorted(run_duckdb_query(held_out_dir, frequent_items_sql)))
    counts = items[:, 1:]
    shares = counts / counts.sum(axis=1, keepdims=True)

    def compute_inertia(labels):
        return sum(
            shares[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    result = np.array(
        collect_sorted(estimates.cluster_daily_profiles(spark, held_out_dir))
    )
    assert (
        result[:, :3]
        == np.column_stack([items[:, 0], counts.sum(axis=1), counts.argmax(axis=1)])
    ).all()
    assert set(result[:, 3]) == {0, 1, 2, 3}
    assert compute_inertia(result[:, 3]) < compute_inertia(
        counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )
    centroids = np.array(
        [shares[result[:, 3] == label].mean(axis=0) for label in range(4)]
    )
    assert (
        ((shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == result[:, 3]
    ).all()


def test_clustering_groups_identical_profiles_and_excludes_rare_items(spark):
    def make_views(item, repeats, hours):
        return [make_action(item, 3600 * hour) for hour in hours] * repeats

    actions = (
        make_views(1, 10, [2, 3])
        + make_views(2, 30, [2, 3])
        + make_views(3, 20, [20])
        + make_views(4, 19, [20])
    )
    clusters = dict(
        profiles.cluster_profiles(make_actions_df(spark, actions))
        .select("item_id", "cluster_no")
        .collect()
    )
    assert sorted(clusters) == [1, 2, 3] and clusters[1] == clusters[2] != clusters[3]


def test_recommendations_beat_popularity_baseline(spark, held_out_dir):
    baseline_hits_sql = f"""{HISTORY_SQL}
        SELECT count(hit) FROM (
            SELECT user_id, item_id
            FROM (SELECT DISTINCT user_id FROM seen), (SELECT item_id, count(*) AS viewers FROM seen GROUP BY 1)
            WHERE (user_id, item_id) NOT IN (SELECT (user_id, item_id) FROM seen)
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY viewers DESC, item_id) <= 5
        ) LEFT JOIN next_day USING (user_id, item_id)
    """
    hits = (
        estimates.personalized_trending(spark, held_out_dir)
        .filter("viewed_next_day")
        .count()
    )
    assert hits > 1.05 * run_duckdb_query(held_out_dir, baseline_hits_sql)[0][0]


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_every_user_gets_five_unseen_items_or_all_remaining(spark, request, data):
    checks_sql = f"""{HISTORY_SQL},
        users AS (SELECT user_id, (SELECT count(DISTINCT item_id) FROM seen) - count(*) AS unseen FROM seen GROUP BY 1)
        SELECT coalesce(list(row_num ORDER BY row_num) FILTER (row_num > 0), []) = range(1, least(5, unseen) + 1),
               count(item_id) = count(DISTINCT item_id) FILTER (
                   item_id IN (SELECT item_id FROM seen)
                   AND (user_id, item_id) NOT IN (SELECT (user_id, item_id) FROM seen)
               ),
               count(*) FILTER (viewed_next_day <> coalesce(hit, false)) = 0 AND unseen IS NOT NULL
        FROM users FULL JOIN (result LEFT JOIN next_day USING (user_id, item_id)) USING (user_id)
        GROUP BY user_id, unseen
    """
    data_dir = request.getfixturevalue(data)
    assert set(
        run_duckdb_query(
            data_dir, checks_sql, estimates.personalized_trending(spark, data_dir)
        )
    ) == {(True,) * 3}


def test_co_viewed_item_ranks_above_more_popular_item(spark):
    co_views = [
        make_action(item, T0 + item, user=user)
        for user in range(10, 30)
        for item in (1, 2)
    ]
    popular_views = [make_action(3, T0, user=user) for user in range(30, 55)]
    recommendations_df = recommend.recommend(
        make_actions_df(
            spark,
            [
                *co_views,
                *popular_views,
                make_action(1, T0, user=1),
                make_action(4, T0, user=2),
            ],
        )
    )
    assert collect_sorted(recommendations_df.filter("user_id <= 2")) == [
        (1, 1, 2),
        (1, 2, 3),
        (1, 3, 4),
        (2, 1, 3),
        (2, 2, 1),
        (2, 3, 2),
    ]


def test_candidate_search_continues_past_seen_items(spark):
    spoke_views = [
        make_action(item, T0 + offset_s, user=spoke)
        for spoke in range(1, 201)
        for offset_s, item in enumerate([0, spoke])
    ]
    crawler_views = [make_action(item, T0 + 3600 * item, user=0) for item in range(199)]
    recommendations_df = recommend.recommend(
        make_actions_df(spark, spoke_views + crawler_views)
    )
    assert collect_sorted(recommendations_df.filter("user_id = 0")) == [
        (0, 1, 199),
        (0, 2, 200),
    ]


@pytest.mark.parametrize("data", ["held_out_dir", "odd_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, data):
    data_dir = request.getfixturevalue(data)
    recommendations_df = recommend.recommend(
        select_signed_in_views(read_actions(spark, data_dir))
    )
    assert collect_sorted(recommendations_df) == sorted(
        run_duckdb_query(data_dir, BRUTE_FORCE_TOP_ITEMS_SQL)
    )


def test_item_ranked_low_in_several_candidate_lists_can_rank_first_overall(spark):
    seed_items, shared_item = range(1, 7), 9999
    transitions = [
        (seed_item, 1000 * seed_item + i)
        for seed_item in seed_items
        for i in range(130)
        for _ in range(3)
    ]
    transitions += [
        (seed_item, shared_item) for seed_item in seed_items for _ in range(2)
    ]
    background_views = [
        make_action(item, T0 + offset_s, user=user)
        for user, transition in enumerate(transitions, 1)
        for offset_s, item in enumerate(transition)
    ]
    background_views += [make_action(-user, T0, user=-user) for user in range(1, 5000)]
    target_user_views = [
        make_action(seed_item, T0 + 3600 * seed_item, user=0)
        for seed_item in seed_items
    ]
    recommendations_df = recommend.recommend(
        make_actions_df(spark, background_views + target_user_views)
    )
    assert [
        item for _, _, item in collect_sorted(recommendations_df.filter("user_id = 0"))
    ] == [shared_item, 1000, 1001, 1002, 1003]


def test_audit_flags_inflated_views_but_not_organic_spike(spark, sample_dir):
    actions_df = read_actions(spark, sample_dir)
    shoppers = [
        user
        for (user,) in run_duckdb_query(
            sample_dir, "SELECT user_id FROM steps GROUP BY 1 ORDER BY 1 LIMIT 50"
        )
    ]
    noon_s = CUTOFF_S - 12 * 3600
    # Four synthetic traffic patterns; only the last is organic.
    viewers_by_item = {
        -11: [shoppers[0]] * 60,
        -12: [None] * 60,
        -13: range(-100, -40),
        -14: shoppers,
    }
    injected_views = [
        make_action(item, noon_s + i, user=user)
        for item, users in viewers_by_item.items()
        for i, user in enumerate(users)
    ]
    injected_views += [
        make_action(10 * user - decoy, noon_s - decoy, user=user)
        for user in viewers_by_item[-13]
        for decoy in range(3)
    ]

    audit_rows = inflation.audit_ranking(
        actions_df.union(make_actions_df(spark, injected_views))
    ).collect()
    audit_by_item = {
        row.item_id: row
        for row in audit_rows
        if row.window_end_ms == (noon_s + 300) * 1000
    }
    assert [audit_by_item[item].reason for item in viewers_by_item] == [
        "reloads",
        "signed_out_flood",
        "throwaway_accounts",
        None,
    ]
    assert (
        audit_by_item[-14].row_num,
        audit_by_item[-14].fair_row_num,
        audit_by_item[-14].plausible_cnt,
    ) == (4, 1, 50)
    assert all(
        row.cnt > 3 * row.viewers
        for row in audit_rows
        if row.is_inflated and row.item_id not in viewers_by_item
    )


def test_recommendations_are_unchanged_when_user_is_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(recommend, "ENTRIES_PER_TASK", 45)
    monkeypatch.setattr(recommend, "PAGE_ENTRIES", 4)
    transitions = [(0, item) for item in range(1, 21) for _ in range(item)]
    background_views = [
        make_action(item, T0 + offset_s, user=user)
        for user, transition in enumerate(transitions, 1)
        for offset_s, item in enumerate(transition)
    ]
    heavy_user_views = [
        make_action(item, T0 + 3600 * item, user=-1) for item in (0, 101, 102, 103)
    ]
    recommendations_df = recommend.recommend(
        make_actions_df(
            spark, [*background_views, *heavy_user_views, make_action(0, T0, user=0)]
        )
    )
    assert collect_sorted(recommendations_df.filter("user_id <= 0")) == [
        (user, rank, 21 - rank) for user in (-1, 0) for rank in range(1, 6)
    ]
