"""Tests for sliding-window counts and rankings against worked examples and brute-force results."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import (
    FIRST_REPORT,
    SMALL_LOG,
    SMALL_LOG_RANKING,
    T0,
    make_action,
    make_actions_df,
    brute_force_counts,
    brute_force_ranking,
    collect_sorted,
)
from trendrank import RankingSpec
from trendrank.analytics.lateness import count_on_time_views
from trendrank.analytics.rankings import rank_all_items, top_by_viewers
from trendrank.operators.events import parse_valid_events
from trendrank.operators.ranking import format_reports, compute_key_bounds, top_items
from trendrank.operators.sql import RANK_EVENTS_SQL, create_events_view, run_sql
from trendrank.operators.windows import aggregate_windows, window_counts
from trendrank.sources.tables import read_actions

spec_strategy = st.builds(
    lambda slide_s, extra_s, n: RankingSpec(
        size_s=slide_s + extra_s, slide_s=slide_s, top_n=n
    ),
    st.integers(1, 12),
    st.integers(0, 30),
    st.integers(1, 3),
)
# Each view is (item ID, event time, user ID, arrival time).
views_strategy = st.lists(
    st.tuples(
        st.integers(-1, 4), st.integers(0, 90), st.integers(1, 3), st.integers(0, 9)
    ),
    min_size=15,
    max_size=60,
)
few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
uneven_windows = example(
    spec=RankingSpec(size_s=25, slide_s=10, top_n=2),
    views=[(i % 3, 7 * i % 61, i % 2, i // 4) for i in range(40)],
)


def make_views_df(spark, views):
    return make_actions_df(
        spark,
        [
            make_action(item, ts_s, user=user, received_s=received_s)
            for item, ts_s, user, received_s in views
        ],
    )


@pytest.fixture
def small_log(spark):
    return parse_valid_events(
        spark.createDataFrame([(line,) for line in SMALL_LOG], "line_text STRING")
    )


def test_every_view_counts_in_twelve_windows(small_log):
    assert tuple(window_counts(small_log).agg(F.count("*"), F.sum("cnt")).first()) == (
        73,
        12 * 12,
    )


def test_ties_break_by_lowest_item_id_without_exceeding_top_n(small_log):
    assert collect_sorted(top_items(small_log)) == SMALL_LOG_RANKING


def test_report_uses_zero_based_ranks_and_given_time_zone(small_log):
    ranking = top_items(small_log)
    assert collect_sorted(format_reports(ranking))[0] == (
        (T0 + 300) * 1000,
        FIRST_REPORT,
    )
    assert collect_sorted(format_reports(ranking, "Asia/Shanghai"))[0][
        1
    ] == FIRST_REPORT.replace("01:05", "09:05")


@few_examples
@uneven_windows
@given(spec=spec_strategy, views=views_strategy)
def test_count_and_ranking_implementations_match_brute_force(spark, spec, views):
    events = make_views_df(spark, views)
    counts = brute_force_counts([view[:2] for view in views], spec)
    expected_counts = sorted((*key, cnt) for key, cnt in counts.items())
    assert collect_sorted(window_counts(events, spec)) == expected_counts
    assert (
        collect_sorted(aggregate_windows(events, ["item_id"], [F.count("*")], spec))
        == expected_counts
    )

    create_events_view(events)
    assert collect_sorted(top_items(events, spec)) == brute_force_ranking(
        counts, spec.top_n
    )
    assert collect_sorted(run_sql(spark, RANK_EVENTS_SQL, spec)) == brute_force_ranking(
        counts, spec.top_n
    )


@few_examples
@uneven_windows
@given(spec=spec_strategy, views=views_strategy)
def test_distinct_viewers_match_brute_force(spark, spec, views):
    viewer_counts = defaultdict(int)
    for (item, _), end_ms in brute_force_counts(
        [((item, user), ts_s) for item, ts_s, user, _ in views], spec
    ):
        viewer_counts[item, end_ms] += 1
    assert collect_sorted(
        top_by_viewers(make_views_df(spark, views), spec).drop("cnt")
    ) == brute_force_ranking(viewer_counts, spec.top_n)


@few_examples
@uneven_windows
@given(spec=spec_strategy, views=views_strategy)
def test_counts_with_watermark_delay_match_row_by_row_replay(spark, spec, views):
    delay_s, expected = 7, defaultdict(int)
    for item, ts_s, _, received_s in views:
        watermark_s = max(
            (other[1] for other in views if other[3] < received_s), default=-1
        )
        for _, end_ms in brute_force_counts([(item, ts_s)], spec):
            if end_ms // 1000 + delay_s > watermark_s:
                expected[item, end_ms] += 1
    counts = count_on_time_views(make_views_df(spark, views), delay_s, spec)
    assert collect_sorted(counts) == sorted(
        (*key, cnt) for key, cnt in expected.items()
    )


def test_full_ranking_is_unchanged_when_windows_are_split_across_tasks(
    spark, sample_dir
):
    actions = read_actions(spark, sample_dir)
    assert len(compute_key_bounds(actions, "item_id", keys_per_task=30)) >= 8
    assert collect_sorted(rank_all_items(actions, items_per_task=30)) == collect_sorted(
        rank_all_items(actions)
    )


def test_large_top_n_returns_all_items(small_log):
    assert collect_sorted(
        top_items(small_log, RankingSpec(top_n=50_000))
    ) == collect_sorted(rank_all_items(small_log))


def test_behavior_is_bound_as_sql_parameter(spark):
    create_events_view(
        make_actions_df(
            spark, [make_action(1, T0), make_action(2, T0, "pv' OR '1' = '1")]
        )
    )
    ranking = run_sql(spark, RANK_EVENTS_SQL, RankingSpec(behavior="pv' OR '1' = '1"))
    assert {row.item_id for row in ranking.collect()} == {2}


@pytest.mark.parametrize(
    "unusable", [{"slide_s": 0}, {"slide_s": 3601}, {"size_s": -1}, {"top_n": 0}]
)
def test_ranking_spec_rejects_invalid_settings(unusable):
    with pytest.raises(ValueError):
        RankingSpec(**unusable)
