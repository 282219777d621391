"""Small test cases with hand-computed results. Window 1 is the first window that ends after T0."""

import pytest

from tests.helpers import (
    T0,
    make_action,
    utc_datetime,
    make_message,
    collect_sorted,
    with_ids,
    write_tables,
)
from trendrank.plans.catalog import QUERIES


def nth_window_end_ms(window):
    return (T0 + 300 * window) * 1000


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, actions=(), window=None, **tables):
        result = QUERIES[name](
            spark, write_tables(tmp_path, shop_actions=with_ids(actions), **tables)
        )
        return collect_sorted(
            result.filter(f"window_end_ms = {nth_window_end_ms(window)}").drop(
                "window_end_ms"
            )
            if window
            else result
        )

    return run_query


def test_late_views_retract_rank_in_next_refresh(run):
    actions = [make_action(1, T0), *[make_action(2, T0, received_s=T0 + 3600)] * 2]
    assert run("ranking_changelog", actions, window=1) == [
        (nth_window_end_ms(12), True, 1, 1, 1),
        (nth_window_end_ms(24), False, 1, 1, 1),
        (nth_window_end_ms(24), True, 1, 1, 2),
        (nth_window_end_ms(24), True, 2, 2, 1),
    ]


def test_longer_watermark_delay_misses_fewer_windows(run):
    actions = [
        make_action(2, T0),
        make_action(9, T0 + 610, "buy"),
        make_action(1, T0, received_s=T0 + 611),
    ]
    expected_losses = [
        (0, 1, 0, 2, 2),
        (10, 1, 0, 2, 2),
        (60, 1, 0, 1, 1),
        (300, 1, 0, 1, 1),
    ]
    assert run("lateness_tradeoff", actions) == expected_losses + [
        (delay_s, 0, 0, 0, 0) for delay_s in (1800, 7200, 86400)
    ]


def test_funnel_counts_steps_within_one_day_after_first_view(run):
    views = [make_action(1, T0 + 10, user=user) for user in (1, 1, 2, 3, None)]
    carts = [
        make_action(1, T0 + 10, "cart", user=1),
        make_action(1, T0 + 9, "cart", user=2),
        make_action(1, T0 + 20, "cart", user=4),
    ]
    purchases = [
        make_action(1, T0 + 86409, "buy", user=2),
        make_action(1, T0 + 86410, "buy", user=3),
    ]
    assert run("trending_funnel", views + carts + purchases, window=1) == [
        (1, 1, 3, 1, 1)
    ]


def test_keeps_all_items_tied_at_top_five_cutoff(run):
    actions = [
        make_action(item, T0)
        for item, view_count in enumerate([3, 3, 2, 2, 2, 2, 1])
        for _ in range(view_count)
    ]
    expected = [(0, 3, 1, 2), (1, 3, 1, 2), *((item, 2, 3, 4) for item in range(2, 6))]
    assert run("trending_with_ties", actions, window=1) == expected


def test_risers_are_ranked_by_hour_over_hour_gain(run):
    hourly_counts = {1: (5, 6), 2: (0, 2), 3: (2, 2), 4: (1, 0)}
    actions = [
        make_action(item, T0 + 3600 * hour)
        for item in hourly_counts
        for hour in (0, 1)
        for _ in range(hourly_counts[item][hour])
    ]
    assert run("fastest_risers", actions, window=13) == [
        (1, 6, 5, 1, 2),
        (2, 2, 0, 2, 1),
    ]


def test_rank_movements_are_classified_as_entered_left_up_or_down(run):
    actions = [make_action(item, T0 + 300) for item in (1, 1, 2)] + [make_action(3, T0)]
    actions += [make_action(item, T0 + 3600) for item in (2, 2, 4)]
    expected = [
        (1, 2, 1, "down"),
        (2, 1, 2, "up"),
        (3, None, 3, "left"),
        (4, 3, None, "entered"),
    ]
    assert run("rank_movements", actions, window=13) == expected


def test_one_window_gap_ends_streak(run):
    actions = [
        make_action(1, T0),
        make_action(1, T0 + 3900),
        make_action(2, T0),
        make_action(2, T0 + 300),
        make_action(2, T0 + 3900),
    ]
    expected = [
        (1, nth_window_end_ms(1), nth_window_end_ms(12), 12, 1, 1),
        (1, nth_window_end_ms(14), nth_window_end_ms(25), 12, 1, 1),
        (2, nth_window_end_ms(1), nth_window_end_ms(25), 25, 1, 2),
    ]
    assert run("top_five_streaks", actions) == expected


def test_spike_exceeds_mean_by_more_than_three_standard_deviations(run):
    history = [
        make_action(item, T0 - 3600 * hour)
        for item in (1, 2)
        for hour in range(1, 13)
        for _ in range(4)
    ]
    actions = (
        history
        + [make_action(1, T0)] * 8
        + [make_action(2, T0)] * 9
        + [make_action(3, T0)] * 5
    )
    assert run("view_spikes", actions) == [
        (2, nth_window_end_ms(0), 9, 2.0, 2.0),
        (3, nth_window_end_ms(0), 5, 0.0, 0.0),
    ]


def test_consumer_lag_handles_offset_rewind_and_duplicate_messages(run):
    messages = [
        make_message(0, offset, "text", appended_s=T0 + offset)
        for offset in (1, 4, 4, 9)
    ]
    commits = [
        ("group", "shop-actions", *partition_offset, utc_datetime(T0 + n))
        for n, partition_offset in enumerate([(0, 9), (0, 3), (1, 0)])
    ]
    expected = [
        ("group", "shop-actions", 0, 3, 2, (T0 + 4) * 1000),
        ("group", "shop-actions", 1, 0, 0, None),
    ]
    assert (
        run("consumer_lag", action_messages=messages, offset_commits=commits)
        == expected
    )
