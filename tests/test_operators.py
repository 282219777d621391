import itertools
import random

import numpy as np
import pytest

from tests.helpers import T0, make_action, make_actions_df, collect_sorted
from trendrank.operators.changelog import (
    as_additions,
    compute_changelog,
    materialize_changelog,
)
from trendrank.operators.graph import connected_components, page_rank
from trendrank.operators.running import with_max_before
from trendrank.operators.sessions import build_item_transitions


def test_running_max_carries_across_blocks_and_nulls(spark):
    rng = random.Random(1)
    rows = [
        (group, position, rng.choice([None, position + rng.randint(-50, 50)]))
        for group in "ab"
        for position in rng.sample(range(-99, 99), 70)
    ]
    expected = {
        (group, position): max(
            (v for g, p, v in rows if g == group and p < position and v is not None),
            default=None,
        )
        for group, position, _ in rows
    }
    df = spark.createDataFrame(rows, "name STRING, position BIGINT, value BIGINT")
    result_df = with_max_before(
        df, "value", "position", "before", block_bits=3, groups=["name"]
    )
    assert {
        (row.name, row.position): row.before for row in result_df.collect()
    } == expected


def test_changelog_contains_only_changes_and_reproduces_new_table(spark):
    before_df = spark.createDataFrame(
        [(1, 5), (2, 4), (3, None)], "item_id BIGINT, cnt BIGINT"
    )
    after_df = spark.createDataFrame([(1, 6), (3, None), (4, 1)], before_df.schema)
    changelog_df = compute_changelog(before_df, after_df)
    assert collect_sorted(changelog_df) == [
        (False, 1, 5),
        (False, 2, 4),
        (True, 1, 6),
        (True, 4, 1),
    ]
    assert collect_sorted(
        materialize_changelog(as_additions(before_df).union(changelog_df))
    ) == collect_sorted(after_df)


def test_transitions_are_complete_when_same_user_and_timestamp_span_partitions(spark):
    items = random.Random(2).choices(range(4), k=300)
    other_user_views = [
        make_action(1, T0, user=2),
        make_action(2, T0 + 1800, user=2),
        make_action(3, T0 + 3601, user=2),
    ]
    transitions_df = build_item_transitions(
        make_actions_df(
            spark, [make_action(item, T0) for item in items] + other_user_views
        )
    )
    assert collect_sorted(transitions_df) == sorted(
        [(1, a, b) for a, b in itertools.pairwise(items) if a != b] + [(2, 1, 2)]
    )


def test_page_rank_matches_matrix_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 0, 1), (3, 2, 5), (1, 4, 1)]
    transitions = np.zeros((5, 5))
    for src, dst, weight in edges:
        transitions[src, dst] = weight
    transitions[4] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.full(5, 0.2)
    for _ in range(7):
        expected = 0.15 / 5 + 0.85 * expected @ transitions

    scores_df = page_rank(
        spark.createDataFrame(edges, "src BIGINT, dst BIGINT, weight BIGINT"),
        iterations=7,
    )
    assert [score for _, score, _ in collect_sorted(scores_df)] == pytest.approx(
        expected, rel=1e-12
    )


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain_nodes = random.Random(3).sample(range(200), 200)
    star_edges = [(1500, spoke) for spoke in range(1000, 1100)]
    edges = [
        *itertools.pairwise(chain_nodes),
        *star_edges,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-2, -1),
    ]
    expected = [(n, -3) for n in (-3, -2, -1)] + [(n, 0) for n in range(200)]
    expected += [(n, 1000) for n in [*range(1000, 1100), 1500]]
    assert (
        collect_sorted(
            connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
        )
        == expected
    )
