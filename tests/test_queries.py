"""Tests that compare every query with an exact result against its reference SQL."""

import pytest

from tests.helpers import assert_matches_sql
from trendrank.plans.catalog import QUERIES
from trendrank.plans.sql import get_standalone_sql

EXACT_QUERIES = [name for name in QUERIES if get_standalone_sql(name)]

# Queries that fit a model, iterate, divide by a total or read back a table that is never written on empty input.
EMPTY_INPUT_SENSITIVE_QUERIES = [
    "trending_report",
    "trending_file_replay",
    "consumer_group_handover",
    "compact_event_table",
    "find_account_rings",
    "archive_topic",
    "live_ranking_upsert",
    "merge_window_counts",
    "decayed_popularity",
    "browsed_item_groups",
    "item_flow_rank",
    "forecast_hourly_views",
    "cluster_daily_profiles",
    "personalized_trending",
    "detect_inflated_views",
]


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, name)


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_QUERIES)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
