"""Tests for account ring detection, using synthetic users."""

import random

from tests.helpers import (
    T0,
    make_action,
    make_actions_df,
    assert_matches_sql,
    collect_sorted,
    with_ids,
    write_tables,
)
from trendrank.jobs.ring_review import publish_rings
from trendrank.plans.items import find_account_rings


def make_views(items_by_user):
    return [
        make_action(item, T0 + item, user=user)
        for user, items in items_by_user.items()
        for item in items
    ]


def test_accounts_link_at_70_percent_similarity_and_group_transitively(spark, tmp_path):
    linked_users = {3: range(10), 2: range(7), 4: [*range(1, 11), 5, 5]}
    unlinked_users = {
        5: range(4, 10),
        6: range(50, 54),
        7: range(50, 54),
        None: range(10),
    }
    next_hour_views = [make_action(item, T0 + 3600, user=8) for item in range(10)]
    accounts_df = publish_rings(
        make_actions_df(
            spark, make_views(linked_users | unlinked_users) + next_hour_views
        ),
        tmp_path,
    )
    assert collect_sorted(accounts_df) == [
        (2, 7, 2, 3, 5, 5),
        (3, 10, 2, 3, 5, 5),
        (4, 10, 2, 3, 5, 5),
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/rings/current")) == [
        (2, 3, 5, 5)
    ]


def test_finds_all_links_when_every_item_is_frequent(spark, tmp_path):
    rng = random.Random(1)
    items_by_user = {
        user: rng.sample(range(18), rng.randint(5, 10)) for user in range(250)
    }
    data_dir = write_tables(tmp_path, shop_actions=with_ids(make_views(items_by_user)))
    rings_df = find_account_rings(spark, data_dir)
    assert rings_df.select("ring_id").distinct().count() > 5
    assert_matches_sql(rings_df, data_dir, "find_account_rings")
