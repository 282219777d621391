import pytest

from tests.helpers import T0, make_action, make_actions_df, collect_sorted
from trendrank.jobs.event_table import (
    action_table,
    compact,
    describe_dates,
    load_actions,
)
from trendrank.sinks.versioned import list_superseded_folders
from trendrank.storage import Folder


@pytest.fixture
def table(spark, tmp_path):
    """Load four hourly batches, each with rows for one date and a null-timestamp row. The first adds a next-day row."""
    hours = [T0 + 3600 * hour for hour in range(4)]
    actions = [
        make_action(1, ts_s, received_s=hour)
        for hour in hours
        for ts_s in [T0] * 25 + [None]
    ]
    load_actions(
        make_actions_df(spark, [*actions, make_action(2, T0 + 86400, received_s=T0)]),
        tmp_path,
    )
    return str(tmp_path)


def get_row_and_file_counts(spark, table_path):
    return [
        (row[1], row[-1]) for row in collect_sorted(describe_dates(spark, table_path))
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(spark, table):
    event_table = action_table(spark, table)
    before_df = event_table.read()
    untouched_parts = event_table.parts(["2017-11-27"])
    assert get_row_and_file_counts(spark, table) == [(4, 4), (100, 4), (1, 1)]

    compact(spark, table, rows_per_file=50)
    assert get_row_and_file_counts(spark, table) == [(4, 1), (100, 2), (1, 1)]
    assert (
        collect_sorted(event_table.read()) == collect_sorted(before_df)
        and event_table.parts(["2017-11-27"]) == untouched_parts
    )
    assert len(list_superseded_folders(spark, table)) == 5

    compacted_parts = event_table.parts()
    compact(spark, table, rows_per_file=50)
    load_actions(make_actions_df(spark, [make_action(1, T0)]), table)
    assert event_table.parts() == compacted_parts


def test_compaction_preserves_concurrent_load(spark, table, monkeypatch):
    original_move_to = Folder.move_to

    def load_then_move(staged, target):
        monkeypatch.undo()
        load_actions(
            make_actions_df(spark, [make_action(3, T0, received_s=T0 + 4 * 3600)]),
            table,
        )
        assert action_table(spark, table).read().count() == 106
        original_move_to(staged, target)

    monkeypatch.setattr(Folder, "move_to", load_then_move)
    compact(spark, table)
    assert get_row_and_file_counts(spark, table) == [(4, 1), (101, 2), (1, 1)]


def test_failed_compaction_leaves_table_unchanged_and_can_be_retried(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_to", lambda *_: 1 / 0)
        compact(spark, table)
    assert get_row_and_file_counts(spark, table) == [(4, 4), (100, 4), (1, 1)]
    compact(spark, table)
    assert get_row_and_file_counts(spark, table) == [(4, 1), (100, 1), (1, 1)]


def test_conflicting_compaction_is_rejected(spark, table):
    event_table = action_table(spark, table)
    stale_parts = event_table.parts()
    compact(spark, table)
    with pytest.raises(ValueError, match="another writer"):
        event_table.rewrite(stale_parts, lambda df: df)
    assert event_table.read().count() == 105
