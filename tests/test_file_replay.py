"""Tests for ranking each file's events in line order. The invalid lines are synthetic."""

import pytest

from tests.helpers import (
    T0,
    run_duckdb_query,
    assert_matches_sql,
    add_log_file,
    collect_sorted,
)
from trendrank import RankingSpec
from trendrank.sinks.quarantine import InvalidInputError, quarantine_log
from trendrank.sinks.versioned import VersionedTable
from trendrank.sources.lines import write_lines
from trendrank.sources.tables import read_table
from trendrank.streaming.closing import OPEN_PANES, late_views_table
from trendrank.streaming.file_replay import (
    LATE_LINES_SCHEMA,
    STATE_SCHEMA,
    file_rankings_table,
    replay_files,
)

TWO_MINUTE_SPEC = RankingSpec(size_s=120, slide_s=60, top_n=1)


def make_log_line(item, offset_s, behavior="pv"):
    return f"1,{item},1,{behavior},{T0 + offset_s}"


@pytest.mark.parametrize("piece_lines", [2, 100])
def test_late_views_are_excluded_from_windows_closed_earlier_in_same_file(
    spark, tmp_path, piece_lines
):
    add_log_file(
        tmp_path / "in",
        [
            make_log_line(1, 0),
            make_log_line(9, 60, "buy"),
            make_log_line(2, 1),
            "",
            make_log_line(2, 2),
            make_log_line(3, -999),
        ],
        "a.csv",
    )
    add_log_file(tmp_path / "in", [make_log_line(4, 1)], "b.csv")
    replay_files(
        spark,
        tmp_path / "in",
        tmp_path,
        tmp_path / "checkpoint",
        piece_lines,
        TWO_MINUTE_SPEC,
    )

    first_end_ms = (T0 + 60) * 1000
    second_end_ms = (T0 + 120) * 1000
    expected = [
        ("a.csv", 1, first_end_ms, 1),
        ("a.csv", 2, second_end_ms, 2),
        ("b.csv", 4, first_end_ms, 1),
        ("b.csv", 4, second_end_ms, 1),
    ]
    assert (
        collect_sorted(file_rankings_table(spark, tmp_path).read().drop("row_num"))
        == expected
    )
    late_df = (
        late_views_table(spark, tmp_path, LATE_LINES_SCHEMA)
        .read()
        .select("file_name", "line_no", "windows_missed")
    )
    assert collect_sorted(late_df) == [
        ("a.csv", 3, 1),
        ("a.csv", 5, 1),
        ("a.csv", 6, 2),
    ]
    quarantined_df = quarantine_log(spark, tmp_path / "quarantine").read()
    assert collect_sorted(quarantined_df.select("file_name", "line_no")) == [
        ("a.csv", 4)
    ]
    assert (
        VersionedTable(spark, tmp_path / "checkpoint" / OPEN_PANES, STATE_SCHEMA)
        .read()
        .isEmpty()
    )


def test_interrupted_replay_resumes_from_checkpoint(
    spark, odd_dir, tmp_path, monkeypatch
):
    input_dir = write_lines(
        read_table(spark, odd_dir, "action_lines"), f"{tmp_path}/in"
    )
    original_replace = VersionedTable.replace

    def fail_after_publishing_second_chunk(table, rows, piece):
        if piece == 1:
            raise InterruptedError
        original_replace(table, rows, piece=piece)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "replace", fail_after_publishing_second_chunk)
        replay_files(
            spark, input_dir, tmp_path, tmp_path / "checkpoint", piece_lines=80
        )
    for _ in range(2):
        replay_files(spark, input_dir, tmp_path, tmp_path / "checkpoint", piece_lines=7)
    with pytest.raises(ValueError, match="another checkpoint"):
        replay_files(spark, input_dir, tmp_path, tmp_path / "new-checkpoint")

    assert_matches_sql(
        file_rankings_table(spark, tmp_path).read(), odd_dir, "trending_file_replay"
    )
    expected_invalid_count = run_duckdb_query(
        odd_dir,
        "SELECT (SELECT count(*) FROM action_lines) - count(*) FROM file_events",
    )
    assert [
        (quarantine_log(spark, tmp_path / "quarantine").read().count(),)
    ] == expected_invalid_count


def test_strict_replay_error_reports_file_and_line_number(spark, tmp_path):
    add_log_file(tmp_path / "in", [make_log_line(1, 0), "header"], "a.csv")
    with pytest.raises(InvalidInputError, match="a.csv at line 2"):
        replay_files(
            spark,
            tmp_path / "in" / "a.csv",
            tmp_path,
            tmp_path / "checkpoint",
            strict=True,
        )
