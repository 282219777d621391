from datetime import date

import pytest

from tests.helpers import (
    FIRST_REPORT,
    SMALL_LOG,
    SMALL_LOG_RANKING,
    T0,
    make_action,
    make_actions_df,
    make_arrow_table,
    add_log_file,
    make_message,
    collect_sorted,
)
from trendrank import RankingSpec
from trendrank.analytics.rankings import find_crawlers
from trendrank.functions.time import DAY_S, midnight_s
from trendrank.jobs.boards import publish_boards
from trendrank.jobs.count_history import (
    downsample_history,
    history_table,
    write_history,
)
from trendrank.jobs.count_table import count_table, merge_load
from trendrank.jobs.log_files import (
    rank_all_feeds,
    rank_files_with_sql,
    report_files,
    sql_changelog,
)
from trendrank.jobs.ranking_table import backfill, publish_rankings, ranking_table
from trendrank.sinks.quarantine import InvalidInputError
from trendrank.sources.tables import read_actions, read_table
from trendrank.storage import Folder

HOURLY_SPEC = RankingSpec(slide_s=3600)
DAY_1 = date(2025, 3, 1)
DAY_2 = date(2025, 3, 2)
DAY_3 = date(2025, 3, 3)

# Synthetic purchase record with a non-numeric item ID.
MALFORMED_LINE = f"1,oops,100,buy,{T0}"


@pytest.fixture
def logs(tmp_path):
    add_log_file(tmp_path / "logs", [*SMALL_LOG, MALFORMED_LINE], "shop.csv")
    return tmp_path / "logs"


def test_rerun_does_not_duplicate_reports_or_quarantined_lines(spark, logs, tmp_path):
    for _ in range(2):
        report_files(spark, logs, tmp_path)
    report_text = "".join(
        part_file.read_text("utf-8")
        for part_file in sorted(tmp_path.glob("reports/current/*.txt"))
    )
    assert (
        report_text.startswith(f"{FIRST_REPORT}\n")
        and report_text.count("========") == 13
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/current")
    rejected_df = quarantine_df.select("file_name", "line_no", "line_text", "reason")
    assert collect_sorted(rejected_df) == [
        ("shop.csv", len(SMALL_LOG) + 1, MALFORMED_LINE, "bad_item_id")
    ]


def test_console_report_uses_custom_spec_and_time_zone(spark, logs, tmp_path, capsys):
    report_files(
        spark,
        logs,
        tmp_path,
        RankingSpec("buy", 600, 600, 1),
        zone="Europe/Berlin",
        console=True,
    )
    assert (
        capsys.readouterr().out
        == "========\n窗口结束时间：2017-11-26 02:10:00.0\nNO0,商品id:60,商品count：1\n\n"
    )


@pytest.mark.parametrize("job", [report_files, rank_files_with_sql])
def test_strict_mode_fails_on_invalid_line_of_any_behavior(spark, logs, tmp_path, job):
    with pytest.raises(InvalidInputError, match="bad_item_id in shop.csv"):
        job(spark, logs, tmp_path / "out", strict=True)
    assert [folder.name for folder in (tmp_path / "out").iterdir()] == ["quarantine"]


def test_sql_changelog_retracts_only_previously_added_rows(spark, logs, tmp_path):
    changelog = sql_changelog(spark, tmp_path)
    for _ in range(2):
        rank_files_with_sql(spark, logs, tmp_path)
    assert collect_sorted(changelog.read()) == [
        ("result", True, *row) for row in SMALL_LOG_RANKING
    ]

    add_log_file(logs, [f"1,50,200,pv,{T0 - 3300}"])
    rank_files_with_sql(spark, logs, tmp_path)
    changes_df = (
        changelog.read([2])
        .filter(f"window_end_ms > {T0 * 1000}")
        .select("is_add", "item_id", "cnt", "row_num")
    )
    assert collect_sorted(changes_df) == [
        *[(False, 30, 1, 3), (False, 40, 1, 4), (False, 50, 1, 5)],
        *[(True, 30, 1, 4), (True, 40, 1, 5), (True, 50, 2, 3)],
    ]


def test_quarantine_records_source_for_file_and_topic_feeds(spark, tmp_path):
    lines_df = spark.createDataFrame(
        make_arrow_table("action_lines", [("shop.csv", 4, MALFORMED_LINE)])
    )
    messages_df = spark.createDataFrame(
        make_arrow_table("action_messages", [make_message(2, 17, MALFORMED_LINE)] * 2)
    )
    assert rank_all_feeds(lines_df, messages_df, "shop-actions", tmp_path).isEmpty()
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/current")
    assert collect_sorted(
        rejected_df.select("source", "line_no", "partition_no", "msg_offset")
    ) == [
        ("file", 4, None, None),
        ("topic", None, 2, 17),
    ]


def test_invalid_boards_are_rejected_and_rankings_are_partitioned_by_board(
    spark, odd_dir, tmp_path
):
    publish_boards(
        read_actions(spark, odd_dir),
        read_table(spark, odd_dir, "board_settings"),
        tmp_path,
    )
    rejection_reasons = dict(
        spark.read.parquet(f"{tmp_path}/rejected/current")
        .select("board_id", "problem")
        .collect()
    )
    assert (
        sorted(rejection_reasons) == [-7, 8, 9, 10, 11, 12, 13]
        and rejection_reasons[11] == "top_n is below 1"
    )
    assert Folder(spark, f"{tmp_path}/rankings/current").values_of("board_id") == [
        "1",
        "2",
        "3",
        "4",
        "5",
    ]


def test_find_crawlers_flags_users_over_view_limit_in_one_clock_hour(spark):
    views = (
        [make_action(1, T0, user=1)] * 60
        + [make_action(1, T0, user=2)] * 61
        + [make_action(1, T0, user=None)] * 99
    )
    views += [make_action(1, T0 + offset_s, user=3) for offset_s in range(-40, 40)]
    assert collect_sorted(find_crawlers(make_actions_df(spark, views))) == [(2, 61)]


def test_load_is_merged_exactly_once_after_partial_failure(
    spark, tmp_path, monkeypatch
):
    noon_s = midnight_s(DAY_1) + 12 * 3600
    window_end_ms = (noon_s + 3600) * 1000
    second_load_df = make_actions_df(
        spark, [make_action(1, noon_s + 5), make_action(2, noon_s + DAY_S)]
    )
    merge_load(
        make_actions_df(spark, [make_action(1, noon_s), make_action(3, noon_s)]),
        tmp_path,
        DAY_1,
        HOURLY_SPEC,
    )
    rows_after_first_load = collect_sorted(count_table(spark, tmp_path).read())

    def failing_move(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", failing_move)
        merge_load(second_load_df, tmp_path, DAY_2, HOURLY_SPEC)
    assert collect_sorted(count_table(spark, tmp_path).read()) == rows_after_first_load

    for _ in range(2):
        merge_load(second_load_df, tmp_path, DAY_2, HOURLY_SPEC)
    assert collect_sorted(count_table(spark, tmp_path).read()) == [
        (1, window_end_ms, 2, DAY_1, DAY_2, DAY_1),
        (2, window_end_ms + DAY_S * 1000, 1, DAY_2, DAY_2, DAY_2),
        (3, window_end_ms, 1, DAY_1, DAY_1, DAY_1),
    ]


def test_backfill_overwrites_only_target_dates_and_is_idempotent(spark, tmp_path):
    end_of_day_views = [
        make_action(1, midnight_s(day) - 1) for day in (DAY_1, DAY_2, DAY_3)
    ]
    publish_rankings(make_actions_df(spark, end_of_day_views), tmp_path, HOURLY_SPEC)
    for _ in range(2):
        backfill(
            make_actions_df(spark, end_of_day_views * 2),
            tmp_path,
            DAY_2,
            DAY_2,
            HOURLY_SPEC,
        )
        rankings_df = (
            ranking_table(spark, tmp_path)
            .read()
            .select("window_date", "cnt", "backfilled")
        )
        assert collect_sorted(rankings_df) == [
            (DAY_1, 1, False),
            (DAY_2, 2, True),
            (DAY_3, 1, False),
        ]


def test_history_downsampling_is_incremental_and_idempotent(spark, tmp_path):
    views = [
        make_action(1, midnight_s(day) + offset_s)
        for day in (DAY_1, DAY_2)
        for offset_s in (0, 300, 3600)
    ]
    write_history(make_actions_df(spark, views), tmp_path)

    def downsample_and_collect(hourly_before, daily_before):
        downsample_history(spark, tmp_path, hourly_before, daily_before)
        return collect_sorted(
            history_table(spark, tmp_path)
            .read()
            .select("period_date", "period_s", "cnt")
        )

    assert downsample_and_collect(DAY_2, DAY_1) == [
        (DAY_1, 3600, 1),
        (DAY_1, 3600, 2),
        *[(DAY_2, 300, 1)] * 3,
    ]
    expected = [(DAY_1, 86400, 3), (DAY_2, 3600, 1), (DAY_2, 3600, 2)]
    assert (
        downsample_and_collect(DAY_3, DAY_2)
        == downsample_and_collect(DAY_3, DAY_2)
        == downsample_and_collect(DAY_2, DAY_1)
        == expected
    )
    assert len(list(tmp_path.glob("version=*"))) == 3


def test_merge_balances_rows_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("trendrank.jobs.count_table.ROWS_PER_TASK", 600, raising=False)
    merge_load(
        make_actions_df(
            spark, [make_action(item, midnight_s(DAY_1)) for item in range(1000)]
        ),
        tmp_path,
        DAY_1,
    )
    merge_load(
        make_actions_df(spark, [make_action(0, midnight_s(DAY_1))]), tmp_path, DAY_2
    )
    rows_per_file_df = (
        count_table(spark, tmp_path)
        .read()
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    row_counts = [n_rows for _, n_rows in rows_per_file_df.collect()]
    assert sum(row_counts) == 12_000 and max(row_counts) < 1200
