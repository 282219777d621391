import pytest

from tests.helpers import (
    FIRST_REPORT,
    SMALL_LOG,
    SMALL_LOG_RANKING,
    T0,
    add_log_file,
    add_parquet_file,
    make_message,
    collect_sorted,
)
from trendrank.cli import COMMANDS, main
from trendrank.jobs.ranking_table import ranking_table

RESULT_LINES = sorted(
    f"result> true,{','.join(map(str, row))}" for row in SMALL_LOG_RANKING
)


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a function that runs a CLI command with the test SparkSession and returns its stdout."""
    monkeypatch.setattr("trendrank.cli.build_session", lambda _: spark)

    def run_command(command_line):
        main(command_line.split())
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def log_file(tmp_path):
    add_log_file(tmp_path / "logs", SMALL_LOG, "shop.csv")
    return tmp_path / "logs" / "shop.csv"


@pytest.mark.parametrize("command", COMMANDS)
def test_help_prints_usage_for_every_command(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: trendrank {command}" in capsys.readouterr().out


def test_report_command_prints_reports_in_order(run, log_file, tmp_path):
    assert run(
        f"report --input-dir {log_file} --output {tmp_path}/out --console --strict"
    ).startswith(FIRST_REPORT)


def test_invalid_option_exits_with_error_message(run, log_file, tmp_path):
    with pytest.raises(SystemExit, match="trendrank report: need 0 < slide_s"):
        run(f"report --input-dir {log_file} --output {tmp_path}/out --slide-s 0")


def test_sql_command_accepts_ranking_options(run, log_file, tmp_path):
    ranking_args = "--behavior buy --size-s 60 --slide-s 60 --top-n 1"
    stdout = run(
        f"sql --input-dir {log_file} --output {tmp_path}/out --console {ranking_args}"
    )
    assert stdout == f"result> true,60,{(T0 + 120) * 1000},1,1\n"


def test_table_command_streams_entire_file(run, log_file, tmp_path):
    stdout_lines = run(
        f"table --input-dir {log_file} --output {tmp_path}/out --console"
    ).splitlines()
    assert sum(line.startswith("agg> ") for line in stdout_lines) == 73
    assert (
        sorted(line for line in stdout_lines if not line.startswith("agg> "))
        == RESULT_LINES
    )


def test_topic_report_command_starts_at_given_offsets(run, tmp_path):
    message_values = [f"1,99,1,pv,{T0}"] * 5 + SMALL_LOG
    add_parquet_file(
        tmp_path / "topic",
        "action_messages",
        [make_message(0, *entry) for entry in enumerate(message_values)],
    )
    source_args = f'--topic shop-actions --recorded {tmp_path}/topic --start {{"0":5}}'
    path_args = (
        f"--table {tmp_path}/t --quarantine {tmp_path}/q --checkpoint {tmp_path}/c"
    )
    assert (
        run(f"topic-report {source_args} {path_args} --console --run catch-up")
        == f"{FIRST_REPORT}\n"
    )


def test_ranking_command_streams_from_loaded_table(spark, run, log_file, tmp_path):
    run(
        f"load --input-dir {log_file.parent} --table {tmp_path}/events --quarantine {tmp_path}/q"
    )
    run(
        f"ranking --events {tmp_path}/events --table {tmp_path}/t --checkpoint {tmp_path}/c --run finish"
    )
    assert (
        collect_sorted(spark.read.parquet(f"{tmp_path}/t").drop("batch"))
        == SMALL_LOG_RANKING
    )


def test_backfill_command_accepts_date_range(spark, run, sample_dir, tmp_path):
    date_args = "--first-date 2025-10-23 --last-date 2025-10-24"
    run(
        f"backfill --actions {sample_dir}/shop_actions.parquet --table {tmp_path} {date_args}"
    )
    assert ranking_table(spark, tmp_path).partitions() == ["2025-10-23", "2025-10-24"]


def test_query_command_publishes_result(spark, run, odd_dir, tmp_path):
    run(f"query --name consumer_lag --data-dir {odd_dir} --output {tmp_path}")
    assert len(collect_sorted(spark.read.parquet(f"{tmp_path}/current"))) == 6
