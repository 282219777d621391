"""Tests that streaming jobs produce the same results after crashing and restarting from a checkpoint."""

import re
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import collect_sorted
from trendrank.plans.catalog import QUERIES
from trendrank.sources import replay as replay_module
from trendrank.storage import Folder
from trendrank.streaming.job import StreamJob

STREAMING_QUERIES = [
    "trending_table",
    "trending_sql_stream",
    "trending_folder_watch",
    "trending_report_topic",
    "trending_resume_offsets",
    "archive_topic",
    "topic_lines",
    "append_counts",
    "top_n_on_close",
    "final_flush",
    "stream_dedup_trending",
    "stream_leader_changes",
    "stream_threshold_alerts",
    "stream_buy_attribution",
    "stream_sessions",
    "live_ranking_upsert",
    "category_leaderboard_upsert",
    "stream_item_totals",
]


def crash_in_each_write(job):
    """Restart the job until its next batch has failed once while publishing each table, and once after all of them."""
    failed_paths = set()
    original_move_to = Folder.move_to

    def fail_first_move(staged, target):
        if (
            re.search(r"/(batch|version)=\d+$", target.path)
            and target.path not in failed_paths
        ):
            failed_paths.add(target.path)
            raise RuntimeError("crash before a write is published")
        original_move_to(staged, target)

    def publish_then_crash(batch, batch_id):
        job.publish(batch, batch_id)
        raise RuntimeError("crash before the commit")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "move_to", fail_first_move)
        while True:
            with pytest.raises(
                StreamingQueryException, match="RuntimeError: crash before"
            ) as exc_info:
                replace(job, publish=publish_then_crash).catch_up()
            if "RuntimeError: crash before the commit" in str(exc_info.value):
                return len(failed_paths)


def inject_crashes(monkeypatch):
    original_play = StreamJob.play

    def play_with_crashes(job, replay, finish=False):
        replay.deliver()
        job.catch_up()
        replay.deliver()
        assert crash_in_each_write(job) >= 1
        original_play(job, replay, finish)

    monkeypatch.setattr(replay_module, "MIN_SLICES", 4)
    monkeypatch.setattr(StreamJob, "play", play_with_crashes)


@pytest.mark.parametrize("name", ["stream_lateness_counts", "approx_window_viewers"])
def test_recovery_matches_clean_run_for_queries_without_exact_reference(
    spark, sample_dir, monkeypatch, name
):
    baseline = collect_sorted(QUERIES[name](spark, sample_dir))
    inject_crashes(monkeypatch)
    assert collect_sorted(QUERIES[name](spark, sample_dir)) == baseline
