"""Queries that return streaming job output after replaying ``shop_actions`` in event-time or arrival order."""

from pyspark.sql import DataFrame, SparkSession

from trendrank.functions.time import DAY_S
from trendrank.schemas import COUNTS_SCHEMA, RANKING_SCHEMA
from trendrank.sinks.batch_log import BatchLog
from trendrank.sources.replay import Replay
from trendrank.sources.tables import read_actions
from trendrank.storage import create_scratch_dir
from trendrank.streaming import serving, sessions, signals, windows

EVENT_ORDER = "ts_s"
ARRIVAL_ORDER = "received_at"


def append_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-item counts for every window closed by the watermark, each appended exactly once."""
    replay, table_path, checkpoint_dir = _prepare_replay(spark, data_dir, EVENT_ORDER)
    windows.counts_job(replay.stream(), table_path, checkpoint_dir).play(replay)
    return BatchLog(spark, table_path, COUNTS_SCHEMA).read()


def stream_lateness_counts(
    spark: SparkSession, data_dir: str, delay_s: int = 600, batch_s: int = DAY_S
) -> DataFrame:
    """Return window counts for actions replayed in arrival order, with a default watermark delay of ten minutes.

    A view is late only relative to earlier micro-batches, each of which covers ``batch_s`` seconds of arrivals.
    """
    replay, table_path, checkpoint_dir = _prepare_replay(
        spark, data_dir, ARRIVAL_ORDER, span_s=batch_s
    )
    windows.counts_job(
        replay.stream(), table_path, checkpoint_dir, delay_s=delay_s
    ).play(replay)
    return BatchLog(spark, table_path, COUNTS_SCHEMA).read()


def top_n_on_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five of every window closed by the watermark, appended as each window closes."""
    replay, table_path, checkpoint_dir = _prepare_replay(spark, data_dir, EVENT_ORDER)
    windows.ranking_job(replay.stream(), table_path, checkpoint_dir).play(replay)
    return BatchLog(spark, table_path, RANKING_SCHEMA).read()


def final_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five of every window, flushing any windows still open when the input ends."""
    replay, table_path, checkpoint_dir = _prepare_replay(spark, data_dir, EVENT_ORDER)
    windows.ranking_job(replay.stream(), table_path, checkpoint_dir).play(
        replay, finish=True
    )
    return BatchLog(spark, table_path, RANKING_SCHEMA).read()


def stream_dedup_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closed window's top five after deduplicating redelivered events."""
    replay, table_path, checkpoint_dir = _prepare_replay(
        spark, data_dir, EVENT_ORDER, "user_id", "category_id"
    )
    windows.deduplicated_ranking_job(replay.stream(), table_path, checkpoint_dir).play(
        replay
    )
    return BatchLog(spark, table_path, RANKING_SCHEMA).read()


def approx_window_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's views and estimated distinct viewers per closed window."""
    replay, table_path, checkpoint_dir = _prepare_replay(
        spark, data_dir, EVENT_ORDER, "user_id", "category_id"
    )
    job = windows.category_audience_job(replay.stream(), table_path, checkpoint_dir)
    job.play(replay)
    return BatchLog(spark, table_path, job.rows.schema).read()


def stream_leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed windows in which the top-ranked item changes."""
    replay, table_path, checkpoint_dir = _prepare_replay(spark, data_dir, EVENT_ORDER)
    signals.leader_changes_job(replay.stream(), table_path, checkpoint_dir).play(replay)
    return BatchLog(spark, table_path, signals.LEADER_CHANGES_SCHEMA).read()


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time an item's hourly view count rises from below five to five or more."""
    replay, table_path, checkpoint_dir = _prepare_replay(spark, data_dir, EVENT_ORDER)
    signals.threshold_alerts_job(replay.stream(), table_path, checkpoint_dir).play(
        replay
    )
    return BatchLog(spark, table_path, signals.ALERTS_SCHEMA).read()


def stream_buy_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every purchase with its item's rank in the top five displayed at purchase time."""
    replay, table_path, checkpoint_dir = _prepare_replay(
        spark, data_dir, EVENT_ORDER, "action_id"
    )
    signals.purchase_attribution_job(replay.stream(), table_path, checkpoint_dir).play(
        replay, finish=True
    )
    return BatchLog(spark, table_path, signals.TAGGED_PURCHASES_SCHEMA).read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and distinct items per user session. An inactivity gap of over 30 minutes starts a new session."""
    replay, table_path, checkpoint_dir = _prepare_replay(
        spark, data_dir, EVENT_ORDER, "user_id"
    )
    sessions.sessions_job(replay.stream(), table_path, checkpoint_dir).play(
        replay, finish=True
    )
    return BatchLog(spark, table_path, sessions.SESSIONS_SCHEMA).read()


def live_ranking_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking table for all open and closed windows, upserted as views arrive."""
    replay, table_path, checkpoint_dir = _prepare_replay(spark, data_dir, ARRIVAL_ORDER)
    serving.live_ranking_job(
        replay.stream(), table_path, f"{table_path}-changelog", checkpoint_dir
    ).play(replay)
    return serving.live_ranking_table(spark, table_path).read().drop("window_date")


def category_leaderboard_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of each category's latest top five."""
    replay, table_path, checkpoint_dir = _prepare_replay(
        spark, data_dir, EVENT_ORDER, "category_id"
    )
    serving.category_leaderboard_job(replay.stream(), table_path, checkpoint_dir).play(
        replay
    )
    return serving.category_leaderboard_table(spark, table_path).read()


def stream_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of each item's all-time totals and latest category."""
    replay, table_path, checkpoint_dir = _prepare_replay(
        spark, data_dir, ARRIVAL_ORDER, "action_id", "category_id"
    )
    serving.item_totals_job(replay.stream(), table_path, checkpoint_dir).play(replay)
    return serving.read_item_totals(spark, table_path)


def _prepare_replay(
    spark: SparkSession,
    data_dir: str,
    order: str,
    *more_columns: str,
    span_s: int | None = None,
) -> tuple[Replay, str, str]:
    """Return a replay of only the columns a job reads, plus new output table and checkpoint paths."""
    columns = dict.fromkeys(["item_id", "behavior", "ts_s", order, *more_columns])
    replay = Replay(
        read_actions(spark, data_dir).select(*columns), order, span_s=span_s
    )
    work_dir = create_scratch_dir(spark, "stream")
    return replay, f"{work_dir}/table", f"{work_dir}/checkpoint"
