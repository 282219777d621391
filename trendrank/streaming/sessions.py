"""Streaming sessionization of views by user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.operators.events import select_signed_in_views
from trendrank.operators.sessions import (
    to_session_fragments,
    merge_session_fragments,
    summarise_sessions,
    with_session_bounds,
)
from trendrank.sinks.batch_log import BatchLog
from trendrank.sinks.versioned import VersionedTable
from trendrank.spec import SESSION_GAP_S
from trendrank.storage import cached
from trendrank.streaming.closing import late_views_table
from trendrank.streaming.event_time import EndOfInput
from trendrank.streaming.job import StreamJob

SESSIONS_SCHEMA = "user_id BIGINT, start_ts_s BIGINT, end_ts_s BIGINT, view_count BIGINT, viewed_items BIGINT"
SESSION_FRAGMENTS_SCHEMA = "user_id BIGINT, slot_s BIGINT, item_id BIGINT, first_ts_s BIGINT, last_ts_s BIGINT, views BIGINT"
LATE_VIEWS_SCHEMA = "user_id BIGINT, item_id BIGINT, ts_s BIGINT"


def sessions_job(
    events: DataFrame,
    table: str,
    checkpoint: str,
    gap_s: int = SESSION_GAP_S,
    delay_s: int = 0,
) -> StreamJob:
    """Append each session once event time is more than ``gap_s + delay_s`` past its last view.

    A crawler's session may never end, and ``session_window`` with a set of its items would accumulate them all in one
    state row. Open sessions are instead stored as small fragments in a table in the checkpoint directory. ``finish``
    closes them. A view more than ``delay_s`` behind the maximum event time of earlier batches may belong to a session
    that has already been written, so it is routed to the table's ``late_views_table``.
    """
    spark = events.sparkSession
    end_of_input = EndOfInput(spark, checkpoint)
    sink = BatchLog(spark, table, SESSIONS_SCHEMA)
    late_sink = late_views_table(spark, table, LATE_VIEWS_SCHEMA)
    state_table = VersionedTable(
        spark, f"{checkpoint}/open-sessions", SESSION_FRAGMENTS_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        min_ts_s, max_ts_s = batch_df.agg(F.min("ts_s"), F.max("ts_s")).first()
        if max_ts_s is None:
            return
        prev_event_time_s = state_table.progress().get("now_s", min_ts_s)
        event_time_s = max(prev_event_time_s, max_ts_s)
        views = select_signed_in_views(batch_df)
        is_late = F.col("ts_s") < prev_event_time_s - delay_s
        if min_ts_s < prev_event_time_s - delay_s:
            late_sink.append(views.filter(is_late), batch_id)
        is_closed = F.col("end_ts_s") + (gap_s + delay_s) < event_time_s
        fragments = merge_session_fragments(
            to_session_fragments(views.filter(~is_late), gap_s).unionByName(
                state_table.read()
            )
        )
        with cached(with_session_bounds(fragments, gap_s)) as sessionized:
            sink.append(summarise_sessions(sessionized.filter(is_closed)), batch_id)
            state_table.replace(
                sessionized.filter(~is_closed), batch_id=batch_id, now_s=event_time_s
            )

    stream = end_of_input.follow(
        events.select("user_id", "item_id", "behavior", "ts_s")
    )
    return StreamJob(
        stream, write_batch, checkpoint, stateful=False, end_of_input=end_of_input
    )
