"""Streaming jobs that derive leader changes, threshold alerts and purchase attribution from closed windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendrank.functions.time import first_window_end_ms, last_window_end_ms
from trendrank.operators.events import is_counted
from trendrank.operators.joins import salted_join
from trendrank.operators.ranking import top_n, top_n_of_spans
from trendrank.operators.running import WINDOW_BLOCK_BITS, with_max_before
from trendrank.operators.windows import SPAN_COLUMNS, sum_overlapping_spans, with_span
from trendrank.schemas import COUNTS_SCHEMA
from trendrank.sinks.batch_log import BatchLog
from trendrank.sinks.versioned import VersionedTable
from trendrank.spec import BUY, DEFAULT_SPEC, RankingSpec
from trendrank.storage import cached
from trendrank.streaming.closing import window_counts_job, span_counts_job
from trendrank.streaming.job import StreamJob

LEADER_CHANGES_SCHEMA = (
    "window_end_ms BIGINT, item_id BIGINT, cnt BIGINT, prev_item_id BIGINT"
)
ALERTS_SCHEMA = f"{COUNTS_SCHEMA}, prev_cnt BIGINT, reached_ts_s BIGINT"
TAGGED_PURCHASES_SCHEMA = "action_id BIGINT, item_id BIGINT, ts_s BIGINT, window_end_ms BIGINT, row_num BIGINT, cnt BIGINT"

ITEM_WINDOW_KEYS = ["item_id", "window_end_ms"]


def leader_changes_job(
    events: DataFrame,
    table: str,
    checkpoint: str,
    spec: RankingSpec = DEFAULT_SPEC,
    delay_s: int = 0,
) -> StreamJob:
    """Append a row whenever a closed window's top item differs from that of the previous non-empty window.

    The latest change is stored in the checkpoint directory, so the job can recover the current leader after a restart.
    """
    spark = events.sparkSession
    sink = BatchLog(spark, table, LEADER_CHANGES_SCHEMA)
    state_table = VersionedTable(spark, f"{checkpoint}/leader", LEADER_CHANGES_SCHEMA)

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        prev_leader = state_table.read()
        with cached(top_n_of_spans(counts, 1, spec.slide_ms)) as leaders:
            sink.append(_detect_leader_changes(leaders, prev_leader), batch_id)
        current_leader = (
            prev_leader.unionByName(sink.read([batch_id]))
            .orderBy(F.desc("window_end_ms"))
            .limit(1)
        )
        state_table.replace(current_leader, batch_id=batch_id)

    return window_counts_job(events, write_batch, table, checkpoint, spec, delay_s)


def _detect_leader_changes(leaders: DataFrame, prev_leader: DataFrame) -> DataFrame:
    baseline = prev_leader.select("item_id", "window_end_ms")
    timeline = leaders.unionByName(baseline, allowMissingColumns=True).withColumn(
        "leader", F.struct("window_end_ms", "item_id")
    )
    return (
        with_max_before(
            timeline, "leader", "window_end_ms", "previous", WINDOW_BLOCK_BITS
        )
        .withColumn("prev_item_id", F.col("previous.item_id"))
        .filter(
            F.col("cnt").isNotNull()
            & ~F.col("item_id").eqNullSafe(F.col("prev_item_id"))
        )
    )


def threshold_alerts_job(
    events: DataFrame,
    table: str,
    checkpoint: str,
    threshold: int = 5,
    spec: RankingSpec = DEFAULT_SPEC,
    delay_s: int = 0,
) -> StreamJob:
    """Append an alert when an item's count reaches ``threshold``, suppressing repeats until it drops below again.

    State holds one view count per item and second, retained for one slide past its last window, so a closing window
    has both its own count and the previous window's. A count that was below the threshold one slide ago can only have
    reached it in the latest slide, so only that slide is searched. Late views go to the table's ``late_views_table``.
    """
    sink = BatchLog(events.sparkSession, table, ALERTS_SCHEMA)

    def write_batch(per_second_counts: DataFrame, batch_id: int) -> None:
        latest_slide_counts = per_second_counts.filter(
            F.col("first_end_ms")
            == first_window_end_ms("ts_s", spec.size_s, spec.slide_s)
        )
        latest_slide_counts = latest_slide_counts.selectExpr(
            "item_id", "first_end_ms AS window_end_ms", "ts_s", "cnt AS views"
        )
        sink.append(
            _with_reached_ts(
                _find_threshold_crossings(per_second_counts, threshold, spec),
                latest_slide_counts,
                threshold,
            ),
            batch_id,
        )

    extended_spans = with_span(events, spec.size_s + spec.slide_s, spec.slide_s)
    views = extended_spans.withColumns(
        {
            col_name: F.when(is_counted(spec.behavior), F.col(col_name))
            for col_name in SPAN_COLUMNS
        }
    )
    return span_counts_job(
        views, write_batch, table, checkpoint, spec, delay_s, ["item_id", "ts_s"]
    )


def _find_threshold_crossings(
    per_second_counts: DataFrame, threshold: int, spec: RankingSpec
) -> DataFrame:
    """Find upward threshold crossings in the closing windows and the preceding one, whose ``prev_cnt`` is set to 0."""
    panes = per_second_counts.groupBy(
        "item_id",
        F.greatest(
            first_window_end_ms("ts_s", spec.size_s, spec.slide_s),
            F.col("first_end_ms") - spec.slide_ms,
        ),
        F.least(last_window_end_ms("ts_s", spec.size_s, spec.slide_s), "last_end_ms"),
    )
    counts = sum_overlapping_spans(
        panes.sum("cnt").toDF("item_id", *SPAN_COLUMNS, "cnt"),
        ["item_id"],
        spec.slide_ms,
    )
    item_window = Window.partitionBy("item_id").orderBy("first_end_ms")
    is_contiguous = F.lag("last_end_ms").over(item_window) + spec.slide_ms == F.col(
        "first_end_ms"
    )
    return (
        counts.withColumn(
            "prev_cnt",
            F.when(is_contiguous, F.lag("cnt").over(item_window)).otherwise(0),
        )
        .filter((F.col("cnt") >= threshold) & (F.col("prev_cnt") < threshold))
        .selectExpr("item_id", "first_end_ms AS window_end_ms", "cnt", "prev_cnt")
    )


def _with_reached_ts(
    alerts: DataFrame, latest_slide_counts: DataFrame, threshold: int
) -> DataFrame:
    """Add ``reached_ts_s``, the first second at which each alert's count, excluding later views, met the threshold."""
    later_views_window = (
        Window.partitionBy(*ITEM_WINDOW_KEYS)
        .orderBy(F.desc("ts_s"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        alerts.join(latest_slide_counts.hint("merge"), ITEM_WINDOW_KEYS)
        .withColumn(
            "cnt_by_then",
            F.col("cnt") - F.zeroifnull(F.sum("views").over(later_views_window)),
        )
        .filter(F.col("cnt_by_then") >= threshold)
        .groupBy(*alerts.columns)
        .agg(F.min("ts_s").alias("reached_ts_s"))
    )


def purchase_attribution_job(
    events: DataFrame,
    table: str,
    checkpoint: str,
    spec: RankingSpec = DEFAULT_SPEC,
    delay_s: int = 0,
) -> StreamJob:
    """Append each purchase with its item's rank, if any, in the ranking that was active at purchase time.

    A window's ranking is active for one slide after the window ends. Its counts and that slide's purchases are buffered
    in state until the slide ends, so that they can be joined in one micro-batch. ``finish`` flushes the remainder.

    Each view is stored once, in its pane, regardless of how many windows contain it. Views and purchases that arrive
    after their slide has closed go to the table's ``late_views_table``.
    """
    sink = BatchLog(events.sparkSession, table, TAGGED_PURCHASES_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        aligned_spans = batch_df.withColumns(
            {col_name: F.col(col_name) - spec.slide_ms for col_name in SPAN_COLUMNS}
        )
        counts = sum_overlapping_spans(
            aligned_spans.filter("bought_s IS NULL").select(
                "item_id", *SPAN_COLUMNS, "cnt"
            ),
            ["item_id"],
            spec.slide_ms,
        )
        ranking = top_n_of_spans(counts, spec.top_n, spec.slide_ms)
        purchases = aligned_spans.filter("bought_s IS NOT NULL").selectExpr(
            "action_id", "item_id", "bought_s AS ts_s", "first_end_ms AS window_end_ms"
        )
        sink.append(
            salted_join(purchases.distinct(), ranking, ITEM_WINDOW_KEYS, "left"),
            batch_id,
        )

    # Emit a view one slide after each window containing it ends, and a purchase when its first window ends.
    is_purchase = F.col("is_purchase")
    flagged_events = with_span(events, spec.size_s, spec.slide_s).withColumn(
        "is_purchase",
        (
            F.explode(F.lit([True, False]))
            if spec.behavior == BUY
            else F.col("behavior") == BUY
        ),
    )
    purchase_emit_ms = F.when(is_purchase & is_counted(BUY), F.col("first_end_ms"))
    emit_span_cols = {
        col_name: purchase_emit_ms.when(
            is_counted(spec.behavior), F.col(col_name) + spec.slide_ms
        )
        for col_name in SPAN_COLUMNS
    }
    purchase_cols = {
        "action_id": F.when(is_purchase, F.col("action_id")),
        "bought_s": F.when(is_purchase, F.col("ts_s")),
    }
    scheduled_events = flagged_events.withColumns(emit_span_cols | purchase_cols)
    return span_counts_job(
        scheduled_events,
        write_batch,
        table,
        checkpoint,
        spec,
        delay_s,
        ["item_id", *purchase_cols],
    )
