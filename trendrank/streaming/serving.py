"""Streaming jobs that maintain serving tables. Each write records its batch ID, so reprocessing is idempotent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendrank.functions.time import (
    DAY_S,
    first_window_end_ms,
    utc_date_of_ms,
    floor_div,
)
from trendrank.operators.changelog import compute_changelog
from trendrank.operators.events import select_behavior
from trendrank.operators.ranking import top_n, top_n_of_spans
from trendrank.operators.windows import (
    SPAN_COLUMNS,
    sum_overlapping_spans,
    clip_spans_before,
    clip_spans_from,
    aggregate_panes,
)
from trendrank.schemas import RANKING_SCHEMA, RANKING_CHANGELOG_SCHEMA
from trendrank.sinks.batch_log import BatchLog
from trendrank.sinks.output import rebalance_for_write
from trendrank.sinks.versioned import VersionedTable
from trendrank.spec import (
    BUY,
    CART,
    DEFAULT_SPEC,
    FAVOURITE,
    VIEW_BEHAVIOR,
    RankingSpec,
)
from trendrank.storage import cached
from trendrank.streaming.closing import window_counts_job
from trendrank.streaming.job import StreamJob

DAILY_PANES_SCHEMA = "item_id BIGINT, first_end_ms BIGINT, last_end_ms BIGINT, cnt BIGINT, window_date DATE"
BEHAVIOR_BY_COUNT_COLUMN = {
    "view_count": VIEW_BEHAVIOR,
    "fav_count": FAVOURITE,
    "cart_count": CART,
    "buy_count": BUY,
}


def live_ranking_table(spark: SparkSession, table: str) -> VersionedTable:
    """Return the table maintained by ``live_ranking_job``."""
    return VersionedTable(
        spark, table, f"{RANKING_SCHEMA}, window_date DATE", "window_date"
    )


def live_ranking_job(
    events: DataFrame,
    table: str,
    changelog: str,
    checkpoint: str,
    spec: RankingSpec = DEFAULT_SPEC,
) -> StreamJob:
    """Build a job that updates each window's ranking as views arrive, however late, and writes a changelog.

    The stream is stateless. Each batch appends its pane counts to a table under the checkpoint directory and reads back
    only the affected date partitions. Counts never decrease, so a window's new top N can only come from its stored
    top N and the items in this batch. The cost of a batch is therefore independent of the size of the history.
    """
    spark = events.sparkSession
    target_table = live_ranking_table(spark, table)
    changelog_sink = BatchLog(spark, changelog, RANKING_CHANGELOG_SCHEMA)
    pane_counts_table = VersionedTable(
        spark, f"{checkpoint}/pane-counts", DAILY_PANES_SCHEMA, "window_date"
    )
    item_date_keys = ["item_id", "window_date"]

    def compact_pane_counts(panes: DataFrame) -> DataFrame:
        return rebalance_for_write(
            panes.groupBy(*item_date_keys, *SPAN_COLUMNS).agg(
                F.sum("cnt").alias("cnt")
            ),
            ["window_date"],
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if target_table.has_batch(batch_id):
            return
        with cached(_count_panes_by_date(batch, spec)) as batch_panes:
            affected_dates = target_table.partitions_of(batch_panes)
            if not pane_counts_table.has_batch(batch_id):
                pane_counts_table.append(
                    rebalance_for_write(batch_panes, ["window_date"]), batch_id=batch_id
                )
            affected_panes = pane_counts_table.read(affected_dates).join(
                batch_panes.select(*item_date_keys), item_date_keys, "left_semi"
            )
            spans = sum_overlapping_spans(affected_panes, item_date_keys, spec.slide_ms)
            previous_ranking = target_table.read(affected_dates)
            candidates = top_n_of_spans(spans, spec.top_n, spec.slide_ms).unionByName(
                previous_ranking
            )
            latest_counts = candidates.groupBy(*item_date_keys, "window_end_ms").agg(
                F.max("cnt").alias("cnt")
            )
            with cached(top_n(latest_counts, spec.top_n)) as updated_ranking:
                # Write the changelog first: once the table commits the batch, a retry can no longer compute the diff.
                changelog_sink.append(
                    compute_changelog(previous_ranking, updated_ranking), batch_id
                )
                target_table.replace(
                    rebalance_for_write(updated_ranking, ["window_date"]),
                    affected_dates,
                    batch_id=batch_id,
                )
        pane_counts_table.merge_small_parts(compact_pane_counts)

    return StreamJob(
        select_behavior(events, spec.behavior),
        process_batch,
        checkpoint,
        stateful=False,
    )


def _count_panes_by_date(views: DataFrame, spec: RankingSpec) -> DataFrame:
    """Count views per item and pane, splitting each pane's span by the UTC date on which its windows end."""
    days = F.sequence(
        *(floor_div(end_column, DAY_S * 1000) for end_column in SPAN_COLUMNS)
    )
    panes = aggregate_panes(views, ["item_id"], spec).withColumn("day", F.explode(days))
    day_first_end_ms, next_day_first_end_ms = (
        first_window_end_ms(
            (F.col("day") + offset) * DAY_S - 1, spec.size_s, spec.slide_s
        )
        for offset in (0, 1)
    )
    daily_panes = clip_spans_before(
        clip_spans_from(panes, day_first_end_ms), next_day_first_end_ms, spec.slide_ms
    ).drop("day")
    return daily_panes.withColumn("window_date", utc_date_of_ms("first_end_ms"))


def category_leaderboard_table(spark: SparkSession, table: str) -> VersionedTable:
    """Return the table maintained by ``category_leaderboard_job``."""
    return VersionedTable(spark, table, f"category_id INT, {RANKING_SCHEMA}")


def category_leaderboard_job(
    events: DataFrame,
    table: str,
    checkpoint: str,
    spec: RankingSpec = DEFAULT_SPEC,
    delay_s: int = 0,
) -> StreamJob:
    """Build a job that maintains each category's top N items from its latest non-empty closed window.

    A newer window replaces a category's entire ranking, even if it has fewer items. Older windows are ignored.
    """
    target_table = category_leaderboard_table(events.sparkSession, table)

    def process_batch(counts: DataFrame, batch_id: int) -> None:
        if target_table.has_batch(batch_id):
            return
        # Any span containing a category's latest window ends at that window, so only last_end_ms is needed.
        last_window_counts = counts.filter("category_id IS NOT NULL").withColumnRenamed(
            "last_end_ms", "window_end_ms"
        )
        candidates = last_window_counts.drop("first_end_ms").unionByName(
            target_table.read().drop("row_num")
        )
        category_window = Window.partitionBy("category_id").orderBy(
            F.desc("window_end_ms"), F.desc("cnt"), "item_id"
        )
        top_items = candidates.withColumn(
            "row_num", F.row_number().over(category_window)
        ).filter(F.col("row_num") <= spec.top_n)
        with_latest_end = top_items.withColumn(
            "newest_ms", F.first("window_end_ms").over(category_window)
        )
        target_table.replace(
            with_latest_end.filter(F.col("window_end_ms") == F.col("newest_ms")),
            batch_id=batch_id,
        )

    return window_counts_job(
        events,
        process_batch,
        table,
        checkpoint,
        spec,
        delay_s,
        keys=["category_id", "item_id"],
    )


def item_totals_table(spark: SparkSession, table: str) -> VersionedTable:
    """Return the table of deltas written by ``item_totals_job``. ``category`` holds a category and its source event."""
    count_fields = ", ".join(f"{name} BIGINT" for name in BEHAVIOR_BY_COUNT_COLUMN)
    category_type = "STRUCT<ts_s: BIGINT, action_id: BIGINT, category_id: INT>"
    return VersionedTable(
        spark,
        table,
        f"item_id BIGINT, {count_fields}, last_ts_s BIGINT, category {category_type}",
    )


def read_item_totals(spark: SparkSession, table: str) -> DataFrame:
    """Return one row per item with its current totals, last event time and latest category."""
    totals = _merge_totals(item_totals_table(spark, table).read())
    return totals.select(
        "item_id", *BEHAVIOR_BY_COUNT_COLUMN, "last_ts_s", "category.category_id"
    )


def item_totals_job(events: DataFrame, table: str, checkpoint: str) -> StreamJob:
    """Build a job that maintains each item's all-time totals, last event time and latest category.

    Events may arrive out of order. The table is the job's only state. Each batch upserts by appending one row per
    changed item, which ``read_item_totals`` merges with earlier rows on read. Periodic compaction limits the row count.
    """
    target_table = item_totals_table(events.sparkSession, table)
    deltas = events.dropna(subset=["item_id", "ts_s"]).select(
        "item_id",
        *[
            F.col("behavior").eqNullSafe(behavior).cast("bigint").alias(name)
            for name, behavior in BEHAVIOR_BY_COUNT_COLUMN.items()
        ],
        F.col("ts_s").alias("last_ts_s"),
        F.when(
            F.col("category_id").isNotNull(),
            F.struct("ts_s", "action_id", "category_id"),
        ).alias("category"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not target_table.has_batch(batch_id):
            target_table.append(_merge_totals(batch), batch_id=batch_id)
            target_table.merge_small_parts(_merge_totals)

    return StreamJob(deltas, process_batch, checkpoint, stateful=False)


def _merge_totals(rows: DataFrame) -> DataFrame:
    latest_aggs = (F.max(name).alias(name) for name in ("last_ts_s", "category"))
    return rows.groupBy("item_id").agg(
        *(F.sum(name).alias(name) for name in BEHAVIOR_BY_COUNT_COLUMN), *latest_aggs
    )
