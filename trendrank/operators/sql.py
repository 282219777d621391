"""Temporary views for events and counts, and the SQL ranking statements that query them.

The statements take their named parameters, such as ``:behavior`` and ``:top_n``, from a ``RankingSpec``.
"""

from pyspark.sql import DataFrame, SparkSession

from trendrank.operators.events import with_event_time
from trendrank.session import parallelism
from trendrank.spec import DEFAULT_SPEC, RankingSpec

EVENTS_VIEW = "item_events"
PANES_VIEW = "item_panes"
COUNTS_VIEW = "agg"

EVENT_SPAN_SQL = """
    event_ms - pmod(event_ms - :size_ms, :slide_ms) + :slide_ms AS first_end_ms,
    event_ms - pmod(event_ms, :slide_ms) + :size_ms AS last_end_ms
"""

PANES_CTE = f"""
    {PANES_VIEW} AS (
        SELECT item_id, {EVENT_SPAN_SQL}, count(item_id) AS cnt
        FROM (SELECT item_id, unix_millis(event_time) AS event_ms FROM {EVENTS_VIEW} WHERE behavior = :behavior)
        WHERE item_id IS NOT NULL AND event_ms IS NOT NULL
        GROUP BY ALL
    )
"""

# Compute per-item counts as spans of consecutive windows, as in the windows module. Grouping by window() gives the
# same counts, but shuffles one row per window.
SPANS_CTE = f"""
    panes AS (
        SELECT /*+ REPARTITION(:partitions, item_id) */ item_id, first_end_ms, last_end_ms, cnt AS views
        FROM {PANES_VIEW}
    ),
    edges AS (
        SELECT item_id, stack(2, first_end_ms, views, last_end_ms + :slide_ms, -views) AS (edge_ms, change) FROM panes
    ),
    stretches AS (
        SELECT
            item_id,
            edge_ms AS first_end_ms,
            lead(edge_ms) OVER (PARTITION BY item_id ORDER BY edge_ms) - :slide_ms AS last_end_ms,
            sum(change) OVER (PARTITION BY item_id ORDER BY edge_ms ROWS UNBOUNDED PRECEDING) AS cnt
        FROM edges
    ),
    spans AS (SELECT * FROM stretches WHERE first_end_ms <= last_end_ms AND cnt > 0)
"""

EXPLODE_WINDOWS_SQL = "SELECT item_id, explode(sequence(first_end_ms, last_end_ms, :slide_ms)) AS window_end_ms, cnt"

COUNT_EVENTS_SQL = f"WITH {PANES_CTE}, {SPANS_CTE} {EXPLODE_WINDOWS_SQL} FROM spans"

# Assign each streaming event its span. Uncounted events are kept with null bounds because they advance event time.
STREAM_SPANS_SQL = f"""
    SELECT item_id, unix_seconds(event_time) AS ts_s, {EVENT_SPAN_SQL}
    FROM (
        SELECT *, if(behavior = :behavior AND item_id IS NOT NULL, unix_millis(event_time), NULL) AS event_ms
        FROM {EVENTS_VIEW}
    )
"""

# Prune before exploding: a span outside the top N for its bounds cannot reach the top N in any of its windows.
CANDIDATES_SQL = f"""
    {EXPLODE_WINDOWS_SQL}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY first_end_ms, last_end_ms ORDER BY cnt DESC, item_id) AS place
        FROM spans
    )
    WHERE place <= :top_n
"""

# Counts of the top-N candidates in the windows closed by a micro-batch.
COUNT_STREAM_SQL = f"WITH {SPANS_CTE} {CANDIDATES_SQL}"

RANK_COUNTS_SQL = f"""
    SELECT item_id, window_end_ms, cnt, CAST(place AS BIGINT) AS row_num
    FROM (
        SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS place
        FROM {COUNTS_VIEW}
    )
    WHERE place <= :top_n
"""

RANK_EVENTS_SQL = f"WITH {PANES_CTE}, {SPANS_CTE}, {COUNTS_VIEW} AS ({CANDIDATES_SQL}) {RANK_COUNTS_SQL}"


def create_events_view(events: DataFrame, name: str = EVENTS_VIEW) -> DataFrame:
    """Register batch or streaming events as a temp view of ``item_id, behavior, event_time`` and return its rows."""
    view_df = with_event_time(events).select("item_id", "behavior", "event_time")
    view_df.createOrReplaceTempView(name)
    return view_df


def create_counts_view(counts: DataFrame, name: str = COUNTS_VIEW) -> DataFrame:
    """Register window counts as a temp view of ``item_id, cnt, window_end_ms`` and return its rows."""
    view_df = counts.select("item_id", "cnt", "window_end_ms")
    view_df.createOrReplaceTempView(name)
    return view_df


def run_sql(
    spark: SparkSession, statement: str, spec: RankingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Run a SQL statement with the ranking settings bound to its named parameters."""
    parameters = {
        "behavior": spec.behavior,
        "size_ms": spec.size_ms,
        "slide_ms": spec.slide_ms,
        "size": f"{spec.size_s} seconds",
        "slide": f"{spec.slide_s} seconds",
        "top_n": spec.top_n,
        "partitions": parallelism(spark),
    }
    return spark.sql(statement, args=parameters)
