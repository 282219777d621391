"""Helpers for building small test inputs and comparing results."""

import math
import os
import time
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from trendrank.plans.sql import get_standalone_sql, with_shared_relations
from trendrank.sources.tables import SCHEMAS
from trendrank.spec import DEFAULT_SPEC

# 2017-11-26 01:00:00 UTC, the start of a window.
T0 = 1511658000

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

# Covers a duplicate line, a tie at rank 5, a non-view behavior, an uppercase behavior, and views on a window boundary.
SMALL_LOG = [
    f"{user},{item},{category},{behavior},{T0 + offset_s}"
    for user, item, category, behavior, offset_s in [
        (1, 10, 100, "pv", 0),
        (2, 10, 100, "pv", 10),
        (3, 10, 100, "pv", 20),
        (1, 20, 100, "pv", 30),
        (1, 20, 100, "pv", 30),
        (1, 30, 200, "pv", 50),
        (1, 40, 200, "pv", 60),
        (1, 50, 200, "pv", 70),
        (1, 60, 200, "pv", 80),
        (4, 60, 200, "buy", 90),
        (4, 60, 200, "PV", 100),
        (5, 60, 200, "pv", 300),
        (6, 60, 200, "pv", 310),
        (7, 60, 200, "pv", 320),
    ]
]

SMALL_LOG_TOP_ITEMS = {
    300: [(10, 3), (20, 2), (30, 1), (40, 1), (50, 1)],
    **{
        end_s: [(60, 4), (10, 3), (20, 2), (30, 1), (40, 1)]
        for end_s in range(600, 3900, 300)
    },
    3900: [(60, 3)],
}

SMALL_LOG_RANKING = sorted(
    (item, (T0 + end_s) * 1000, cnt, rank)
    for end_s, top_items in SMALL_LOG_TOP_ITEMS.items()
    for rank, (item, cnt) in enumerate(top_items, 1)
)

FIRST_REPORT = """\
========
窗口结束时间：2017-11-26 01:05:00.0
NO0,商品id:10,商品count：3
NO1,商品id:20,商品count：2
NO2,商品id:30,商品count：1
NO3,商品id:40,商品count：1
NO4,商品id:50,商品count：1
"""


def utc_datetime(epoch_s):
    return datetime.fromtimestamp(epoch_s, UTC)


def make_action(item, ts_s, behavior="pv", user=1, category=1, received_s=None):
    """Build an action row without an id. The received time defaults to the event time."""
    return (
        user,
        item,
        category,
        behavior,
        ts_s,
        utc_datetime(ts_s if received_s is None else received_s),
    )


def with_ids(actions):
    return [(action_id, *fields) for action_id, fields in enumerate(actions)]


def make_actions_df(spark, actions):
    return spark.createDataFrame(make_arrow_table("shop_actions", with_ids(actions)))


def make_message(partition, offset, value, topic="shop-actions", appended_s=T0):
    return (
        topic,
        partition,
        offset,
        utc_datetime(appended_s),
        None,
        value.encode() if isinstance(value, str) else value,
    )


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        [
            (column, ARROW_TYPES[sql_type])
            for column, sql_type in map(str.split, SCHEMAS[table_name].split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, **tables) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def add_parquet_file(source_dir, table_name, rows):
    """Add a Parquet file to a streaming source directory."""
    pq.write_table(
        make_arrow_table(table_name, rows),
        path := _next_file_path(source_dir, "parquet"),
    )
    _set_sequential_mtime(path)


def add_log_file(source_dir, lines, name=None):
    """Add a log file to a streaming source directory."""
    path = _next_file_path(source_dir, "csv")
    path = path.with_name(name) if name else path
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    _set_sequential_mtime(path)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=_sort_key)


def brute_force_counts(item_times, spec=DEFAULT_SPEC) -> Counter:
    """Count views per ``(item, window_end_ms)`` by checking every second as a possible window start."""
    return Counter(
        (item, (start + spec.size_s) * 1000)
        for item, ts_s in item_times
        for start in range(ts_s - spec.size_s + 1, ts_s + 1)
        if start % spec.slide_s == 0
    )


def brute_force_ranking(counts, n=None):
    """Return sorted ``item, window_end_ms, cnt, row_num`` tuples for the top ``n`` items in each window."""
    rank_by_window, ranking = Counter(), []
    for (item, end_ms), cnt in sorted(
        counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        rank_by_window[end_ms] += 1
        if n is None or rank_by_window[end_ms] <= n:
            ranking.append((item, end_ms, cnt, rank_by_window[end_ms]))
    return sorted(ranking)


def run_duckdb_query(data_dir, statement, result=None):
    """Run DuckDB SQL over a data directory and its shared relations. A given ``result`` is registered by that name."""
    connection = _connect(data_dir)
    if result is not None:
        connection.register(
            "result", result if isinstance(result, pa.Table) else result.toArrow()
        )
    return connection.sql(with_shared_relations(statement)).fetchall()


def assert_matches_sql(result_df, data_dir, query_name):
    """Assert that a DataFrame's columns, types and rows match those of the query's standalone SQL."""
    connection = _connect(data_dir)
    actual = connection.from_arrow(result_df.toArrow())
    expected = connection.sql(get_standalone_sql(query_name))
    assert dict(zip(actual.columns, map(str, actual.types))) == dict(
        zip(expected.columns, map(str, expected.types))
    )
    assert actual.columns == expected.columns
    actual_rows = sorted(actual.fetchall(), key=_sort_key)
    expected_rows = sorted(expected.fetchall(), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _connect(data_dir):
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        connection.register(
            table_name,
            pq.read_table(path) if path.exists() else make_arrow_table(table_name, []),
        )
    return connection


def _next_file_path(source_dir, suffix) -> Path:
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    return Path(source_dir) / f"{len(os.listdir(source_dir)):03}.{suffix}"


def _set_sequential_mtime(path):
    modified_s = time.time() - 3600 + len(os.listdir(path.parent))
    os.utime(path, (modified_s, modified_s))
