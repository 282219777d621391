from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted
from trendrank.sinks.batch_log import BatchLog
from trendrank.sinks.console import print_rows
from trendrank.sinks.output import with_label, publish_table
from trendrank.sinks.versioned import (
    RETAINED_UPDATES,
    VersionedTable,
    list_superseded_folders,
)
from trendrank.storage import materialize

SCHEMA = "value BIGINT, part INT"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their output."""
    value = F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("lost"))
    return spark.range(8, numPartitions=8).select(
        value.alias("value"), F.lit(1).alias("part")
    )


def test_republishing_replaces_result_and_archives_previous_run(spark, frame, tmp_path):
    (tmp_path / "_notes").write_text("someone else's file")
    publish_table(frame((1, 1)), tmp_path)
    assert collect_sorted(publish_table(frame((2, 2)), tmp_path)) == [(2, 2)]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    ) == [(2, 2)]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/_previous/run=1")) == [(1, 1)]
    assert (tmp_path / "_notes").exists()


def test_failed_run_preserves_published_result(spark, frame, failing, tmp_path):
    publish_table(frame((1, 1)), tmp_path)
    with pytest.raises(Exception, match="lost"):
        publish_table(failing, tmp_path)
    assert collect_sorted(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    ) == [(1, 1)]


def test_batch_log_append_is_idempotent_and_atomic(spark, frame, failing, tmp_path):
    log = BatchLog(spark, tmp_path / "log", SCHEMA, ["part"])
    assert collect_sorted(log.read()) == []
    log.append(frame((1, 1)), 0)
    log.append(frame((9, 9)), 0)
    with pytest.raises(Exception, match="lost"):
        log.append(failing, 1)
    log.append(frame((2, 1), (3, 2)), 1)
    log.append(frame(), 2)
    assert collect_sorted(log.read()) == [(1, 1), (2, 1), (3, 2)]
    assert collect_sorted(log.read([1, 7])) == [(2, 1), (3, 2)]


def test_replace_overwrites_or_clears_only_target_partitions(spark, frame, tmp_path):
    table = VersionedTable(spark, tmp_path, SCHEMA, "part")
    table.replace(frame((10, 1), (20, 2), (30, 3)), batch_id=0)
    before_df = table.read()
    table.replace(frame((21, 2), (40, 4)), [2, 3, 4], batch_id=1)

    reopened = VersionedTable(spark, tmp_path, SCHEMA, "part")
    assert collect_sorted(reopened.read()) == [(10, 1), (21, 2), (40, 4)]
    assert collect_sorted(reopened.read([2, 3])) == [(21, 2)]
    assert reopened.has_batch(1) and not reopened.has_batch(2)
    assert collect_sorted(before_df) == [(10, 1), (20, 2), (30, 3)]


def test_writer_removes_only_its_own_unused_versions(spark, frame, tmp_path):
    for _ in range(2):
        VersionedTable(spark, tmp_path, SCHEMA, "part").replace(frame((10, 1), (20, 2)))
    assert list_superseded_folders(spark, tmp_path) == [f"{tmp_path}/version=1"]

    table = VersionedTable(spark, tmp_path, SCHEMA, "part")
    table.replace(frame((21, 2), (30, 3)), [2, 3])
    assert list_superseded_folders(spark, tmp_path) == [
        f"{tmp_path}/version=1",
        f"{tmp_path}/version=2/part=2",
    ]
    for _ in range(RETAINED_UPDATES + 2):
        table.replace(spark.sql("SELECT 22L AS value, 2 AS part"), [2])
    assert sorted(map(int, table.folder.values_of("version"))) == [
        1,
        2,
        3,
        *range(6, 6 + RETAINED_UPDATES),
    ]
    assert collect_sorted(table.read()) == [(10, 1), (22, 2), (30, 3)]


def test_failed_or_out_of_partition_update_leaves_table_unchanged(
    spark, frame, failing, tmp_path
):
    table = VersionedTable(spark, tmp_path, SCHEMA, "part")
    table.replace(frame((10, 1), (20, 2)))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing, [1], batch_id=0)
    with pytest.raises(ValueError, match="outside"):
        table.replace(frame((21, 2)), [1], batch_id=0)
    assert collect_sorted(table.read()) == [(10, 1), (20, 2)]
    assert not table.has_batch(0)


def test_materialize_writes_to_shared_checkpoint_dir(spark, frame):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(frame((1, 1))).inputFiles()
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_printed_rows_are_prefixed_with_label(frame, capsys):
    print_rows(with_label(frame((1, None)), "agg"))
    print_rows(frame((2, 3)))
    assert capsys.readouterr().out == "agg> 1,null\n2,3\n"
