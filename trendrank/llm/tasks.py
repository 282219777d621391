"""Helpers for running NumPy functions on size-bounded Arrow batches inside Spark tasks.

Each function takes Arrow data and returns a sequence of columns (NumPy arrays, Arrow arrays or lists) in schema
order. If the session has no byte limit configured for Arrow batches, a small one is set.
"""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendrank.llm.arrays import sizes_to_offsets
from trendrank.session import parallelism
from trendrank.storage import Folder, create_scratch_dir

Columns = Sequence[np.ndarray | pa.Array | list]

# Spark's default 64 MB batches, plus the matching JVM and Python buffers, use too much memory on a small executor.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

SLICE_BYTES = 3 << 20
SLICE_ROWS = 4096
PARTITIONS_PER_FILE = 8

_shipped_to: set[str] = set()


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def iter_slices(
    strings: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices within the byte and row limits. An oversized string gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(strings).fill_null(0).to_numpy())
    start = 0
    while start < len(strings):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def coalesce_for_write(df: DataFrame) -> DataFrame:
    """Coalesce partitions to avoid writing a small result as many tiny files."""
    spark = df.sparkSession
    return df.coalesce(
        max(
            parallelism(spark) // PARTITIONS_PER_FILE,
            spark.sparkContext.defaultParallelism,
        )
    )


def unique_column_name() -> str:
    """Generate a column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add the named fields of ``struct`` to ``df`` as columns, evaluating the struct once per row."""
    temp_col = unique_column_name()
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def with_computed_columns(
    df: DataFrame, function: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns that ``function`` computes from ``inputs`` to ``df``. The first input must be binary."""
    spark_schema, to_batch = _prepare_arrow_udf(df.sparkSession, schema)

    def compute(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        with _release_memory_on_exit():
            for batch in batches:
                arrays = batch if isinstance(batch, tuple) else (batch,)
                for row_slice in iter_slices(arrays[0]):
                    yield to_batch(
                        function(*(array[row_slice] for array in arrays))
                    ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not inline it into downstream filters and evaluate it twice.
    udf = F.arrow_udf(compute, spark_schema).asNondeterministic()
    return with_struct_fields(df, udf(*inputs), spark_schema.names)


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's iterator of Arrow batches and return the rows it yields."""
    spark_schema, to_batch = _prepare_arrow_udf(df.sparkSession, schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _release_memory_on_exit():
            yield from map(to_batch, function(batches))

    return df.mapInArrow(compute, spark_schema)


def map_texts(
    df: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``function`` to batch slices that are bounded by the size of their ``text`` column."""
    return map_partitions(
        df,
        lambda batches: (
            function(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``function`` to each group. The caller must bound the group size."""
    spark_schema, to_batch = _prepare_arrow_udf(df.sparkSession, schema)
    return _repartition_and_group(df, keys).applyInArrow(
        lambda group: pa.table(to_batch(function(_to_record_batch(group)))),
        spark_schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``keys``. Either side of a cogroup may be empty."""
    spark_schema, to_batch = _prepare_arrow_udf(left.sparkSession, schema)
    # toDF assigns new expression IDs, which avoids ambiguous columns when both sides derive from the same DataFrame.
    cogroups = _repartition_and_group(left, keys).cogroup(
        _repartition_and_group(right.toDF(*right.columns), keys)
    )
    return cogroups.applyInArrow(
        lambda lhs, rhs: pa.table(
            to_batch(function(_to_record_batch(lhs), _to_record_batch(rhs)))
        ),
        spark_schema,
    )


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Make Arrow share NumPy's allocator and release unused memory on exit, since workers are reused across tasks."""
    pool = pa.system_memory_pool()
    pa.set_memory_pool(pool)
    yield
    pool.release_unused()


def _repartition_and_group(df: DataFrame, keys: Sequence[str]):
    # Groups cost far more to process than their size suggests, so fix the partition count to prevent AQE coalescing.
    return df.repartition(parallelism(df.sparkSession), *keys).groupBy(*keys)


def _to_record_batch(group: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in group.columns], names=group.column_names
    )


def _prepare_arrow_udf(
    spark: SparkSession, schema: str
) -> tuple[StructType, Callable[[Columns], pa.RecordBatch]]:
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return spark_schema, lambda columns: pa.record_batch(
        list(columns), schema=arrow_schema
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip file, so they can import it even if it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = Folder(spark, create_scratch_dir(spark, "code"))
    zip_name = f"{package_dir.name}{unique_column_name()}.zip"
    folder.write_bytes(zip_name, buffer.getvalue())
    sc.addPyFile((folder / zip_name).path)
    _shipped_to.add(sc.applicationId)
