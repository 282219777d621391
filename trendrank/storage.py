"""Directory helpers for Hadoop-compatible file systems, and scratch storage that survives executor loss."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendrank.session import configured, is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

STEP_SPARK_CONF = {
    # Shuffle files only waste disk space once a step's result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys on any session, even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


class Folder:
    """A path on the file system that Spark reads and writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._hadoop
        return fs.exists(path)

    def create(self) -> "Folder":
        fs, path = self._hadoop
        fs.mkdirs(path)
        return self

    def values_of(self, column: str) -> list[str]:
        """Return the sorted partition values of the ``column=value`` subdirectories."""
        fs, path = self._hadoop
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(
            name.removeprefix(f"{column}=")
            for name in names
            if name.startswith(f"{column}=")
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        fs, path = (self / pattern)._hadoop
        return bool(fs.globStatus(path))

    def usage(self) -> tuple[int, int]:
        """Return the number of files under this directory and their total size in bytes."""
        fs, path = self._hadoop
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, path = self._hadoop
        _, target_path = target._hadoop
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        if not fs.rename(path, target_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")
        # If a concurrent writer created the target after the check, the rename has nested this directory inside it.
        nested_dir = target / path.getName()
        if fs.isDirectory(target_path) and nested_dir.exists():
            nested_dir.move_to(self)
            raise FileExistsError(target.path)

    def remove(self) -> None:
        """Delete this directory. Use only if the caller created it in the current run."""
        fs, path = self._hadoop
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete this directory on application exit. Use only if the caller created it in the current run."""
        fs, path = self._hadoop
        fs.deleteOnExit(path)

    def staging(self) -> "Folder":
        """Return a unique staging subpath that readers ignore, for output that is published with a single rename."""
        return self / f"_staging-{uuid.uuid4().hex}"

    def read_parquet(self, parts: Iterable["Folder"], schema: StructType) -> DataFrame:
        """Read the partition directories ``parts`` of the table at this path, without listing other partitions."""
        paths = [part.path for part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def read_json(self, name: str) -> dict | None:
        """Read a small JSON file in this directory, or return ``None`` if it does not exist."""
        fs, path = (self / name)._hadoop
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def settle(self, name: str, default_factory: Callable[[], dict]) -> dict:
        """Read a small JSON file in this directory, first creating it from ``default_factory`` if it is missing."""
        if not (self / name).exists():
            self.write_json(name, default_factory())
        return self.read_json(name)

    def write_json(self, name: str, content: dict) -> None:
        """Atomically create a small JSON file in this directory."""
        self.write_bytes(name, json.dumps(content).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file in this directory."""
        staged = self.staging()
        fs, path = staged._hadoop
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        staged.move_to(self / name)

    @cached_property
    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. It goes away when the application ends."""
    folder = (
        Folder(spark, _get_checkpoint_dir(spark))
        / f"trendrank-{purpose}-{uuid.uuid4().hex}"
    ).create()
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, computing it once and reliably truncating its lineage."""
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession, "rows"))


class ScratchTables:
    """Manages the intermediate tables of one computation."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, Folder] = {}

    def table(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``rows`` as an intermediate table. The computation's final result must not read from it."""
        folder = Folder(self._spark, create_scratch_dir(self._spark, "step"))
        table_df = _write_and_read_back(rows, folder.path, partition_by)
        self._folders[table_df] = folder
        return table_df

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``table``."""
        for table_df in tables:
            self._folders.pop(table_df).remove()

    def drop_all(self) -> None:
        self.drop(*self._folders)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[ScratchTables]:
    """Yield a ``ScratchTables`` for a block whose intermediate tables and shuffle files are cleaned up."""
    scratch = ScratchTables(spark)
    try:
        with configured(spark, STEP_SPARK_CONF):
            yield scratch
    finally:
        scratch.drop_all()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/data", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/data")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendrank-"))
    return spark.sparkContext.getCheckpointDir()
