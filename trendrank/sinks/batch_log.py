"""Append-only tables with exactly-once writes keyed by batch ID."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendrank.sinks.output import rebalance_for_write
from trendrank.sinks.ownership import claim_for_stream
from trendrank.storage import Folder


class BatchLog:
    """A Parquet table with one ``batch=N`` folder per appended batch. Any Parquet reader can read it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        self.folder = Folder(spark, path).create()
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if ``batch_id`` is already committed."""
        claim_for_stream(self.folder)
        batch_dir = self._location(batch_id)
        if batch_dir.exists():
            return
        staging_dir = self.folder.staging()
        rebalance_for_write(df.to(self.schema), self.partition_by).write.partitionBy(
            *self.partition_by
        ).parquet(staging_dir.path)
        staging_dir.move_to(batch_dir)

    def batch_ids(self) -> list[int]:
        return sorted(map(int, self.folder.values_of("batch")))

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default)."""
        folders = (
            [self.folder]
            if batch_ids is None
            else filter(Folder.exists, map(self._location, batch_ids))
        )
        return self.folder.read_parquet(folders, self.schema)

    def _location(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"
