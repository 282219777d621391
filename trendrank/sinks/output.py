"""Full-refresh outputs, replaced on every run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.storage import Folder


def current_path(output_path: str) -> str:
    """Return the path to an output's latest result."""
    return f"{str(output_path).rstrip('/')}/current"


def publish_files(
    df: DataFrame, output_path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Publish ``df`` to ``<output_path>/current``, archiving the previous result under ``<output_path>/_previous``."""
    output_dir = Folder(df.sparkSession, output_path)
    staging_dir = output_dir.staging()
    rebalance_for_write(df, partition_by).write.format(file_format).partitionBy(
        *partition_by
    ).save(staging_dir.path)

    current_dir = Folder(df.sparkSession, current_path(output_path))
    if current_dir.exists():
        archive_dir = (output_dir / "_previous").create()
        run_no = max(map(int, archive_dir.values_of("run")), default=0) + 1
        current_dir.move_to(archive_dir / f"run={run_no}")
    staging_dir.move_to(current_dir)


def publish_table(
    df: DataFrame, output_path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as a Parquet table and return the stored table."""
    publish_files(df, output_path, "parquet", partition_by)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(current_path(output_path))
        .select(*df.columns)
    )


def with_label(df: DataFrame, label: str) -> DataFrame:
    """Prepend a ``label`` column to distinguish a job's outputs."""
    return df.select(F.lit(label).alias("label"), "*")


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows for a partitioned write: one task for a small partition, several for a large one."""
    return df.hint("rebalance", *partition_by) if partition_by else df
