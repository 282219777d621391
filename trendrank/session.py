"""SparkSession setup and the settings that affect the jobs' query plans.

The defaults here apply only to settings that the deployment leaves unset.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULTS = {
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows fan out into windows after a shuffle, so even a small partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Sketches and short lists are small; the default of 128 groups per task triggers the sort-based fallback too early.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

CLUSTER_STREAM_DEFAULTS = {
    # With a large item catalog, the state of open windows does not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_STREAM_DEFAULTS = {
    # On a local disk, the default manager spawns several processes per checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "trendrank", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``config`` and the library's defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(config or {}))
        .getOrCreate()
    )
    for key, value in _missing_defaults(spark, DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for steps that adaptive execution cannot size: fan-outs and streaming state."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the streaming query defaults that are not already set on the session."""
    defaults = DEFAULTS | (
        LOCAL_STREAM_DEFAULTS if is_local(spark) else CLUSTER_STREAM_DEFAULTS
    )
    return _missing_defaults(
        spark, defaults | {SHUFFLE_PARTITIONS: str(parallelism(spark))}
    )


@contextmanager
def configured(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings and restore the previous values on exit."""
    previous_config = {key: spark.conf.get(key, None) for key in config}
    try:
        for key, value in config.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
