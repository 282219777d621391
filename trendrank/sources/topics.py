"""Topic sources whose message values are log lines, backed by a Kafka broker or by recorded files.

Both sources stream ``topic, partition_no, msg_offset, appended_at, msg_key, msg_value`` from the starting offsets:
``"earliest"``, ``"latest"``, or the first offset to read in each partition.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.sources.tables import read_parquet, stream_parquet
from trendrank.storage import Folder

EARLIEST = "earliest"
LATEST = "latest"

# Resolved by jobs to the consumer group's committed offsets, or the latest offset for partitions without a commit.
COMMITTED = "committed"

StartingOffsets = str | Mapping[int, int]


class Topic(Protocol):
    """A topic read by one consumer group. If ``redelivers`` is true, a stream may contain duplicate offsets."""

    name: str
    group: str | None
    redelivers: ClassVar[bool]

    def offsets(self, position: str) -> dict[int, int]:
        """Return the ``"earliest"`` or ``"latest"`` offset of each partition."""

    def committed(self) -> dict[int, int]:
        """Return the group's committed offset (the next one to read) for each partition that has one."""

    def commit(self, positions: Mapping[int, int]) -> None:
        """Commit the group's offsets for the given partitions."""

    def pinned(self, start: StartingOffsets) -> StartingOffsets:
        """Resolve ``start`` so that it refers to the same offsets when a job restarts from its checkpoint."""

    def stream(self, start: StartingOffsets) -> DataFrame:
        """Stream messages beginning at ``start``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the source unchanged, for example ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """

    spark: SparkSession
    brokers: str
    name: str
    group: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    # Spark reads Kafka by offset range, so each offset is delivered once.
    redelivers: ClassVar[bool] = False

    def offsets(self, position: str) -> dict[int, int]:
        with self._admin() as (kafka, admin):
            description = (
                admin.describeTopics([self.name]).allTopicNames().get()[self.name]
            )
            offset_spec = getattr(kafka.clients.admin.OffsetSpec, position)()
            request = {
                kafka.common.TopicPartition(self.name, info.partition()): offset_spec
                for info in description.partitions()
            }
            return {
                tp.partition(): result.offset()
                for tp, result in admin.listOffsets(request).all().get().items()
            }

    def committed(self) -> dict[int, int]:
        with self._admin() as (_, admin):
            commits = (
                admin.listConsumerGroupOffsets(self.group)
                .partitionsToOffsetAndMetadata()
                .get()
                .items()
            )
            return {
                tp.partition(): meta.offset()
                for tp, meta in commits
                if tp.topic() == self.name and meta is not None
            }

    def commit(self, positions: Mapping[int, int]) -> None:
        """Commit the group's offsets. The broker accepts this only while the group has no other active consumer."""
        if not positions:
            return
        with self._admin() as (kafka, admin):
            commits = {
                kafka.common.TopicPartition(
                    self.name, partition
                ): kafka.clients.consumer.OffsetAndMetadata(offset)
                for partition, offset in positions.items()
            }
            admin.alterConsumerGroupOffsets(self.group, commits).all().get()

    def pinned(self, start: StartingOffsets) -> StartingOffsets:
        """Return ``start`` unchanged, since the Kafka source checkpoints its own initial offsets."""
        return start

    def stream(self, start: StartingOffsets) -> DataFrame:
        return from_kafka_columns(
            self.spark.readStream.format("kafka")
            .options(**self.source_options(start))
            .load()
        )

    def source_options(self, start: StartingOffsets) -> dict[str, str]:
        starting_offsets = (
            start if isinstance(start, str) else json.dumps({self.name: dict(start)})
        )
        group_options = {"kafka.group.id": self.group} if self.group else {}
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            **group_options,
            **self.options,
        }

    @contextmanager
    def _admin(self) -> Iterator[tuple]:
        """Yield Kafka's Java package and an admin client that uses the source's connection settings."""
        kafka = kafka_package(self.spark)
        options = self.source_options(LATEST).items()
        settings = {
            key.removeprefix("kafka."): value
            for key, value in options
            if key.startswith("kafka.")
        }
        admin = kafka.clients.admin.AdminClient.create(settings)
        try:
            yield kafka, admin
        finally:
            admin.close()


@dataclass(frozen=True)
class RecordedTopic:
    """A topic that needs no broker: ``stored`` is a batch view of the recorded messages, and ``feed`` streams them all.

    ``commits`` holds recorded consumer group commits. New ones are appended to ``commit_log`` and take precedence.
    """

    name: str
    stored: DataFrame
    feed: DataFrame
    group: str | None = None
    commits: DataFrame | None = None
    commit_log: str | None = None

    redelivers: ClassVar[bool] = True

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        name: str,
        group: str | None = None,
        commits: DataFrame | None = None,
    ) -> "RecordedTopic":
        """Create a topic backed by the Parquet files in ``folder``, where new commits are also stored."""
        batch_df = read_parquet(spark, folder, "action_messages")
        stream_df = stream_parquet(spark, folder, "action_messages")
        return cls(name, batch_df, stream_df, group, commits, f"{folder}/_commits/log")

    def offsets(self, position: str) -> dict[int, int]:
        offset = {EARLIEST: F.min("msg_offset"), LATEST: F.max("msg_offset") + 1}[
            position
        ]
        return dict(
            filter_by_topic(self.stored, self.name)
            .groupBy("partition_no")
            .agg(offset)
            .collect()
        )

    def committed(self) -> dict[int, int]:
        spark = self.stored.sparkSession
        positions = (
            {}
            if self.commits is None
            else committed_offsets(self.commits, self.group, self.name)
        )
        if self.commit_log and Folder(spark, self.commit_log).exists():
            new_commits = read_parquet(spark, self.commit_log, "offset_commits")
            positions |= committed_offsets(new_commits, self.group, self.name)
        return positions

    def commit(self, positions: Mapping[int, int]) -> None:
        if not positions:
            return
        if self.commit_log is None:
            raise ValueError("a recorded topic needs a commit_log to take commits")
        commits = self.stored.sparkSession.range(0, 1, numPartitions=1).select(
            F.lit(self.group).alias("group_name"),
            F.lit(self.name).alias("topic"),
            F.explode(_to_map_column(positions)).alias("partition_no", "next_offset"),
            F.current_timestamp().alias("committed_at"),
        )
        commits.write.mode("append").parquet(self.commit_log)

    def pinned(self, start: StartingOffsets) -> StartingOffsets:
        return self.offsets(LATEST) if start == LATEST else start

    def stream(self, start: StartingOffsets) -> DataFrame:
        """Stream from ``start``. As in Kafka, partitions it omits are treated as new and read from the beginning."""
        messages = filter_by_topic(self.feed, self.name)
        start = self.pinned(start)
        if start == EARLIEST or not start:
            return messages
        return messages.filter(
            F.col("msg_offset") >= F.coalesce(position_in(start), "msg_offset")
        )


def kafka_package(spark: SparkSession):
    """Return the Java package that contains Kafka's client classes."""
    return spark._jvm.org.apache.kafka


def resolve_group_offsets(topic: Topic, uncommitted: str) -> dict[int, int]:
    """Return the group's committed offsets, using the ``uncommitted`` position for partitions without a commit."""
    return topic.offsets(uncommitted) | topic.committed()


def position_in(positions: Mapping[int, int]) -> Column:
    """Look up the offset for each row's ``partition_no``, returning null if there is none."""
    return F.try_element_at(_to_map_column(positions), F.col("partition_no"))


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match the message table schema."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.filter(F.col("topic") == topic)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Select topic, partition, offset and value, plus the value as UTF-8 ``line_text`` (U+FFFD for invalid bytes)."""
    line_text = F.make_valid_utf8(F.col("msg_value").cast("string"))
    return messages.select(
        "topic", "partition_no", "msg_offset", "msg_value", line_text.alias("line_text")
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return each group's most recent ``next_offset`` per partition. After a rewind, this is not the highest one."""
    latest = F.max(F.struct("committed_at", "next_offset"))
    return commits.groupBy("group_name", "topic", "partition_no").agg(
        latest["next_offset"].alias("next_offset")
    )


def committed_offsets(commits: DataFrame, group: str, topic: str) -> dict[int, int]:
    """Return the offset a consumer group would resume from in each partition it has committed."""
    group_commits = filter_by_topic(commits, topic).filter(F.col("group_name") == group)
    return dict(
        latest_commits(group_commits).select("partition_no", "next_offset").collect()
    )


def _to_map_column(positions: Mapping[int, int]) -> Column:
    return F.create_map(
        *(F.lit(number) for pair in positions.items() for number in pair)
    ).cast("map<bigint, bigint>")
