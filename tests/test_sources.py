import json
from dataclasses import dataclass
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    T0,
    make_arrow_table,
    add_log_file,
    utc_datetime,
    make_message,
    collect_sorted,
)
from trendrank.session import configured
from trendrank.sources import topics
from trendrank.sources.lines import (
    PART_LINE_BITS,
    compute_line_offsets,
    read_lines,
    read_lines_with_positions,
    with_line_numbers,
    write_lines,
)
from trendrank.sources.replay import SLICE_ROWS_SETTING, Replay
from trendrank.sources.tables import read_actions
from trendrank.sources.topics import (
    EARLIEST,
    LATEST,
    KafkaTopic,
    RecordedTopic,
    from_kafka_columns,
    resolve_group_offsets,
)
from trendrank.storage import materialize


def test_read_lines_accepts_directory_or_single_file(spark, tmp_path):
    add_log_file(tmp_path, ["a", "", "b"], "first one.csv")
    add_log_file(tmp_path / "nested", ["c"], "second.csv")
    first_file_rows = [("first one.csv", text) for text in ("", "a", "b")]
    assert (
        collect_sorted(read_lines(spark, tmp_path / "first one.csv")) == first_file_rows
    )
    assert collect_sorted(read_lines(spark, tmp_path)) == [
        *first_file_rows,
        ("second.csv", "c"),
    ]


def test_large_file_is_written_in_parts_and_read_under_original_name(spark, tmp_path):
    lines = [
        ("long.csv", 1 + part * 2**PART_LINE_BITS, f"line {part}") for part in range(3)
    ]
    logs_dir = write_lines(
        spark.createDataFrame(make_arrow_table("action_lines", lines)),
        f"{tmp_path}/logs",
    )
    assert len(list(tmp_path.rglob("*.txt"))) == 3
    assert collect_sorted(read_lines(spark, logs_dir)) == [
        (name, text) for name, _, text in lines
    ]


def test_arbitrary_file_names_round_trip(spark, tmp_path):
    names = [
        "",
        "华东区域边缘节点用户行为日志采集文件-20251022.csv",
        "x" * 5000,
        "../a/b",
        "__HIVE_DEFAULT_PARTITION__",
        "a.csv",
    ]
    lines_df = spark.createDataFrame(
        make_arrow_table("action_lines", [(name, 1, "text") for name in names])
    )
    assert [
        name
        for name, _ in collect_sorted(
            read_lines(spark, write_lines(lines_df, f"{tmp_path}/logs"))
        )
    ] == sorted(names)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    add_log_file(tmp_path, map(str, range(1, 501)), "long.csv")
    add_log_file(tmp_path, ["1"], "short.csv")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        positions_df = materialize(read_lines_with_positions(spark, tmp_path))
    expected = [
        *(("long.csv", str(n), n, n == 500) for n in range(1, 501)),
        ("short.csv", "1", 1, True),
    ]
    assert collect_sorted(
        with_line_numbers(positions_df, compute_line_offsets(positions_df))
    ) == sorted(expected)


def test_replay_delivers_rows_exactly_once_in_order(spark, sample_dir):
    actions_df = read_actions(spark, sample_dir)
    with configured(spark, {SLICE_ROWS_SETTING: "50"}):
        replay = Replay(actions_df, "ts_s")
    assert sum(iter(replay.deliver, False)) >= actions_df.count() // 50 > 64

    delivered_df = spark.read.parquet(replay.inbox)
    assert collect_sorted(delivered_df.drop("slice")) == collect_sorted(actions_df)
    slices = collect_sorted(
        delivered_df.groupBy("slice").agg(F.min("ts_s"), F.max("ts_s"))
    )
    bounds = [ts_s for _, *min_max in slices for ts_s in min_max]
    assert bounds == sorted(bounds)


def test_replay_distributes_duplicate_rows_across_files(spark):
    replay = Replay(
        spark.range(8000, numPartitions=8).select(F.lit(T0).alias("ts_s")), "ts_s"
    )
    while replay.deliver():
        pass
    rows_per_file_df = (
        spark.read.parquet(replay.inbox).groupBy("_metadata.file_path").count()
    )
    assert [row["count"] for row in rows_per_file_df.collect()] == [1000] * 8


def test_kafka_options_include_topic_group_and_starting_offsets(spark):
    topic = KafkaTopic(
        spark,
        "broker.example:9092",
        "clicks",
        "rankers",
        {"maxOffsetsPerTrigger": "1000"},
    )
    assert topic.source_options(LATEST) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.group.id": "rankers",
        "subscribe": "clicks",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }
    assert json.loads(topic.source_options({0: 17, 1: -1})["startingOffsets"]) == {
        "clicks": {"0": 17, "1": -1}
    }


@dataclass(frozen=True)
class TopicPartition:
    name: str
    number: int

    def topic(self):
        return self.name

    def partition(self):
        return self.number


@pytest.fixture
def kafka(monkeypatch):
    """Mock the Kafka client classes with a fake two-partition topic."""

    def mock_offset(offset):
        return Mock(offset=lambda: offset)

    def list_offsets(offset_specs):
        return Mock(
            all=lambda: Mock(
                get=lambda: {
                    partition: mock_offset(base_offset + partition.number)
                    for partition, base_offset in offset_specs.items()
                }
            )
        )

    package = Mock()
    package.common.TopicPartition, package.clients.consumer.OffsetAndMetadata = (
        TopicPartition,
        int,
    )
    package.clients.admin.OffsetSpec = Mock(earliest=lambda: 10, latest=lambda: 90)
    admin = package.clients.admin.AdminClient.create.return_value
    partitions = [TopicPartition("clicks", 0), TopicPartition("clicks", 1)]
    admin.describeTopics().allTopicNames().get.return_value = {
        "clicks": Mock(partitions=lambda: partitions)
    }
    committed_offsets = {
        partitions[0]: mock_offset(17),
        partitions[1]: None,
        TopicPartition("other", 1): mock_offset(5),
    }
    admin.listConsumerGroupOffsets().partitionsToOffsetAndMetadata().get.return_value = (
        committed_offsets
    )
    admin.listOffsets = list_offsets
    monkeypatch.setattr(topics, "kafka_package", lambda _: package)
    return package


def test_consumer_group_offsets_are_fetched_from_and_committed_to_broker(spark, kafka):
    topic = KafkaTopic(
        spark,
        "broker.example:9092",
        "clicks",
        "rankers",
        {"kafka.security.protocol": "SSL"},
    )
    assert resolve_group_offsets(topic, LATEST) == {0: 17, 1: 91}
    assert resolve_group_offsets(topic, EARLIEST) == {0: 17, 1: 11}
    topic.commit({1: 95})

    create_admin = kafka.clients.admin.AdminClient.create
    assert create_admin.call_args.args[0].items() >= {
        ("bootstrap.servers", topic.brokers),
        ("security.protocol", "SSL"),
    }
    create_admin.return_value.listConsumerGroupOffsets.assert_called_with("rankers")
    create_admin.return_value.alterConsumerGroupOffsets.assert_called_once_with(
        "rankers", {TopicPartition("clicks", 1): 95}
    )
    assert create_admin.return_value.close.call_count == create_admin.call_count


def test_kafka_records_convert_to_recorded_message_schema(spark):
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    kafka_df = spark.createDataFrame(
        [(None, b"line", "shop-actions", 3, 17, utc_datetime(T0))], schema
    )
    recorded_df = spark.createDataFrame(
        make_arrow_table("action_messages", [make_message(3, 17, "line")])
    )
    assert from_kafka_columns(kafka_df).dtypes == recorded_df.dtypes
    assert collect_sorted(from_kafka_columns(kafka_df)) == collect_sorted(recorded_df)


def test_recorded_topic_resolves_earliest_and_latest_offsets_per_partition(spark):
    messages = [
        make_message(0, 5, "a"),
        make_message(0, 9, "b"),
        make_message(1, 2, "c"),
        make_message(1, 70, "d", topic="other"),
    ]
    messages_df = spark.createDataFrame(make_arrow_table("action_messages", messages))
    topic = RecordedTopic("shop-actions", messages_df, feed=messages_df)
    assert topic.offsets(EARLIEST) == {0: 5, 1: 2}
    assert topic.offsets(LATEST) == {0: 10, 1: 3}
    assert collect_sorted(
        topic.stream({0: 9}).select("partition_no", "msg_offset")
    ) == [(0, 9), (1, 2)]
    assert topic.stream(LATEST).isEmpty()
