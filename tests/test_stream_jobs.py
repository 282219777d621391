"""Tests for streaming job output timing, state and invalid input handling, using synthetic data."""

import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tests.helpers import (
    FIRST_REPORT,
    SMALL_LOG,
    SMALL_LOG_RANKING,
    T0,
    make_action,
    make_arrow_table,
    brute_force_counts,
    brute_force_ranking,
    add_log_file,
    add_parquet_file,
    utc_datetime,
    make_message,
    collect_sorted,
    with_ids,
)
from trendrank import RankingSpec
from trendrank.operators.events import select_behavior
from trendrank.operators.windows import aggregate_windows, explode_windows
from trendrank.schemas import (
    COUNTS_SCHEMA,
    RANKING_SCHEMA,
    RANKING_CHANGELOG_SCHEMA,
    REPORTS_SCHEMA,
)
from trendrank.session import CLUSTER_STREAM_DEFAULTS, configured
from trendrank.sinks.batch_log import BatchLog
from trendrank.sinks.quarantine import quarantine_log
from trendrank.sinks.versioned import PARTS_PER_MERGE, VersionedTable
from trendrank.sources.tables import read_parquet, stream_parquet
from trendrank.sources.topics import EARLIEST, LATEST, KafkaTopic, RecordedTopic
from trendrank.streaming import files, serving, sessions, signals, topics, windows
from trendrank.streaming.closing import OPEN_PANES, late_views_table

HOURLY_SPEC = RankingSpec(slide_s=3600)
UNEVEN_SPEC = RankingSpec(size_s=25, slide_s=10, top_n=2)


class StreamJobHarness:
    """Directories for one streaming job, with helpers to write its input and read its output."""

    def __init__(self, spark, root):
        self.spark = spark
        self.inbox, self.table, self.quarantine, self.checkpoint = (
            f"{root}/{name}" for name in "itqc"
        )
        (root / "i").mkdir()

    def events(self):
        return stream_parquet(self.spark, self.inbox, "shop_actions")

    def topic(self):
        return RecordedTopic.in_folder(
            self.spark, self.inbox, "shop-actions", "rankers"
        )

    def send(self, job, *actions):
        """Write the actions to a new input file, run the job and return each state operator's row count."""
        add_parquet_file(self.inbox, "shop_actions", with_ids(actions))
        query = job.start(availableNow=True)
        query.awaitTermination()
        return [state["numRowsTotal"] for state in query.lastProgress["stateOperators"]]

    def open_counts(self, checkpoint=None):
        """Return the number of partial counts in the job's state, expanded to one per open window."""
        path = f"{checkpoint or self.checkpoint}/{OPEN_PANES}"
        span_schema = "first_end_ms BIGINT, last_end_ms BIGINT"
        return explode_windows(
            VersionedTable(self.spark, path, span_schema).read(), 300_000
        ).count()

    def late(self, *schema):
        return collect_sorted(late_views_table(self.spark, self.table, *schema).read())

    def produce(self, *messages):
        add_parquet_file(self.inbox, "action_messages", messages)

    def written(self, schema):
        return collect_sorted(BatchLog(self.spark, self.table, schema).read())

    def rejected(self, *columns):
        return collect_sorted(
            quarantine_log(self.spark, self.quarantine).read().select(*columns)
        )


@pytest.fixture
def rig(spark, tmp_path):
    return StreamJobHarness(spark, tmp_path)


def make_log_line(item_id, offset_s, behavior="pv"):
    return f"1,{item_id},1,{behavior},{T0 + offset_s}"


def end_ms(offset_s):
    return (T0 + offset_s) * 1000


def test_any_event_closes_windows_and_late_views_count_in_open_windows(rig):
    job = windows.counts_job(rig.events(), rig.table, rig.checkpoint)
    rig.send(job, make_action(1, T0), make_action(None, T0 + 299, "buy"))
    assert (rig.written(COUNTS_SCHEMA), rig.open_counts()) == ([], 12)

    rig.send(job, make_action(None, T0 + 600, None))
    assert (rig.written(COUNTS_SCHEMA), rig.open_counts()) == (
        [(1, end_ms(300), 1), (1, end_ms(600), 1)],
        10,
    )

    rig.send(
        job,
        make_action(1, T0 + 1),
        *[make_action(2, T0 - 9000)] * 2,
        make_action(9, T0 + 3600, "buy"),
    )
    assert ([cnt for *_, cnt in rig.written(COUNTS_SCHEMA)], rig.open_counts()) == (
        [1] * 2 + [2] * 10,
        0,
    )
    assert rig.late() == [(1, T0 + 1, 1, 2), (2, T0 - 9000, 2, 12)]


@pytest.mark.parametrize(
    "state_store", [{}, CLUSTER_STREAM_DEFAULTS], ids=["heap", "rocksdb"]
)
def test_custom_aggregate_closes_windows_and_warns_on_dropped_updates(
    spark, rig, state_store, caplog
):
    job = windows.aggregates_job(
        rig.events(),
        ["item_id"],
        [F.count("*").alias("cnt")],
        rig.table,
        rig.checkpoint,
    )
    with configured(spark, state_store):
        assert rig.send(
            job, make_action(1, T0), make_action(None, T0 + 299, "buy")
        ) == [12]
        assert rig.send(job, make_action(None, T0 + 600, None)) == [10]
        add_parquet_file(rig.inbox, "shop_actions", with_ids([make_action(1, T0 + 1)]))
        job.catch_up()
        assert rig.send(job, make_action(9, T0 + 3600, "buy")) == [0]
    assert [cnt for *_, cnt in rig.written(COUNTS_SCHEMA)] == [1] * 2 + [2] * 10
    assert "2 updates came after their windows had closed" in caplog.text


def test_counted_and_late_views_reconcile_with_input_on_uneven_windows(rig):
    views = [
        (i % 3, 3 * i - 47 * (i % 4 == 0) - 9 * (i % 5 == 0) + 99) for i in range(90)
    ]
    job = windows.counts_job(
        rig.events(), rig.table, rig.checkpoint, UNEVEN_SPEC, delay_s=2
    )
    for start in range(0, 90, 30):
        rig.send(job, *[make_action(*view) for view in views[start : start + 30]])
    job.finish()
    missed = sum(count * windows_missed for *_, count, windows_missed in rig.late())
    assert (
        missed > 0
        and sum(cnt for *_, cnt in rig.written(COUNTS_SCHEMA)) + missed
        == brute_force_counts(views, UNEVEN_SPEC).total()
    )


@pytest.mark.parametrize("days", [1, 20])
def test_overlapping_files_lose_no_views_and_state_stays_bounded(spark, rig, days):
    offsets_s = range(0, days * 86400, 100)
    for collector in range(3):
        add_log_file(
            rig.inbox, [make_log_line(collector, offset_s) for offset_s in offsets_s]
        )
    job = files.counts_and_ranking_job(spark, rig.inbox, rig.table)
    job.catch_up()
    assert rig.open_counts(f"{rig.table}/_checkpoint") == 3 * sum(range(13))
    job.finish()
    assert files.counts_table(spark, rig.table).read().agg(F.sum("cnt")).first()[
        0
    ] == 3 * 12 * len(offsets_s)


@pytest.mark.parametrize("new_job", [windows.counts_job, serving.item_totals_job])
def test_table_rejects_writes_from_different_checkpoint(rig, new_job):
    rig.send(
        new_job(rig.events(), rig.table, rig.checkpoint),
        make_action(1, T0),
        make_action(1, T0 + 300),
    )
    with pytest.raises(
        StreamingQueryException, match="written from another checkpoint"
    ):
        new_job(rig.events(), rig.table, f"{rig.checkpoint}-new").catch_up()


def test_watermark_delay_accepts_out_of_order_views(rig):
    job = windows.counts_job(
        rig.events(), rig.table, rig.checkpoint, HOURLY_SPEC, delay_s=600
    )
    rig.send(job, make_action(1, T0), make_action(9, T0 + 4199, "buy"))
    rig.send(job, make_action(1, T0), make_action(9, T0 + 4200, "buy"))
    assert rig.written(COUNTS_SCHEMA) == [(1, end_ms(3600), 2)]


def test_views_are_deduplicated_until_their_last_window_closes(rig):
    job = windows.deduplicated_ranking_job(rig.events(), rig.table, rig.checkpoint)
    first_view = make_action(1, T0, user=None)
    late_view = make_action(1, T0, user=2)
    rig.send(job, *[first_view] * 5000, make_action(9, T0 + 600, "buy"))
    assert rig.open_counts() == 10
    rig.send(job, first_view, late_view, late_view, make_action(9, T0 + 3600, "buy"))
    assert (rig.open_counts(), rig.late()) == (0, [(1, T0, 1, 2)])
    assert [cnt for _, _, cnt, _ in rig.written(RANKING_SCHEMA)] == [1] * 2 + [2] * 10


def test_streaming_aggregates_match_batch_aggregates(spark, rig):
    aggregates = [
        F.max("user_id").alias("user_id"),
        F.avg(F.unix_seconds("window.end") - F.col("ts_s")).alias("age_s"),
    ]
    job = windows.aggregates_job(
        rig.events(), ["category_id"], aggregates, rig.table, rig.checkpoint
    )
    rig.send(
        job, make_action(1, T0, user=5), make_action(2, T0 + 400, user=None, category=2)
    )
    rig.send(job, make_action(3, T0 + 700, user=4), make_action(9, T0 + 9000, "buy"))
    views = select_behavior(read_parquet(spark, rig.inbox, "shop_actions"))
    assert rig.written(job.rows.schema) == collect_sorted(
        aggregate_windows(views, ["category_id"], aggregates)
    )


def test_live_ranking_retracts_displaced_item_regardless_of_lateness(
    spark, rig, tmp_path
):
    top_one_spec = RankingSpec(size_s=60, slide_s=60, top_n=1)
    job = serving.live_ranking_job(
        rig.events(), rig.table, tmp_path / "log", rig.checkpoint, top_one_spec
    )
    rig.send(job, make_action(1, T0), make_action(5, T0 + 864000))
    rig.send(job, make_action(2, T0))
    rig.send(job, make_action(2, T0))
    changelog = BatchLog(spark, tmp_path / "log", RANKING_CHANGELOG_SCHEMA)
    assert collect_sorted(changelog.read([1])) == []
    assert collect_sorted(changelog.read([2])) == [
        (False, 1, end_ms(60), 1, 1),
        (True, 2, end_ms(60), 2, 1),
    ]
    assert collect_sorted(
        serving.live_ranking_table(spark, rig.table).read().select("item_id", "cnt")
    ) == [(2, 2), (5, 1)]


@pytest.mark.parametrize("spec", [UNEVEN_SPEC, RankingSpec(size_s=200, slide_s=7)])
def test_live_ranking_and_changelog_match_brute_force(spark, rig, tmp_path, spec):
    views = [(i % 7, 37 * i % 400) for i in range(90)]
    job = serving.live_ranking_job(
        rig.events(), rig.table, tmp_path / "log", rig.checkpoint, spec
    )
    for batch in (views[:50], views[50:]):
        rig.send(job, *[make_action(*view) for view in batch])
    ranking = serving.live_ranking_table(spark, rig.table).read().drop("window_date")
    assert collect_sorted(ranking) == brute_force_ranking(
        brute_force_counts(views, spec), spec.top_n
    )

    changelog = BatchLog(spark, tmp_path / "log", RANKING_CHANGELOG_SCHEMA)
    replayed = []
    for batch_id in changelog.batch_ids():
        for is_add, *row in collect_sorted(changelog.read([batch_id])):
            if is_add:
                replayed.append(tuple(row))
            else:
                replayed.remove(tuple(row))
    assert sorted(replayed) == collect_sorted(ranking)


def test_live_ranking_has_no_state_operators_and_rewrites_only_affected_dates(
    spark, rig, tmp_path
):
    job = serving.live_ranking_job(
        rig.events(), rig.table, tmp_path / "log", rig.checkpoint, HOURLY_SPEC
    )
    assert rig.send(job, *[make_action(1, T0 + 86400 * day) for day in range(3)]) == []
    rig.send(job, make_action(1, T0 + 86400))
    ranking_table = serving.live_ranking_table(spark, rig.table)
    assert [part.version for part in ranking_table.parts()] == [1, 2, 1]
    assert [row[2] for row in collect_sorted(ranking_table.read())] == [1, 2, 1]


def test_item_totals_write_only_changed_items_and_compact_periodically(spark, rig):
    job = serving.item_totals_job(rig.events(), rig.table, rig.checkpoint)
    totals_table = serving.item_totals_table(spark, rig.table)
    rig.send(job, *[make_action(item, T0 + item) for item in range(3000)])
    for batch in range(PARTS_PER_MERGE):
        assert len(totals_table.parts()) == 1 + batch
        rig.send(
            job,
            make_action(0, T0 - 1, category=7),
            make_action(0, T0 - 1, "buy"),
            make_action(1, T0 + 2, category=batch),
        )
        assert totals_table.read_parts(totals_table.parts()[-1:]).count() == 2
    assert [part.version for part in totals_table.parts()] == [1, PARTS_PER_MERGE + 2]
    totals = collect_sorted(serving.read_item_totals(spark, rig.table))
    assert len(totals) == 3000 and totals[:2] == [
        (0, 9, 0, 0, 8, T0, 1),
        (1, 9, 0, 0, 0, T0 + 2, 7),
    ]


def test_newer_shorter_category_ranking_removes_stale_ranks(spark, rig):
    job = serving.category_leaderboard_job(
        rig.events(), rig.table, rig.checkpoint, HOURLY_SPEC
    )
    rig.send(
        job,
        make_action(1, T0),
        make_action(2, T0),
        make_action(3, T0, category=2),
        make_action(4, T0 + 3600),
    )
    rig.send(job, make_action(9, T0 + 7200, "buy"))
    leaderboard = serving.category_leaderboard_table(spark, rig.table).read()
    assert collect_sorted(leaderboard) == [
        (1, 4, end_ms(7200), 1, 1),
        (2, 3, end_ms(3600), 1, 1),
    ]


def test_alerts_match_brute_force_on_uneven_windows(rig):
    views = [(i % 2, i * i % 131) for i in range(50)]
    job = signals.threshold_alerts_job(
        rig.events(), rig.table, rig.checkpoint, threshold=4, spec=UNEVEN_SPEC
    )
    rig.send(job, *[make_action(*view) for view in views], make_action(9, 999, "buy"))

    counts = brute_force_counts(views, UNEVEN_SPEC)
    expected = []
    for (item, end), cnt in sorted(counts.items()):
        if cnt >= 4 > counts[item, end - UNEVEN_SPEC.slide_ms]:
            view_times = sorted(
                ts_s
                for viewed_item, ts_s in views
                if viewed_item == item and 0 < end // 1000 - ts_s <= UNEVEN_SPEC.size_s
            )
            expected.append(
                (
                    item,
                    end,
                    cnt,
                    counts[item, end - UNEVEN_SPEC.slide_ms],
                    view_times[3],
                )
            )
    assert len(expected) > 2 and rig.written(signals.ALERTS_SCHEMA) == expected


def test_purchase_is_attributed_to_last_ended_window_across_batches(rig):
    job = signals.purchase_attribution_job(
        rig.events(), rig.table, rig.checkpoint, UNEVEN_SPEC
    )
    rig.send(job, make_action(1, 14), make_action(1, 14, "buy"), make_action(2, 15))
    rig.send(
        job,
        make_action(1, 24, "buy"),
        make_action(2, 24, "buy"),
        make_action(2, 25, "buy"),
    )
    job.finish()
    assert {row[1:] for row in rig.written(signals.TAGGED_PURCHASES_SCHEMA)} == {
        (1, 14, 5000, None, None),
        (1, 24, 15000, 1, 1),
        (2, 24, 15000, None, None),
        (2, 25, 25000, 2, 1),
    }


def test_session_closes_only_when_inactivity_exceeds_gap(rig):
    job = sessions.sessions_job(rig.events(), rig.table, rig.checkpoint)
    rig.send(job, make_action(1, T0), make_action(9, T0 + 1800, "buy"))
    rig.send(
        job,
        make_action(1, T0 + 1800),
        make_action(2, T0 + 1800),
        make_action(2, T0 + 3601),
    )
    assert rig.written(sessions.SESSIONS_SCHEMA) == [(1, T0, T0 + 1800, 3, 2)]
    job.finish()
    assert rig.written(sessions.SESSIONS_SCHEMA)[1:] == [
        (1, T0 + 3601, T0 + 3601, 1, 1)
    ]


def test_view_redelivered_after_session_closes_is_recorded_as_late(rig):
    job = sessions.sessions_job(rig.events(), rig.table, rig.checkpoint)
    rig.send(job, make_action(1, T0), make_action(9, T0 + 9000, "buy"))
    rig.send(job, make_action(1, T0))
    job.finish()
    assert (
        rig.written(sessions.SESSIONS_SCHEMA),
        rig.late(sessions.LATE_VIEWS_SCHEMA),
    ) == ([(1, T0, T0, 1, 1)], [(1, 1, T0)])


def test_sql_stream_appends_to_changelog_when_any_behavior_closes_windows(spark, rig):
    def read_changelog():
        return [
            row[2:]
            for row in collect_sorted(
                files.ranking_changelog_table(spark, rig.table).read()
            )
        ]

    job = files.sql_ranking_job(spark, rig.inbox, rig.table, rig.checkpoint)
    add_log_file(rig.inbox, [*SMALL_LOG[:11], "header", make_log_line(9, 300, "buy")])
    job.catch_up()
    assert read_changelog() == [
        row for row in SMALL_LOG_RANKING if row[1] == end_ms(300)
    ]
    add_log_file(rig.inbox, SMALL_LOG[11:])
    job.finish()
    assert read_changelog() == SMALL_LOG_RANKING
    assert quarantine_log(spark, f"{rig.table}/quarantine").read().count() == 1


def test_folder_watch_flushes_once_at_end_of_input(spark, rig):
    def make_job():
        return files.folder_watch_job(
            spark, rig.inbox, rig.table, rig.quarantine, rig.checkpoint
        )

    add_log_file(rig.inbox, [*SMALL_LOG[:9], "header"], "early.csv")
    make_job().catch_up()
    add_log_file(rig.inbox, SMALL_LOG[9:])
    make_job().finish()
    make_job().finish()
    expected = [(*row, row[1] > end_ms(300)) for row in SMALL_LOG_RANKING]
    assert (
        collect_sorted(files.folder_watch_ranking_table(spark, rig.table).read())
        == expected
    )
    assert rig.rejected("file_name", "line_text", "reason") == [
        ("early.csv", "header", "too_few_fields")
    ]


def test_lines_after_end_of_input_are_logged_as_dropped(spark, rig, caplog):
    job = files.folder_watch_job(
        spark, rig.inbox, rig.table, rig.quarantine, rig.checkpoint
    )
    job.finish()
    add_log_file(rig.inbox, [make_log_line(1, 0)])
    job.catch_up()
    assert "12 updates came after their windows had closed" in caplog.text


def test_strict_stream_fails_before_writing(spark, rig):
    add_log_file(rig.inbox, [*SMALL_LOG, make_log_line("x", 0, "buy")])
    with pytest.raises(StreamingQueryException, match="bad_item_id"):
        files.counts_and_ranking_job(spark, rig.inbox, rig.table, strict=True).finish()
    assert files.counts_table(spark, rig.table).batch_ids() == []


def test_strict_stream_error_includes_file_and_line_number(spark, rig):
    add_log_file(
        rig.inbox,
        [make_log_line(1, 0), make_log_line(1, 1), "broken", make_log_line(1, 2)],
        "monday.csv",
    )
    with pytest.raises(StreamingQueryException, match="in monday.csv at line 3"):
        files.counts_and_ranking_job(
            spark, rig.inbox, rig.table, strict=True, line_numbers=True
        ).catch_up()


def test_folder_watch_numbers_invalid_lines_in_single_pass(spark, rig):
    add_log_file(
        rig.inbox,
        [
            "broken" if line_no % 100 == 1 else make_log_line(1, line_no)
            for line_no in range(1, 302)
        ],
        "long.csv",
    )
    add_log_file(rig.inbox, [make_log_line(1, 0), "broken"], "short.csv")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        job = files.folder_watch_job(
            spark,
            rig.inbox,
            rig.table,
            rig.quarantine,
            rig.checkpoint,
            line_numbers=True,
        )
        query = job.start(availableNow=True)
        query.awaitTermination()
    expected = [("long.csv", line_no) for line_no in (1, 101, 201, 301)] + [
        ("short.csv", 2)
    ]
    assert rig.rejected("file_name", "line_no") == expected
    assert sum(batch.numInputRows for batch in query.recentProgress) == 303


def test_load_numbers_invalid_lines_in_files_split_across_partitions(spark, rig):
    add_log_file(
        rig.inbox,
        [
            "broken" if line_no % 100 == 1 else make_log_line(1, line_no)
            for line_no in range(1, 302)
        ],
        "long.csv",
    )
    add_log_file(rig.inbox, [make_log_line(1, 0), "broken"], "short.csv")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        files.load_job(spark, rig.inbox, rig.table, rig.quarantine).catch_up()
    expected = [("long.csv", line_no) for line_no in (1, 101, 201, 301)] + [
        ("short.csv", 2)
    ]
    assert rig.rejected("file_name", "line_no") == expected


def test_load_ingests_files_of_any_age_once_and_assigns_late_lines_to_event_date(
    spark, rig
):
    add_log_file(
        rig.inbox, [make_log_line(1, 0), make_log_line(1, 0), "header"], "monday.csv"
    )
    files.load_job(spark, rig.inbox, rig.table, rig.quarantine).catch_up()
    add_log_file(
        rig.inbox, [make_log_line(1, 0), make_log_line(1, 0), "header"], "monday.csv"
    )
    add_log_file(
        rig.inbox, [make_log_line(2, 86400), make_log_line(3, 5)], "tuesday.csv"
    )
    os.utime(f"{rig.inbox}/tuesday.csv", (T0, T0))
    files.load_job(spark, rig.inbox, rig.table, rig.quarantine).catch_up()

    loaded_events = (
        files.event_table(spark, rig.table)
        .read()
        .select("event_date", "item_id", "file_name")
    )
    assert collect_sorted(loaded_events) == [
        *[(date(2017, 11, 26), 1, "monday.csv")] * 2,
        (date(2017, 11, 26), 3, "tuesday.csv"),
        (date(2017, 11, 27), 2, "tuesday.csv"),
    ]
    assert rig.rejected("line_text") == [("header",)]


def test_topic_report_starts_at_latest_offset_and_waits_for_watermark(
    spark, rig, capsys
):
    def catch_up():
        topics.report_job(
            spark, rig.topic(), rig.table, rig.quarantine, rig.checkpoint, console=True
        ).catch_up()

    rig.produce(make_message(0, 0, make_log_line(99, 0)))
    catch_up()
    rig.produce(
        *[
            make_message(0, offset, text)
            for offset, text in enumerate(SMALL_LOG[:12], 1)
        ],
        make_message(0, 13, None),
    )
    catch_up()
    assert rig.written(REPORTS_SCHEMA) == []

    rig.produce(
        make_message(0, 1, SMALL_LOG[0]),
        make_message(0, 14, make_log_line(9, 301, "buy")),
    )
    catch_up()
    assert rig.written(REPORTS_SCHEMA) == [(end_ms(300), FIRST_REPORT)]
    assert capsys.readouterr().out == f"{FIRST_REPORT}\n"
    assert rig.rejected("partition_no", "msg_offset", "reason") == [(0, 13, "no_value")]


def test_topic_report_reads_records_with_kafka_schema(spark, rig, monkeypatch):
    # Stub the Kafka connector with a Parquet stream of synthetic records.
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    records = [
        (None, text.encode(), "clicks", 0, offset, utc_datetime(T0))
        for offset, text in enumerate(SMALL_LOG)
    ]
    spark.createDataFrame(records, schema).write.mode("append").parquet(rig.inbox)
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda _: spark.readStream.schema(schema).parquet(rig.inbox),
    )

    topic = KafkaTopic(spark, "broker.example:9092", "clicks")
    topics.report_job(
        spark, topic, rig.table, rig.quarantine, rig.checkpoint
    ).catch_up()
    assert rig.written(REPORTS_SCHEMA) == [(end_ms(300), FIRST_REPORT)]


def test_strict_topic_job_error_includes_partition_and_offset(spark, rig):
    rig.produce(make_message(3, 17, b"\xff"))
    job = topics.report_job(
        spark,
        rig.topic(),
        rig.table,
        rig.quarantine,
        rig.checkpoint,
        EARLIEST,
        strict=True,
    )
    with pytest.raises(StreamingQueryException, match="shop-actions/3 at offset 17"):
        job.catch_up()


@pytest.mark.parametrize(
    ("uncommitted", "items"), [(LATEST, [2, 4, 5]), (EARLIEST, [2, 3, 4, 5])]
)
def test_takeover_uses_committed_offsets_only_on_first_run(
    spark, rig, uncommitted, items
):
    def catch_up(next_offset):
        commit = ("rankers", "shop-actions", 0, next_offset, utc_datetime(T0))
        commits = spark.createDataFrame(make_arrow_table("offset_commits", [commit]))
        paths = rig.table, rig.quarantine, rig.checkpoint
        topics.takeover_job(
            spark,
            replace(rig.topic(), commits=commits),
            *paths,
            uncommitted,
            HOURLY_SPEC,
        ).catch_up()

    rig.produce(
        make_message(0, 0, make_log_line(1, 0)),
        make_message(0, 1, make_log_line(2, 0)),
        make_message(1, 0, make_log_line(3, 0)),
    )
    catch_up(next_offset=1)
    rig.produce(
        make_message(0, 2, make_log_line(4, 1)),
        make_message(1, 1, make_log_line(5, 1)),
        make_message(0, 3, make_log_line(9, 3600, "buy")),
    )
    catch_up(next_offset=100)
    assert [item for item, *_ in rig.written(RANKING_SCHEMA)] == items


def test_archive_deduplicates_redelivered_messages_regardless_of_lateness(spark, rig):
    original_messages = [
        make_message(0, 0, make_log_line(1, 0)),
        make_message(0, 1, b"1,\xff"),
        make_message(1, 0, make_log_line(1, 0)),
    ]
    for messages in (
        original_messages * 2,
        [make_message(0, 5, make_log_line(2, 10**7))],
        [*original_messages, make_message(0, 3, make_log_line(3, 0))],
    ):
        rig.produce(*messages)
        topics.archive_job(
            spark, rig.topic(), rig.table, rig.quarantine, rig.checkpoint
        ).catch_up()
    archived = (
        topics.archive_table(spark, rig.table)
        .read()
        .select("partition_no", "msg_offset", "item_id")
    )
    assert collect_sorted(archived) == [(0, 0, 1), (0, 3, 3), (0, 5, 2), (1, 0, 1)]
    assert rig.rejected("partition_no", "msg_offset", "msg_value") == [
        (0, 1, b"1,\xff")
    ]


def test_archive_compacts_files_and_reads_one_part_to_deduplicate_old_message(
    spark, rig, monkeypatch
):
    job = topics.archive_job(
        spark, rig.topic(), rig.table, rig.quarantine, rig.checkpoint
    )
    for offset in range(PARTS_PER_MERGE + 2):
        rig.produce(make_message(0, offset, make_log_line(1, 0)))
        job.catch_up()
    archive = topics.archive_table(spark, rig.table)
    scanned_parts = set()
    original_read_parts = VersionedTable.read_parts
    compacted_part, *newer_parts = archive.parts()
    monkeypatch.setattr(
        VersionedTable,
        "read_parts",
        lambda table, parts: scanned_parts.update(parts)
        or original_read_parts(table, parts),
    )
    rig.produce(
        make_message(0, 1, make_log_line(1, 0)),
        make_message(0, 99, make_log_line(1, 0)),
    )
    job.catch_up()
    assert len(newer_parts) == 2 and scanned_parts & {compacted_part, *newer_parts} == {
        compacted_part
    }
    assert archive.read().count() == PARTS_PER_MERGE + 3


def test_consumer_crash_before_commit_causes_no_loss_or_duplicates(
    spark, rig, monkeypatch
):
    def make_consumer(run_id):
        return topics.consume_job(
            spark, rig.topic(), rig.table, f"{rig.checkpoint}/{run_id}", EARLIEST
        )

    rig.produce(
        make_message(0, 4, "a"),
        make_message(0, 6, "b"),
        make_message(0, 9, "elsewhere", topic="other"),
    )
    first_consumer = make_consumer(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(RecordedTopic, "commit", lambda *_: 1 / 0)
        first_consumer.catch_up()
    assert rig.topic().committed() == {0: 4}

    rig.produce(make_message(0, 7, "c"), make_message(1, 0, None))
    make_consumer(2).catch_up()
    consumed = collect_sorted(topics.consumed_table(spark, rig.table).read())
    assert consumed == [(0, 4, 1, "a"), (0, 6, 1, "b"), (0, 7, 2, "c"), (1, 0, 2, None)]
    assert rig.topic().committed() == {0: 8, 1: 1}
    assert (
        replace(rig.topic(), group="others").committed()
        == replace(rig.topic(), name="other").committed()
        == {}
    )


def test_alerts_aggregate_state_per_second_and_keep_previous_count_across_restart(
    spark, rig
):
    job = signals.threshold_alerts_job(rig.events(), rig.table, rig.checkpoint)
    assert (
        rig.send(
            job,
            *[make_action(1, T0)] * 5,
            *[make_action(2, T0)] * 3,
            make_action(2, T0 + 300),
        )
        == []
    )
    assert (
        VersionedTable(spark, f"{rig.checkpoint}/{OPEN_PANES}", "item_id BIGINT")
        .read()
        .count()
        == 3
    )
    rig.send(
        job,
        make_action(1, T0 + 300),
        make_action(2, T0 + 300),
        make_action(2, T0 + 301),
        make_action(9, T0 + 600, "buy"),
    )
    assert rig.written(signals.ALERTS_SCHEMA) == [
        (1, end_ms(300), 5, 0, T0),
        (2, end_ms(600), 6, 3, T0 + 300),
    ]


@pytest.mark.parametrize("behavior", ["pv", "buy"])
def test_attribution_state_stores_pending_purchases_and_one_count_per_pane(
    spark, rig, behavior
):
    job = signals.purchase_attribution_job(
        rig.events(), rig.table, rig.checkpoint, RankingSpec(behavior)
    )
    assert (
        rig.send(
            job,
            make_action(1, T0, behavior),
            make_action(1, T0 + 1, behavior),
            make_action(1, T0 + 300, "buy"),
        )
        == []
    )
    state = VersionedTable(spark, f"{rig.checkpoint}/{OPEN_PANES}", "cnt BIGINT").read()
    assert collect_sorted(state) == (
        [(1,), (2,)] if behavior == "pv" else [(1,), (1,), (2,)]
    )
    job.finish()
    assert rig.written(signals.TAGGED_PURCHASES_SCHEMA)[-1] == (
        2,
        1,
        T0 + 300,
        end_ms(300),
        1,
        2,
    )


def test_sql_stream_stores_one_count_per_pane_and_records_late_views(spark, rig):
    job = files.sql_ranking_job(spark, rig.inbox, rig.table, rig.checkpoint)
    add_log_file(
        rig.inbox,
        [make_log_line(1, 0), make_log_line(1, 1), make_log_line(9, 300, "buy")],
    )
    job.catch_up()
    assert collect_sorted(
        VersionedTable(spark, f"{rig.checkpoint}/{OPEN_PANES}", "cnt BIGINT").read()
    ) == [(2,)]
    add_log_file(rig.inbox, [make_log_line(1, 2)])
    job.finish()
    assert [
        row[4]
        for row in collect_sorted(
            files.ranking_changelog_table(spark, rig.table).read()
        )
    ] == [2, *[3] * 11]
    assert rig.late() == [(1, T0 + 2, 1, 1)]
