import pytest

from trendrank import session, storage
from trendrank.session import SHUFFLE_PARTITIONS, configured, stream_defaults

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture
def on_a_cluster(monkeypatch):
    for module in (session, storage):
        monkeypatch.setattr(module, "is_local", lambda _: False)


def test_settings_are_restored_after_exception(spark):
    with pytest.raises(RuntimeError), configured(
        spark, {SHUFFLE_PARTITIONS: "3", "spark.trendrank.example": "x"}
    ):
        assert session.parallelism(spark) == 3
        raise RuntimeError
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS),
        spark.conf.get("spark.trendrank.example", None),
    ) == ("8", None)


def test_state_store_defaults_to_rocksdb_on_cluster_unless_configured(
    spark, on_a_cluster
):
    assert "RocksDB" in stream_defaults(spark)[STATE_STORE_SETTING]
    with configured(spark, {STATE_STORE_SETTING: "com.example.OwnProvider"}):
        assert STATE_STORE_SETTING not in stream_defaults(spark)


def test_scratch_dir_requires_shared_storage_on_cluster(
    spark, on_a_cluster, monkeypatch
):
    monkeypatch.setattr(storage, "CHECKPOINT_DIR", "spark.trendrank.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        storage.create_scratch_dir(spark, "test")
