"""Tests for checkpoint directory selection, session config restoration and concurrent jobs."""

from types import SimpleNamespace

import pytest

from barloom.session import run_concurrently, session_setting, get_checkpoint_dir


def make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session(master, {})[0])


def test_local_mode_sets_default_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session("local[2]", {})
    assert [get_checkpoint_dir(session)] == checkpoint_dirs


def test_session_setting_is_restored_when_last_context_exits(spark):
    key = "spark.sql.parquet.outputTimestampType"
    original_value = spark.conf.get(key)
    with session_setting(spark, key, "TIMESTAMP_MILLIS"):
        with session_setting(spark, key, "TIMESTAMP_MILLIS"):
            pass
        assert spark.conf.get(key) == "TIMESTAMP_MILLIS"
    assert spark.conf.get(key) == original_value


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
