"""Spark session defaults and the shared checkpoint directory for data that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from barloom.schema import MARKET_ZONE

Result = TypeVar("Result")

# None of these settings affects results. The time zone only controls how timestamps are displayed.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": MARKET_ZONE,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

_lock = threading.RLock()
_setting_users: Counter = Counter()
_original_settings: dict = {}


def build_session(
    app_name: str = "barloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which may be left unset only in local mode."""
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="barloom-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory for a single run's output."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/barloom-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that it is computed once and every later action sees the same rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a SQL setting. If threads overlap, the last to exit restores the original value."""
    key = (spark, name)
    with _lock:
        if not _setting_users[key]:
            _original_settings[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _setting_users[key] += 1
    try:
        yield
    finally:
        with _lock:
            _setting_users[key] -= 1
            if not _setting_users[key]:
                del _setting_users[key]
                original_value = _original_settings.pop(key)
                if original_value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run a few independent jobs concurrently so that short stages do not leave cores idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
