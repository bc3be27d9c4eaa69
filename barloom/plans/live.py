"""Backfill each streaming job from the recorded feed or archive and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.session import new_scratch_dir
from barloom.sources.datasets import Datasets, unpack_archive
from barloom.sources.store import STORE_FOLDER, BarStore
from barloom.streaming.file_ingest import FileIngest
from barloom.streaming.job import split_by_arrival_time, replay
from barloom.streaming.live_indicators import LiveIndicators, RsiAlerts
from barloom.streaming.live_tables import (
    AlignedBars,
    CurrentBars,
    FeedLateness,
    HourlyBars,
)


def stream_ingest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay archived files into a watched directory in arrival order and return per-file ingestion stats."""
    scratch_dir = new_scratch_dir(spark, "file-ingest")
    job = FileIngest(
        BarStore(spark, f"{scratch_dir}/{STORE_FOLDER}"),
        f"{scratch_dir}/job",
        data_dir=scratch_dir,
    )
    for file_batch in split_by_arrival_time(
        Datasets(spark, tables_dir).archive, "modified_at"
    ):
        unpack_archive(file_batch, job.data_dir)
        job.watch().awaitTermination()
    return job.read()


def stream_upsert_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the feed's updates and return the latest version of each bar."""
    return replay(
        CurrentBars(spark, new_scratch_dir(spark, "current")),
        Datasets(spark, tables_dir).updates,
    )


def stream_resample_60m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample the feed to hourly bars with all corrections applied."""
    return replay(
        HourlyBars(spark, new_scratch_dir(spark, "hourly")),
        Datasets(spark, tables_dir).updates,
    )


def stream_align_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the feed's 15-minute bars with stored and streamed daily bars."""
    datasets = Datasets(spark, tables_dir)
    return replay(
        AlignedBars(spark, new_scratch_dir(spark, "aligned"), datasets.daily),
        datasets.updates,
    )


def stream_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute all five indicators as they would have been emitted live, starting from empty state."""
    return replay(
        LiveIndicators(spark, new_scratch_dir(spark, "live")),
        Datasets(spark, tables_dir).updates,
    )


def stream_rsi_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the feed's overbought and oversold alerts, initializing state from the stored 15-minute bars."""
    datasets = Datasets(spark, tables_dir)
    return replay(
        RsiAlerts(spark, new_scratch_dir(spark, "alerts"), datasets.intraday),
        datasets.updates,
    )


def stream_feed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the feed's message count, late-arrival count and maximum delay per 15-minute window."""
    return replay(
        FeedLateness(spark, new_scratch_dir(spark, "lateness")),
        Datasets(spark, tables_dir).updates,
    )
