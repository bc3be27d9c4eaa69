"""Resample bars and align timeframes without look-ahead bias."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import align, resample
from barloom.operators.indicators import Atr, Ema, Rsi
from barloom.schema import BAR_KEY
from barloom.sources.datasets import Datasets


def _select_closes(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_KEY, "close")


def align_daily_to_15m(
    spark: SparkSession,
    tables_dir: str,
    sort: bool = False,
    report: align.AlignmentReport | None = None,
) -> DataFrame:
    """As-of join each 15-minute bar to the latest daily bar that had closed by its start time.

    Counts of input rows, output rows and rows without a daily close are published as observed metrics of the
    query; pass a ``report`` to read them in Python.
    """
    datasets = Datasets(spark, tables_dir)
    report = report or align.AlignmentReport(f"align_daily_{uuid.uuid4().hex}")
    return align.align_daily(datasets.intraday, datasets.daily, sort, report)


def alignment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report, per symbol, how many 15-minute bars lack a closed daily bar and the maximum staleness of a match."""
    datasets = Datasets(spark, tables_dir)
    return align.daily_coverage(datasets.intraday, datasets.daily)


def resample_60m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample 15-minute bars to hourly bars that do not span the lunch break."""
    return resample.resample_hourly(Datasets(spark, tables_dir).intraday)


def resample_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample daily bars to Monday-to-Sunday weekly bars."""
    return resample.resample_weekly(Datasets(spark, tables_dir).daily)


def align_60m_to_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of join each 15-minute close to the latest closed hourly bar."""
    intraday = Datasets(spark, tables_dir).intraday
    return align.align_hourly(_select_closes(intraday), intraday)


def align_weekly_to_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of join each daily close to the latest closed weekly bar."""
    daily = Datasets(spark, tables_dir).daily
    return align.align_weekly(_select_closes(daily), daily)


def align_daily_derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich each 15-minute close with the latest closed daily bar's change and amplitude, and the return since."""
    datasets = Datasets(spark, tables_dir)
    return align.align_daily_moves(_select_closes(datasets.intraday), datasets.daily)


def align_daily_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich each 15-minute close with the EMA, RSI and ATR of the latest closed daily bar."""
    datasets = Datasets(spark, tables_dir)
    return align.align_indicators(
        _select_closes(datasets.intraday), datasets.daily, [Ema(), Rsi(), Atr()]
    )


def align_as_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-in-time join each intraday message to the latest closed daily bar as known when the message arrived."""
    datasets = Datasets(spark, tables_dir)
    return align.align_as_known(datasets.updates, datasets.daily)


def align_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each bar's close relative to the benchmark's latest closed bar."""
    return align.align_to_benchmark(Datasets(spark, tables_dir).intraday)
