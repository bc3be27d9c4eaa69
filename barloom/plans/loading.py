"""Load bars by symbol and date, either as a single range from a store or as a batch of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.columns import all_not_null
from barloom.operators import requests
from barloom.operators.indicators import Ema, Rsi, Sma
from barloom.operators.versions import union_frequencies
from barloom.schema import BENCHMARK_SYMBOL, DAILY, INTRADAY, get_frequency
from barloom.session import new_scratch_dir
from barloom.sources.datasets import Datasets
from barloom.sources.store import BarStore, Date, begins_between


def load_from_new_store(
    spark: SparkSession,
    tables_dir: str,
    symbol: str,
    start_date: Date,
    end_date: Date,
    freq: str,
) -> DataFrame:
    """Write the exported bars of one frequency to a scratch store, then load a symbol's date range from it."""
    freq_name = get_frequency(freq).name
    store = BarStore(spark, new_scratch_dir(spark, "store"))
    store.append(freq_name, Datasets(spark, tables_dir).bars[freq_name])
    return store.load(symbol, start_date, end_date, freq_name)


def load_bars_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the benchmark's 15-minute bars from 2024-12-16 to 2025-01-10."""
    return load_from_new_store(
        spark, tables_dir, BENCHMARK_SYMBOL, "2024-12-16", "2025-01-10", INTRADAY.name
    )


def load_bars_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the benchmark's daily bars from 2024-03-01 to 2025-01-09."""
    return load_from_new_store(
        spark, tables_dir, BENCHMARK_SYMBOL, "2024-03-01", "2025-01-09", DAILY.name
    )


def load_market_day(
    spark: SparkSession, tables_dir: str, date: Date = "2025-01-02"
) -> DataFrame:
    """Load bars of both frequencies that begin on ``date`` and have a non-null close."""
    bars = union_frequencies(Datasets(spark, tables_dir).bars)
    return bars.where(begins_between(date, date) & all_not_null("close"))


def load_bars_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the bars for every valid load request."""
    datasets = Datasets(spark, tables_dir)
    return requests.serve_requests(datasets.requests, datasets.bars)


def load_request_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the validation status and matching bar count of each load request."""
    datasets = Datasets(spark, tables_dir)
    return requests.request_report(datasets.requests, datasets.bars)


def load_and_align(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each intraday request's bars and align them with the daily bars in the same date range."""
    datasets = Datasets(spark, tables_dir)
    return requests.serve_aligned(datasets.requests, datasets.intraday, datasets.daily)


def load_with_warmup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each daily request's bars with SMA, EMA and RSI warmed up on the history before its date range."""
    datasets = Datasets(spark, tables_dir)
    return requests.serve_warmed_up(
        datasets.requests, datasets.daily, [Sma(), Ema(), Rsi()]
    )
