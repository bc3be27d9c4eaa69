"""Validate, correct and compact stored bars. Plans that write use a new store in a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import completeness, maintenance, nightly, store_reports
from barloom.operators.versions import union_frequencies, version_history
from barloom.schema import BAR_KEY, BAR_VALUES, FEED_SCHEMA, FREQUENCIES, INTRADAY
from barloom.session import new_scratch_dir
from barloom.sources.datasets import Datasets, unpack_archive
from barloom.sources.store import BarStore


def _create_scratch_store(spark: SparkSession) -> BarStore:
    return BarStore(spark, new_scratch_dir(spark, "store"))


def upsert_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the exported bars into a store, upsert the recorded feed, and return all stored bars."""
    datasets = Datasets(spark, tables_dir)
    store = _create_scratch_store(spark)
    store.append_all(datasets.bars)
    maintenance.apply_updates(store, datasets.updates)
    bars_by_freq = {
        freq: store.read(freq, expecting=[FEED_SCHEMA["update_id"]])
        for freq in FREQUENCIES
    }
    return union_frequencies(bars_by_freq).select(
        "freq", *INTRADAY.columns, "update_id"
    )


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the exported bars, refresh them from the archived files and the feed, and return a per-symbol report."""
    datasets = Datasets(spark, tables_dir)
    store = _create_scratch_store(spark)
    data_dir = new_scratch_dir(spark, "data")
    store.append_all(datasets.bars)
    unpack_archive(datasets.archive, data_dir)
    nightly.refresh(
        store,
        data_dir,
        datasets.updates,
        landings=datasets.archive.select("path", "modified_at"),
    )
    return nightly.symbol_report(store)


def compact_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a store deduplicated to one row per bar, and return each bar's original row and version counts."""
    return maintenance.compact(
        Datasets(spark, tables_dir).bars, _create_scratch_store(spark)
    )


def bar_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid and invalid bars separately, and return the invalid bars with their data quality issues."""
    invalid_bars = maintenance.audit(
        Datasets(spark, tables_dir).bars, _create_scratch_store(spark)
    )
    return invalid_bars.select("freq", *BAR_KEY, "eob", *BAR_VALUES, "problems")


def bar_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every version of each bar in the recorded feed, with its validity interval (SCD Type 2)."""
    return version_history(Datasets(spark, tables_dir).updates)


def store_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return row counts, null counts and min/max values per numeric column and year."""
    return store_reports.column_profile(Datasets(spark, tables_dir).bars)


def reconcile_daily_intraday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each day's aggregated 15-minute bars against its daily bar."""
    datasets = Datasets(spark, tables_dir)
    return store_reports.reconcile(datasets.intraday, datasets.daily)


def open_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each symbol's runs of trading days with no daily bar, caused by suspensions or missing deliveries."""
    datasets = Datasets(spark, tables_dir)
    return completeness.find_bar_gaps(datasets.daily, datasets.calendar)


def lost_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the trading days on which a symbol was listed and not suspended but has no daily bar."""
    datasets = Datasets(spark, tables_dir)
    return completeness.find_missing_days(
        datasets.daily, datasets.listings, datasets.calendar
    )


def symbol_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report malformed symbols that split a time series, each with its most likely correct symbol."""
    return completeness.find_malformed_symbols(Datasets(spark, tables_dir).bars)


def rebuild_missing_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild missing daily bars for days that have a complete set of 15-minute bars."""
    datasets = Datasets(spark, tables_dir)
    return completeness.rebuild_missing_daily_bars(datasets.intraday, datasets.daily)
