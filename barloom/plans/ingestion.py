"""Ingest archived CSV deliveries into the bar store. Each plan builds its own store in a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.columns import all_not_null
from barloom.jobs import completeness, delivery_checks, ingest
from barloom.jobs.store_reports import partition_report
from barloom.operators.align import research_frame
from barloom.schema import BAR_KEY, DAILY, INTRADAY
from barloom.session import new_scratch_dir
from barloom.sources.datasets import Datasets, unpack_archive
from barloom.sources.deliveries import split_into_lines
from barloom.sources.records import parse_lines, filter_rejected
from barloom.sources.table import Table


def _restore_data_dir(
    spark: SparkSession, tables_dir: str, path_prefix: str = ""
) -> str:
    """Unpack archived files under ``path_prefix`` (all by default) into a new data directory and return its path."""
    data_dir = new_scratch_dir(spark, "data")
    archive = Datasets(spark, tables_dir).archive
    unpack_archive(archive.where(archive["path"].startswith(path_prefix)), data_dir)
    return data_dir


def ingest_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the 15-minute deliveries and read the stored bars back."""
    data_dir = _restore_data_dir(spark, tables_dir, f"{INTRADAY.name}/")
    ingest.ingest_all(spark, data_dir, INTRADAY.name)
    return (
        ingest.open_store(spark, data_dir)
        .read(INTRADAY.name)
        .select(*INTRADAY.columns, "year", "month")
    )


def ingest_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the daily deliveries and read them back. Some years have a sequence column, kept as a string."""
    data_dir = _restore_data_dir(spark, tables_dir, f"{DAILY.name}/")
    ingest.ingest_all(spark, data_dir, DAILY.name)
    bars = ingest.open_store(spark, data_dir).read(DAILY.name, fields=["sequence"])
    return bars.select(*DAILY.columns, "sequence", "year")


def ingest_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both frequencies into an empty store and return its partition report."""
    data_dir = _restore_data_dir(spark, tables_dir)
    ingest.ingest_all(spark, data_dir)
    return partition_report(ingest.open_store(spark, data_dir))


def ingest_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the delivered years in a store preloaded with the exported bars and return its partition report."""
    data_dir = _restore_data_dir(spark, tables_dir)
    store = ingest.open_store(spark, data_dir)
    store.append_all(Datasets(spark, tables_dir).bars)
    ingest.ingest_all(spark, data_dir, overwrite=True)
    return partition_report(store)


def csv_to_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: ingest both frequencies, load every symbol, align, and add indicators."""
    data_dir = _restore_data_dir(spark, tables_dir)
    ingest.ingest_all(spark, data_dir)
    store = ingest.open_store(spark, data_dir)
    intraday, daily = (
        store.read(freq.name).where(all_not_null(*BAR_KEY)).select(*freq.columns)
        for freq in (INTRADAY, DAILY)
    )
    return research_frame(intraday, daily)


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine and return every line that would fail a strict ingest, without storing any bars."""
    quarantine = Table(spark, f"{new_scratch_dir(spark, 'validation')}/rejected_lines")
    quarantine.append(
        filter_rejected(
            parse_lines(split_into_lines(Datasets(spark, tables_dir).archive))
        )
    )
    return quarantine.read()


def day_folder_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the archive's day folders with file counts and sizes, for planning an ingest."""
    return delivery_checks.folder_inventory(Datasets(spark, tables_dir).archive)


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each month's CSV headers and how they differ from the declared schema."""
    return delivery_checks.header_drift(Datasets(spark, tables_dir).archive)


def misfiled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return delivered bars whose date does not match their day folder."""
    return delivery_checks.find_misfiled_bars(Datasets(spark, tables_dir).archive)


def delivery_calendar_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag trading days missing from a delivered month, and day folders that match no trading day."""
    datasets = Datasets(spark, tables_dir)
    return completeness.reconcile_deliveries_with_calendar(
        datasets.archive, datasets.calendar
    )
