"""Ingest a directory of delivered CSV files into the bar store.

The unit of work is the *folder year*: all day folders whose names begin with the same four digits. Each year is
published in a single commit, so a rerun can skip, resume or overwrite it, but never duplicates it.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_
from os import PathLike

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from barloom.functions.market_time import local_date, month_label
from barloom.schema import (
    FEED_SCHEMA,
    FOLDER_YEAR,
    FREQUENCIES,
    UNDECLARED,
    get_frequency,
)
from barloom.session import run_concurrently, session_setting
from barloom.sources.deliveries import (
    delivered_files,
    find_day_folders,
    folder_month_column,
    folder_year,
    read_lines,
)
from barloom.sources.filesystem import FileSystem
from barloom.sources.records import filter_accepted, parse_lines, filter_rejected
from barloom.sources.store import STORE_FOLDER, BarStore, partition_columns
from barloom.sources.table import Table

log = logging.getLogger(__name__)

ALL_FREQUENCIES = "all"

# A year can contain millions of small files. Reading this many day folders at a time bounds the size of the
# file listing and the cached data in each pass.
DAY_FOLDERS_PER_PASS = 64

_LABEL_PREFIX = "ingest-"
_CHANGE_YEAR_COLUMN = "change_year"
_COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class RejectedLinesError(ValueError):
    """Raised in strict mode when an input line cannot be parsed."""


@dataclass
class IngestReport:
    """Summary of one run for one frequency. Resumed years were partially published by an interrupted run."""

    freq: str
    ingested_years: list[str] = field(default_factory=list)
    resumed_years: list[str] = field(default_factory=list)
    skipped_years: list[str] = field(default_factory=list)
    n_stored: int = 0
    n_rejected: int = 0


@dataclass(frozen=True)
class Delivery:
    """Parsed records for one frequency, with the summary metadata needed to write them."""

    freq: str
    records: DataFrame
    years: list[str]
    n_stored: int
    n_rejected: int
    strays: list[Sequence[str]]

    @classmethod
    def inspect(cls, freq: str, records: DataFrame) -> Delivery:
        is_accepted = col("reason").isNull()
        bar_month = month_label(local_date("bob"))
        month_mismatch = when(
            is_accepted & (folder_month_column() != bar_month),
            struct(folder_month_column(), bar_month),
        )
        years, n_stored, n_rejected, month_mismatches = records.agg(
            collect_set(folder_year()),
            count_if(is_accepted),
            count("reason"),
            collect_set(month_mismatch),
        ).first()
        return cls(freq, records, years, n_stored, n_rejected, month_mismatches)

    def bars(self, also: Sequence[Column] = ()) -> DataFrame:
        """Return the accepted rows, taking the year partition from the timestamp and the month from the folder."""
        frequency = get_frequency(self.freq)
        partition_exprs = {
            **partition_columns(self.freq),
            "month": folder_month_column(),
        }
        partition_cols = [
            partition_exprs[name].alias(name) for name in frequency.partition_by
        ]
        undeclared = when(size(UNDECLARED) > 0, col(UNDECLARED)).alias(UNDECLARED)
        return filter_accepted(self.records).select(
            *frequency.columns, undeclared, folder_year(), *partition_cols, *also
        )

    def rejects(self) -> DataFrame:
        """Return the rejected lines to quarantine."""
        return filter_rejected(self.records, also=[folder_year()])

    def refuse_rejects(self) -> None:
        if self.n_rejected:
            first_rejected = (
                filter_rejected(self.records)
                .orderBy("path", "line_no")
                .first()
                .asDict()
            )
            raise RejectedLinesError(
                f"{self.n_rejected} {self.freq} lines cannot be read, first {first_rejected}"
            )

    def announce(self, store: BarStore) -> None:
        """Record in the store which month partitions will contain bars from a different month."""
        if "month" in get_frequency(self.freq).partition_by:
            store.note_strays(self.strays)


def rejects_table(store: BarStore, freq: str) -> Table:
    """Return the quarantine table of rejected lines, with their file, line number and reason."""
    return store.quarantine(f"csv_lines_{freq}")


def ingest_label(year: str) -> str:
    """Return the commit label for a folder year."""
    return _LABEL_PREFIX + year


def _year_from_label(label: str) -> str | None:
    return (
        label.removeprefix(_LABEL_PREFIX) if label.startswith(_LABEL_PREFIX) else None
    )


@contextmanager
def cached_records(lines: DataFrame) -> Iterator[DataFrame]:
    """Parse the lines and keep the records cached while they are counted, written and quarantined."""
    with session_setting(lines.sparkSession, _COALESCE_CACHED_PLANS, "true"):
        records = parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield records
    finally:
        records.unpersist()


def _completed_years(store: BarStore, freq: str, delivered_years: set[str]) -> set[str]:
    """Return the years with an ingest commit, plus delivered years already populated by another writer.

    Bars from a different folder year and feed updates do not count as populating a year.
    """
    table = store.table(freq)
    completed_years = set(filter(None, map(_year_from_label, table.published_labels())))
    if existing_years := [
        year
        for year in delivered_years - completed_years
        if table.fs.exists(f"{table.path}/year={year}")
    ]:
        bars = store.read(
            freq,
            expecting=[
                StructField(FOLDER_YEAR, StringType()),
                FEED_SCHEMA["update_id"],
            ],
        )
        populates_year = coalesce(col(FOLDER_YEAR) == col("year"), isnull("update_id"))
        completed_years.update(
            bars.where(col("year").isin(existing_years) & populates_year)
            .agg(collect_set("year"))
            .first()[0]
        )
    return completed_years


def _folder_year(day_folder: str) -> str:
    return posixpath.basename(day_folder)[:4]


class _YearWriter:
    """Stages rows by folder year across passes and publishes each year in a single commit.

    With ``overwrite``, publishing a year replaces the rows ingested from its folders, in any partition,
    and the rows in its year partition, except those published earlier in this run.
    """

    def __init__(self, table: Table, overwrite: bool) -> None:
        self.table = table
        self.overwrite = overwrite and bool(table.files())
        self.staged: list[str] = []
        self.published: list[str] = []

    def stage(self, df: DataFrame) -> None:
        self.staged.append(
            self.table.stage(
                df.withColumn(_CHANGE_YEAR_COLUMN, col(FOLDER_YEAR)),
                split_by=[_CHANGE_YEAR_COLUMN],
            )
        )

    def publish(self, year: str) -> None:
        staged_paths = [
            f"{folder}/{_CHANGE_YEAR_COLUMN}={year}" for folder in self.staged
        ]
        replaced_files = []
        if self.overwrite:
            overwrite_conditions = [col(FOLDER_YEAR).eqNullSafe(year)]
            if "year" in self.table.partition_by:
                is_from_current_run = (
                    col(FOLDER_YEAR).isin(self.published).eqNullSafe(True)
                )
                overwrite_conditions.append(
                    col("year").eqNullSafe(year) & ~is_from_current_run
                )
            if replaced_files := self.table.files_holding(*overwrite_conditions):
                retained_rows = self.table.read(files=replaced_files).where(
                    ~reduce(or_, overwrite_conditions)
                )
                staged_paths += (
                    [] if retained_rows.isEmpty() else [self.table.stage(retained_rows)]
                )
        self.table.publish(staged_paths, ingest_label(year), replaced_files)
        self.published.append(year)


def ingest_bars(
    store: BarStore,
    data_dir: str | PathLike,
    freq: str,
    overwrite: bool = False,
    strict: bool = False,
) -> IngestReport:
    """Ingest the day folders under ``<data_dir>/<freq>``. Missing or empty input is not an error.

    Years already in the store are skipped without being read or, with ``overwrite``, fully replaced. Lines
    that cannot be parsed go to ``rejects_table``; with ``strict`` they raise ``RejectedLinesError`` instead,
    before any data for their year is published. A new year with no data yet is deferred to a later run.
    """
    table = store.table(freq)
    quarantine = rejects_table(store, freq)
    quarantine.recover()
    resumed_years = [year for year in map(_year_from_label, table.recover()) if year]

    folders = find_day_folders(
        FileSystem(store.spark, str(data_dir)), str(data_dir), freq
    )
    delivered_years = set(map(_folder_year, folders))
    completed_years = (
        set() if overwrite else _completed_years(store, freq, delivered_years)
    )
    pending_folders = sorted(
        (folder for folder in folders if _folder_year(folder) not in completed_years),
        key=posixpath.basename,
    )
    skipped_years = sorted((delivered_years & completed_years) - set(resumed_years))
    report = IngestReport(
        freq, resumed_years=resumed_years, skipped_years=skipped_years
    )

    bars_writer = _YearWriter(table, overwrite)
    rejects_writer = _YearWriter(quarantine, overwrite=True)
    unpublished_years: set[str] = set()
    while pending_folders:
        batch_folders = pending_folders[:DAY_FOLDERS_PER_PASS]
        pending_folders = pending_folders[DAY_FOLDERS_PER_PASS:]
        files = delivered_files(store.spark, str(data_dir), batch_folders).where(
            ~folder_year().isin(sorted(completed_years))
        )
        with cached_records(read_lines(str(data_dir), files)) as records:
            delivery = Delivery.inspect(freq, records)
            if strict:
                delivery.refuse_rejects()
            delivery.announce(store)
            run_concurrently(
                store.spark,
                partial(rejects_writer.stage, delivery.rejects()),
                partial(bars_writer.stage, delivery.bars()),
            )
        report.n_stored += delivery.n_stored
        report.n_rejected += delivery.n_rejected
        unpublished_years.update(
            delivery.years, map(_folder_year, batch_folders) if overwrite else []
        )
        for year in sorted(unpublished_years - set(map(_folder_year, pending_folders))):
            rejects_writer.publish(year)
            bars_writer.publish(year)
            unpublished_years.remove(year)
            report.ingested_years.append(year)
    log.log(logging.WARNING if report.n_rejected else logging.INFO, "%s", report)
    return report


def open_store(spark: SparkSession, data_dir: str | PathLike) -> BarStore:
    """Open the store that ``ingest_all`` writes to for ``data_dir``."""
    return BarStore(spark, f"{data_dir}/{STORE_FOLDER}")


def ingest_all(
    spark: SparkSession,
    data_dir: str | PathLike,
    freq: str = ALL_FREQUENCIES,
    overwrite: bool = False,
    strict: bool = False,
) -> dict[str, IngestReport]:
    """Ingest '15m', '1d' or 'all' from ``data_dir`` into ``<data_dir>/kbars``; see ``ingest_bars``."""
    if freq not in (*FREQUENCIES, ALL_FREQUENCIES):
        raise ValueError(
            f"freq must be one of {[*FREQUENCIES, ALL_FREQUENCIES]}, not {freq!r}"
        )
    store = open_store(spark, data_dir)
    freqs = list(FREQUENCIES) if freq == ALL_FREQUENCIES else [freq]
    jobs = [
        partial(ingest_bars, store, data_dir, name, overwrite, strict) for name in freqs
    ]
    return dict(zip(freqs, run_concurrently(spark, *jobs)))
