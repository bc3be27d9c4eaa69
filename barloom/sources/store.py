"""The bar store: ``15m/year=YYYY/month=YYYYMM/`` and ``1d/year=YYYY/`` under one root.

Only source values are stored. Indicators are computed on demand, so that they cannot go stale
when a bar is corrected.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit, struct
from pyspark.sql.types import StringType, StructField, StructType

from barloom.functions.columns import quoted_col
from barloom.functions.market_time import (
    DATE_PATTERN,
    day_label,
    local_date,
    month_label,
    start_of_day,
    year_label,
)
from barloom.schema import (
    ARRIVAL_ORDER,
    BAR_KEY,
    FOLDER_YEAR,
    INTRADAY,
    UNDECLARED,
    get_frequency,
)
from barloom.session import run_concurrently
from barloom.sources.filesystem import FileSystem
from barloom.sources.table import Table

log = logging.getLogger(__name__)

STORE_FOLDER = "kbars"

Date = str | dt.date


def as_date(value: Date) -> dt.date:
    """Convert a date or a ``YYYY-MM-DD`` string to a date, raising ``ValueError`` if it is invalid."""
    if not re.fullmatch(DATE_PATTERN, str(value)):
        raise ValueError(f"a date must be written YYYY-MM-DD, not {value!r}")
    return dt.date.fromisoformat(str(value))


def begins_between(start_date: Date, end_date: Date) -> Column:
    """Match bars that begin in this inclusive market date range. Constant folding allows predicate pushdown."""
    start, end = (
        lit(str(as_date(date))).cast("date") for date in (start_date, end_date)
    )
    return (col("bob") >= start_of_day(start)) & (
        col("bob") < start_of_day(date_add(end, 1))
    )


def partition_columns(freq: str) -> dict[str, Column]:
    """Return the expressions that derive a bar's partition columns from its timestamp."""
    labels = {
        "year": year_label(local_date("bob")),
        "month": month_label(local_date("bob")),
    }
    return {name: labels[name] for name in get_frequency(freq).partition_by}


def resolve_bar_versions(versions: DataFrame, kept: Column) -> DataFrame:
    """Deduplicate to one row per bar key, taking its fields from the struct aggregate ``kept``.

    A correction inherits the folder year of the bar that it corrects, so a new delivery of that year replaces it.
    """
    if FOLDER_YEAR in versions.columns:
        kept = kept.withField(FOLDER_YEAR, F.min(FOLDER_YEAR))
    return versions.groupBy(*BAR_KEY).agg(kept.alias("kept")).select(*BAR_KEY, "kept.*")


class BarStore:
    """The bar tables for both frequencies under ``root``, plus quarantine tables for rejected records."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike,
        filesystem: FileSystem | None = None,
    ) -> None:
        self.spark = spark
        self.fs = filesystem or FileSystem(spark, str(root))
        self.root = self.fs.qualified(str(root))

    def table(self, freq: str) -> Table:
        """Return the bar table. Files span one day (15m) or one month (1d), as corrections are mostly recent."""
        period = (day_label if freq == INTRADAY.name else month_label)(
            local_date("bob")
        )
        return Table(
            self.spark,
            f"{self.root}/{freq}",
            get_frequency(freq).partition_by,
            BAR_KEY,
            self.fs,
            period,
        )

    def quarantine(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/_quarantine/{name}", filesystem=self.fs)

    def read(
        self,
        freq: str,
        expecting: Sequence[StructField] = (),
        fields: Sequence[str] = (),
    ) -> DataFrame:
        """Read all bars: declared columns first, then any other stored columns, then partition columns.

        Columns in ``expecting`` are returned as nulls if no stored file has them. Undeclared source fields
        are stored in the string map ``undeclared``; those named in ``fields`` are also extracted as columns.
        """
        frequency = get_frequency(freq)
        table = self.table(freq)
        known_fields = {
            field.name: field
            for field in (*frequency.schema, *expecting, *(table.schema() or []))
        }
        data_fields = [
            field
            for name, field in known_fields.items()
            if name not in frequency.partition_by
        ]
        partition_fields = [
            StructField(name, StringType()) for name in frequency.partition_by
        ]
        bars = table.read(StructType([*data_fields, *partition_fields]))
        if conflicts := {name.lower() for name in fields} & {
            *frequency.columns,
            *frequency.partition_by,
        }:
            raise ValueError(
                f"{sorted(conflicts)} are the store's own columns; read such fields from the map"
            )

        def extract_field(name: str) -> Column:
            map_value = (
                col(UNDECLARED)[name]
                if UNDECLARED in known_fields
                else lit(None).cast("string")
            )
            return (
                coalesce(map_value, quoted_col(name).cast("string"))
                if name in known_fields
                else map_value
            )

        return bars.withColumns({name: extract_field(name) for name in fields})

    def load(
        self,
        symbol: str | Sequence[str] | None,
        start_date: Date,
        end_date: Date,
        freq: str,
        sort: bool = True,
        log_count: bool = True,
    ) -> DataFrame:
        """Load the bars in an inclusive date range for one symbol, several symbols, or all symbols (None).

        Partitions that cannot contain the range are pruned. If ``sort`` is set, rows are ordered by bob. If
        ``log_count`` is set, the row count is computed eagerly and logged, as a warning if it is zero.
        """
        partition_by = get_frequency(freq).partition_by
        start, end = (
            as_date(date).isoformat().replace("-", "")
            for date in (start_date, end_date)
        )
        predicate = begins_between(start_date, end_date) & col("year").between(
            start[:4], end[:4]
        )
        if "month" in partition_by:
            predicate &= self._may_hold_months(start[:6], end[:6])
        if symbol is not None:
            predicate &= col("symbol").isin(
                [symbol] if isinstance(symbol, str) else list(symbol)
            )
        bars = self.read(freq).where(predicate)
        if log_count:
            n_bars = bars.count()
            log_args = (
                freq,
                "all symbols" if symbol is None else repr(symbol),
                start_date,
                end_date,
            )
            log.log(
                logging.INFO if n_bars else logging.WARNING,
                "found %d %s bars of %s, %s to %s",
                n_bars,
                *log_args,
            )
        return bars.orderBy("bob") if sort else bars

    def append(self, freq: str, bars: DataFrame) -> None:
        """Append the declared columns of ``bars``, deriving each bar's partition from its timestamp."""
        self.for_writing(freq).append(self._storable(freq, bars))

    def append_all(self, bars_by_freq: Mapping[str, DataFrame]) -> None:
        """Run ``append`` for several frequencies concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.append, freq, bars) for freq, bars in bars_by_freq.items()),
        )

    def replace(self, freq: str, bars: DataFrame) -> None:
        """Overwrite the table with the declared columns of ``bars``."""
        self.for_writing(freq).replace(self._storable(freq, bars))

    def merge(self, freq: str, updates: DataFrame) -> None:
        """Upsert the latest update for each (symbol, bob), replacing that bar's existing rows.

        Updates are stored with their received_at and update_id, so a late older update cannot overwrite a newer one.
        """
        changes = self._storable(freq, updates, also=ARRIVAL_ORDER)
        order_cols = [
            name
            for name in dict.fromkeys([*ARRIVAL_ORDER, *changes.columns])
            if name not in BAR_KEY
        ]
        self.for_writing(freq).merge(
            changes,
            BAR_KEY,
            partial(resolve_bar_versions, kept=F.max(struct(*order_cols))),
        )

    def for_writing(self, freq: str) -> Table:
        """Return the table, first ensuring that the intraday index of mispartitioned bars is complete."""
        if freq == INTRADAY.name:
            self.note_strays([])
        return self.table(freq)

    def note_strays(self, month_pairs: Iterable[Sequence[str]]) -> None:
        """Record which month partitions contain bars from other months. Call this before publishing those bars.

        An ingested bar is partitioned by the month of its delivery folder even if its timestamp disagrees.
        These (partition month, bar month) pairs let ``load`` prune partitions and still find such bars.
        """
        folder = self._strays_folder()
        if not self.fs.exists(f"{folder}/_complete"):
            month_pairs = [*month_pairs, *self._find_strays()]
        for partition_month, bar_month in month_pairs:
            self.fs.make_folder(f"{folder}/{partition_month}-holds-{bar_month}")
        self.fs.make_folder(f"{folder}/_complete")

    def _strays_folder(self) -> str:
        return f"{self.table(INTRADAY.name).log}/strays"

    def _find_strays(self) -> list[Sequence[str]]:
        """Scan an externally written store for mispartitioned bars. Distinct month pairs are few enough to collect."""
        if not self.table(INTRADAY.name).files():
            return []
        bar_month = partition_columns(INTRADAY.name)["month"]
        mispartitioned = self.read(INTRADAY.name).where(col("month") != bar_month)
        return mispartitioned.select("month", bar_month).distinct().collect()

    def _may_hold_months(self, start: str, end: str) -> Column:
        folder = self._strays_folder()
        if not self.fs.exists(f"{folder}/_complete"):
            return lit(True)
        month_pairs = (name.split("-holds-") for name in self.fs.entries(folder))
        extra_partitions = [
            partition_month
            for partition_month, bar_month in month_pairs
            if start <= bar_month <= end
        ]
        return col("month").between(start, end) | col("month").isin(extra_partitions)

    @staticmethod
    def _storable(freq: str, bars: DataFrame, also: Sequence[str] = ()) -> DataFrame:
        return bars.select(*get_frequency(freq).columns, *also).withColumns(
            partition_columns(freq)
        )


def load_bars(
    spark: SparkSession,
    root: str | PathLike,
    symbol: str | Sequence[str] | None,
    start_date: Date,
    end_date: Date,
    freq: str,
) -> DataFrame:
    """Load bars from the store at ``root``. Convenience wrapper around ``BarStore.load``."""
    return BarStore(spark, root).load(symbol, start_date, end_date, freq)
