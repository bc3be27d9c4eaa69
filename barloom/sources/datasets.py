"""Input tables for the built-in plans, exported to a directory as one ``<name>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.kernels.files import write_files
from barloom.schema import DAILY, FEED_SCHEMA, INTRADAY
from barloom.sources.filesystem import FileSystem

CALENDAR_TABLE = "trading_calendar"

ACTION_SCHEMA = (
    "action_id bigint, symbol string, ex_date date, split_ratio double, cash_dividend double, "
    "announced_at timestamp"
)
ARCHIVE_SCHEMA = "path string, modified_at timestamp, content string"
CALENDAR_SCHEMA = "calendar_date date, is_open boolean"
LISTING_SCHEMA = (
    "span_id bigint, symbol string, status string, first_date date, last_date date"
)
REQUEST_SCHEMA = (
    "request_id bigint, symbol string, start_date string, end_date string, freq string"
)


@dataclass(frozen=True)
class Datasets:
    """The exported tables in ``folder``, read with their declared schemas."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    @property
    def intraday(self) -> DataFrame:
        return self._read("bars_15m", INTRADAY.schema)

    @property
    def daily(self) -> DataFrame:
        return self._read("bars_1d", DAILY.schema)

    @property
    def bars(self) -> dict[str, DataFrame]:
        """Both bar tables, keyed by frequency."""
        return {INTRADAY.name: self.intraday, DAILY.name: self.daily}

    @property
    def updates(self) -> DataFrame:
        """The recorded feed of new, late-arriving and corrected bars."""
        return self._read("bar_updates", FEED_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        """Load requests, each holding the arguments of one bar loader call."""
        return self._read("load_requests", REQUEST_SCHEMA)

    @property
    def calendar(self) -> DataFrame:
        """The trading calendar: every date, with a flag for whether the market is open."""
        return self._read(CALENDAR_TABLE, CALENDAR_SCHEMA)

    @property
    def actions(self) -> DataFrame:
        """Corporate action announcements: splits and cash dividends."""
        return self._read("corporate_actions", ACTION_SCHEMA)

    @property
    def listings(self) -> DataFrame:
        """The date ranges in which symbols are listed or suspended."""
        return self._read("listing_spans", LISTING_SCHEMA)

    @property
    def archive(self) -> DataFrame:
        """The archived delivery directory tree, one row per file."""
        return self._read("csv_files", ARCHIVE_SCHEMA)


def unpack_archive(archive: DataFrame, data_dir: str) -> int:
    """Extract archived files (path, content) to ``data_dir`` on the executors and return the file count."""
    uri = FileSystem(archive.sparkSession, data_dir).uri(data_dir)
    files = archive.select("path", "content").repartition("path")
    counts = files.mapInArrow(partial(write_files, uri), "n_files long")
    return counts.agg(F.sum("n_files")).first()[0] or 0
