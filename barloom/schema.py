"""Price bar schemas and the two frequencies at which bars are stored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MARKET_ZONE = "Asia/Shanghai"
BENCHMARK_SYMBOL = "009900"

PRICES = ("open", "close", "high", "low")
BAR_VALUES = (*PRICES, "volume", "amount")
BAR_KEY = ("symbol", "bob")

# Sort key for feed messages about the same bar: greater values mean a newer message.
ARRIVAL_ORDER = ("received_at", "update_id")

# An ingested bar is stored with the year of its source directory and a map of any fields not in the schema.
FOLDER_YEAR = "folder_year"
UNDECLARED = "undeclared"

# Declared columns of a delivered bar, in table order. bob and eob are the beginning and end of the bar.
_DAILY_FIELDS = [
    StructField("exchange", StringType()),
    StructField("symbol", StringType()),
    StructField("open", DoubleType()),
    StructField("close", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("amount", DoubleType()),
    StructField("volume", DoubleType()),
    StructField("bob", TimestampType()),
    StructField("eob", TimestampType()),
    StructField("type", IntegerType()),
]
_INTRADAY_FIELDS = [*_DAILY_FIELDS, StructField("sequence", IntegerType())]

FEED_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("freq", StringType()),
        *_INTRADAY_FIELDS,
    ]
)


@dataclass(frozen=True)
class Frequency:
    """A bar interval with its schema and partition columns."""

    name: str
    schema: StructType
    partition_by: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


INTRADAY = Frequency("15m", StructType(_INTRADAY_FIELDS), ("year", "month"))
DAILY = Frequency("1d", StructType(_DAILY_FIELDS), ("year",))
FREQUENCIES = {INTRADAY.name: INTRADAY, DAILY.name: DAILY}


def get_frequency(freq: str) -> Frequency:
    """Look up a frequency by name, raising ``ValueError`` if it is not supported."""
    if freq not in FREQUENCIES:
        raise ValueError(f"freq must be one of {list(FREQUENCIES)}, not {freq!r}")
    return FREQUENCIES[freq]
