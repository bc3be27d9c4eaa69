"""Builders for small test tables. All symbols and prices are synthetic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.schema import INTRADAY, MARKET_ZONE

QUARTER_HOUR = dt.timedelta(minutes=15)
CSV_HEADER = ",".join(INTRADAY.columns)

Closes = Iterable[float | None]


def at(local_time: str) -> dt.datetime:
    """Parse 'YYYY-MM-DD HH:MM' in the market time zone and return it as a UTC datetime."""
    return (
        dt.datetime.fromisoformat(local_time)
        .replace(tzinfo=ZoneInfo(MARKET_ZONE))
        .astimezone(dt.UTC)
    )


def session_bar_starts(*dates: str | dt.date) -> list[dt.datetime]:
    """Return the start times of the 16 regular-session bars on each date."""
    session_opens = [
        at(f"{date} {open_time}") for date in dates for open_time in ("09:30", "13:00")
    ]
    return [
        session_open + step * QUARTER_HOUR
        for session_open in session_opens
        for step in range(8)
    ]


def date_range(start_date: str, n_days: int) -> list[dt.date]:
    return [
        dt.date.fromisoformat(start_date) + dt.timedelta(step) for step in range(n_days)
    ]


def bar(
    symbol: str | None, begins: str | dt.datetime, close: float | None = 10.0, **changes
) -> dict:
    """Build a 15-minute bar with its high and low 0.5 above and below the close."""
    bob = at(begins) if isinstance(begins, str) else begins
    price = 10.0 if close is None else close
    key = {"exchange": "EX", "symbol": symbol, "bob": bob, "eob": bob + QUARTER_HOUR}
    prices = {"open": price, "close": close, "high": price + 0.5, "low": price - 0.5}
    return (
        key
        | prices
        | {"amount": 100 * price, "volume": 100.0, "type": 12, "sequence": 1}
        | changes
    )


def daily_bar(
    symbol: str | None, date: str | dt.date, close: float | None = 10.0, **changes
) -> dict:
    return bar(
        symbol, f"{date} 09:30", close, **({"eob": at(f"{date} 15:00")} | changes)
    )


def series(
    symbol: str | None, closes: Closes, begins: str = "2024-01-01 09:30"
) -> list[dict]:
    """Build consecutive 15-minute bars with the given close prices."""
    return [
        bar(symbol, at(begins) + step * QUARTER_HOUR, close)
        for step, close in enumerate(closes)
    ]


def daily_series(symbol: str, closes: Closes, begins: str = "2024-01-01") -> list[dict]:
    """Build daily bars on consecutive dates with the given close prices."""
    start_date = dt.date.fromisoformat(begins)
    return [
        daily_bar(symbol, start_date + dt.timedelta(step), close)
        for step, close in enumerate(closes)
    ]


def feed_message(
    update_id: int, received: str | dt.datetime, row: dict, freq: str = "15m"
) -> dict:
    received_at = at(received) if isinstance(received, str) else received
    return {"update_id": update_id, "received_at": received_at, "freq": freq} | row


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = INTRADAY.schema
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def make_padded_bars(spark: SparkSession, n_symbols: int, begins: str) -> DataFrame:
    """Build one bar per symbol ("0", "1", ...), with 1,024 pseudorandom characters of padding in ``exchange``."""
    symbol = col("id").cast("string")
    exchange = concat(
        *(sha2(concat_ws(" ", symbol, lit(part)), 512) for part in range(8))
    )
    bars_df = spark.range(n_symbols).crossJoin(frame(spark, [bar(None, begins)]))
    return bars_df.withColumns({"symbol": symbol, "exchange": exchange}).drop("id")


def column(
    data: DataFrame | pa.Table, name: str, order_by: Iterable[str] = ("symbol", "bob")
) -> list:
    """Return a column's values as a list, sorted by ``order_by`` with nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_keys = [(key, "ascending") for key in order_by]
    return table.sort_by(sort_keys, null_placement="at_start")[name].to_pylist()


def csv_line(symbol: str, begins: str, close: float | str = 10.0) -> str:
    """Build a CSV data line matching ``CSV_HEADER``."""
    return f"EX,{symbol},9.5,{close},11,9,1000,100,{begins}:00+08:00,{begins}:59+08:00,12,1"


def csv_file(*lines: str, header: str = CSV_HEADER) -> str:
    return "\n".join([header, *lines, ""])


def write_tree(root_dir: Path, files: Mapping[str, str]) -> None:
    for path, content in files.items():
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(content.encode())
