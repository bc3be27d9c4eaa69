"""Profiling and reconciliation reports for stored bars."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from barloom.functions.columns import all_not_null
from barloom.functions.market_time import SLOT_STARTS, local_date, year_label
from barloom.operators.resample import resample_daily
from barloom.operators.versions import deduplicate_by_rank, union_frequencies
from barloom.schema import BAR_KEY, BAR_VALUES, FREQUENCIES, PRICES
from barloom.sources.store import BarStore

# Half a price tick and half a share: differences within these tolerances are due to the feeds' precision.
RECONCILE_PRICE_TOLERANCE = 0.005
RECONCILE_VOLUME_TOLERANCE = 0.5


def _read_stored_bars(store: BarStore) -> DataFrame:
    columns_by_freq = {
        name: [*freq.columns, *freq.partition_by] for name, freq in FREQUENCIES.items()
    }
    return union_frequencies(
        {
            freq: store.read(freq).select(*columns)
            for freq, columns in columns_by_freq.items()
        }
    )


def _count_aggregates() -> list[Column]:
    return [count("*").alias("n_rows"), count_distinct("symbol").alias("n_symbols")]


def partition_report(store: BarStore) -> DataFrame:
    """Return the row count, symbol count, first and last bob, and total volume for each store partition."""
    return (
        _read_stored_bars(store)
        .groupBy("freq", "year", "month")
        .agg(
            *_count_aggregates(),
            F.min("bob").alias("first_bob"),
            F.max("bob").alias("last_bob"),
            F.sum("volume").alias("total_volume"),
        )
    )


def day_report(store: BarStore) -> DataFrame:
    """Return the row count, symbol count and total volume for each frequency and trade date."""
    grouped = _read_stored_bars(store).groupBy(
        "freq", local_date("bob").alias("trade_date")
    )
    return grouped.agg(*_count_aggregates(), F.sum("volume").alias("total_volume"))


def column_profile(bars: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count, min and max of each numeric column, per frequency and year."""
    n_rows = count("*")
    profiles = [
        struct(
            lit(name).alias("column_name"),
            n_rows.alias("n_rows"),
            (n_rows - count(name)).alias("n_null"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in BAR_VALUES
    ]
    return (
        union_frequencies(bars)
        .groupBy("freq", trunc(local_date("bob"), "year").alias("new_year"))
        .agg(array(*profiles).alias("profiles"))
        .select("freq", year_label("new_year").alias("year"), inline("profiles"))
    )


def reconcile(intraday: DataFrame, daily: DataFrame) -> DataFrame:
    """Aggregate regular 15-minute bars by day and compare them with the daily bars. Bars with nulls are ignored.

    ``status`` is the first match among 'no_daily', 'incomplete', 'price_mismatch', 'volume_mismatch'
    and 'ok'. ``volume_gap`` is the daily volume minus the intraday total.
    """
    compare_cols = (*PRICES, "volume")
    has_no_nulls = all_not_null(*BAR_KEY, *compare_cols)
    join_keys = ["symbol", "trade_date"]
    daily_with_date = daily.where(has_no_nulls).select(
        "symbol", local_date("bob").alias("trade_date"), *compare_cols
    )
    deduplicated_daily = deduplicate_by_rank(
        daily_with_date, join_keys
    ).withColumnsRenamed({name: f"daily_{name}" for name in compare_cols})

    volume_diff = col("daily_volume") - col("volume")
    max_price_diff = greatest(
        *(F.abs(col(f"daily_{name}") - col(name)) for name in PRICES)
    )
    status = (
        when(col("daily_volume").isNull(), "no_daily")
        .when(col("n_bars") < len(SLOT_STARTS), "incomplete")
        .when(max_price_diff > RECONCILE_PRICE_TOLERANCE, "price_mismatch")
        .when(F.abs(volume_diff) > RECONCILE_VOLUME_TOLERANCE, "volume_mismatch")
        .otherwise("ok")
    )
    return (
        resample_daily(intraday.where(has_no_nulls))
        .join(deduplicated_daily, join_keys, "left")
        .select(
            *join_keys,
            "n_bars",
            volume_diff.alias("volume_gap"),
            status.alias("status"),
        )
    )
