"""Resample bars to a lower frequency.

Each output bar has a fixed number of *slots*: four quarter hours in an hour, seven days in a week. One
aggregation keeps the highest-ranked version of each slot, and the output bar is computed row-wise from the
slots. Deduplication and rollup therefore share a single shuffle, and both benefit from map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    greatest,
    least,
    lit,
    struct,
    weekday,
    when,
)

from barloom.functions.columns import all_not_null
from barloom.functions.market_time import (
    HOUR,
    QUARTER_HOUR,
    SLOT_STARTS,
    local_date,
    session_slot,
    add_micros,
    start_of_day,
)
from barloom.schema import BAR_KEY, BAR_VALUES

SLOTS_PER_HOUR = 4
DAYS_PER_WEEK = 7


def slot_names(n_slots: int) -> list[str]:
    return [f"slot_{slot}" for slot in range(n_slots)]


def _pivot_slots(
    bars: DataFrame, period_col: str, n_slots: int, rank_by: Sequence[str]
) -> DataFrame:
    """Pivot on ``slot`` to one row per symbol and period, keeping the highest-ranked version of each slot."""
    version = struct(*rank_by, *BAR_VALUES)
    slot_aggs = [
        F.max(when(col("slot") == slot, version)).alias(name)
        for slot, name in enumerate(slot_names(n_slots))
    ]
    return (
        bars.where(all_not_null("symbol", "slot"))
        .groupBy("symbol", period_col)
        .agg(*slot_aggs)
    )


def _rollup_columns(n_slots: int, count_col: str) -> list[Column]:
    """Return the resampled bar's values and slot count. Values skip nulls and are null if all slots are null."""
    slots = [col(name) for name in slot_names(n_slots)]

    def slot_values(field: str) -> list[Column]:
        return [slot[field] for slot in slots]

    def sum_slots(field: str) -> Column:
        zero_filled = (coalesce(value, lit(0.0)) for value in slot_values(field))
        return when(coalesce(*slot_values(field)).isNotNull(), reduce(add, zero_filled))

    return [
        coalesce(*slot_values("open")).alias("open"),
        coalesce(*reversed(slot_values("close"))).alias("close"),
        greatest(*slot_values("high")).alias("high"),
        least(*slot_values("low")).alias("low"),
        sum_slots("volume").alias("volume"),
        sum_slots("amount").alias("amount"),
        reduce(add, (slot.isNotNull().cast("int") for slot in slots)).alias(count_col),
    ]


def hour_slots(bars: DataFrame, rank_by: Sequence[str]) -> DataFrame:
    """Return (symbol, bob, slot_0..slot_3) per session hour, excluding rolling and off-session bars."""
    slotted = bars.withColumn("slot", session_slot("bob") % SLOTS_PER_HOUR)
    hour_start = add_micros("bob", -col("slot").cast("long") * QUARTER_HOUR)
    return _pivot_slots(
        slotted.withColumn("bob", hour_start), "bob", SLOTS_PER_HOUR, rank_by
    )


def hour_columns() -> list[Column]:
    """Return the expressions that compute an hourly bar from a row of ``hour_slots``."""
    return [
        *map(col, BAR_KEY),
        add_micros("bob", HOUR).alias("eob"),
        *_rollup_columns(SLOTS_PER_HOUR, "n_bars"),
    ]


def resample_hourly(intraday: DataFrame) -> DataFrame:
    """Resample to hourly bars starting at 09:30, 10:30, 13:00 and 14:00, so none spans the lunch break."""
    return hour_slots(intraday, ["sequence"]).select(*hour_columns())


def resample_daily(intraday: DataFrame) -> DataFrame:
    """Resample regular 15-minute bars to one bar per symbol and trade_date."""
    slotted = intraday.withColumns(
        {"slot": session_slot("bob"), "trade_date": local_date("bob")}
    )
    pivoted = _pivot_slots(slotted, "trade_date", len(SLOT_STARTS), ["sequence"])
    return pivoted.select(
        "symbol", "trade_date", *_rollup_columns(len(SLOT_STARTS), "n_bars")
    )


def resample_weekly(daily: DataFrame) -> DataFrame:
    """Resample to weekly bars from Monday 00:00 to the next Monday, including incomplete weeks."""
    date = local_date("bob")
    slotted = daily.withColumns(
        {"slot": weekday(date), "monday": date_sub(date, weekday(date))}
    )
    return _pivot_slots(slotted, "monday", DAYS_PER_WEEK, []).select(
        "symbol",
        start_of_day("monday").alias("bob"),
        start_of_day(date_add("monday", DAYS_PER_WEEK)).alias("eob"),
        *_rollup_columns(DAYS_PER_WEEK, "n_days"),
    )
