"""Dates and clock times of the market. No expression here depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    concat,
    date_from_unix_date,
    dayofmonth,
    from_utc_timestamp,
    lit,
    lpad,
    month,
    nullif,
    pmod,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    when,
    year,
)

from barloom.schema import MARKET_ZONE

SECOND = 1_000_000
MINUTE = 60 * SECOND
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The market trades in two sessions of two hours, which open at 09:30 and 13:00.
MORNING_OPEN = 9 * HOUR + 30 * MINUTE
AFTERNOON_OPEN = 13 * HOUR
MARKET_CLOSE = 15 * HOUR
SLOTS_PER_SESSION = 8
SLOT_STARTS = [
    opening + slot * QUARTER_HOUR
    for opening in (MORNING_OPEN, AFTERNOON_OPEN)
    for slot in range(SLOTS_PER_SESSION)
]

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Integer division truncates towards zero, so days are counted from a point before any valid date.
_DAYS_BEFORE_EPOCH = 1_000_000


def _local_micros(instant: Column | str) -> Column:
    return unix_micros(from_utc_timestamp(instant, MARKET_ZONE))


def time_of_day(instant: Column | str) -> Column:
    """Microseconds since the market's midnight."""
    return pmod(_local_micros(instant), lit(DAY))


def local_date(instant: Column | str) -> Column:
    """The market's calendar date at an instant."""
    days = call_function(
        "div", _local_micros(instant) + _DAYS_BEFORE_EPOCH * DAY, lit(DAY)
    )
    return date_from_unix_date((days - _DAYS_BEFORE_EPOCH).cast("int"))


def timestamp_at(date: Column | str, micros: int) -> Column:
    """The instant at which the market's clock shows ``micros`` past midnight on a date."""
    return to_utc_timestamp(
        timestamp_micros(unix_date(date) * lit(DAY) + micros), MARKET_ZONE
    )


def start_of_day(date: Column | str) -> Column:
    """The instant at which a date begins at the market."""
    return timestamp_at(date, 0)


def add_micros(instant: Column | str, micros: Column | int) -> Column:
    """An instant moved by elapsed time."""
    return timestamp_micros(unix_micros(instant) + micros)


def session_slot(instant: Column | str) -> Column:
    """Which of the day's sixteen regular bars begins exactly at this instant, from 0; otherwise null."""
    starts = array(*map(lit, SLOT_STARTS))
    return (nullif(array_position(starts, time_of_day(instant)), lit(0)) - 1).cast(
        "int"
    )


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


def year_label(date: Column | str) -> Column:
    """A date's year as ``YYYY``."""
    return _zero_pad(year(date), 4)


def month_label(date: Column | str) -> Column:
    """A date's month as ``YYYYMM``."""
    return concat(year_label(date), _zero_pad(month(date), 2))


def day_label(date: Column | str) -> Column:
    """A date as ``YYYYMMDD``."""
    return concat(month_label(date), _zero_pad(dayofmonth(date), 2))


def parse_date(text: Column) -> Column:
    """A real date written exactly as ``YYYY-MM-DD``; null for any other text."""
    well_formed = text.rlike(rf"\A{DATE_PATTERN}\z") & ~text.startswith("0000")
    return when(well_formed, text.try_cast("date"))
