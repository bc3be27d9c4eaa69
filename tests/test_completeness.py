"""Tests for missing trading day detection, using synthetic listings."""

import datetime as dt

import pytest

from barloom.jobs.completeness import find_missing_days
from barloom.sources.datasets import CALENDAR_SCHEMA, LISTING_SCHEMA
from tests.support.metrics import shuffled_rows
from tests.support.rows import date_range, daily_bar, frame


@pytest.mark.parametrize("first_date", ["2024-01-01", "1969-06-01"])
def test_finds_missing_days_without_shuffling_every_listed_day(spark, first_date):
    dates, intervals, bars, expected = date_range(first_date, 400), [], [], []
    for i in range(64):
        symbol, listed, suspended = f"S{i}", dates[i:], dates[100 + i : 101 + 3 * i]
        intervals += [
            (symbol, "listed", listed[0] if i else dt.date(1900, 1, 1), None)
        ] * 2
        intervals += [(symbol, "suspended", suspended[0], suspended[-1])]
        missing = {
            *listed[1::37],
            *suspended,
            suspended[0] - dt.timedelta(1),
            suspended[-1] + dt.timedelta(1),
        }
        bars += [daily_bar(symbol, date) for date in listed if date not in missing]
        expected += [
            (symbol, date) for date in missing - set(suspended) if date.weekday() < 5
        ]
    listings = spark.createDataFrame(
        [(i, *interval) for i, interval in enumerate(intervals)], LISTING_SCHEMA
    )
    calendar = spark.createDataFrame(
        [(date, date.weekday() < 5) for date in dates], CALENDAR_SCHEMA
    )
    result = find_missing_days(frame(spark, bars), listings, calendar)
    actual = []
    n_shuffled = shuffled_rows(spark, lambda: actual.extend(result.collect()))
    assert sorted(actual) == sorted(expected)
    assert 0 < n_shuffled < len(bars) / 10
