"""Tests that as-of joins have no look-ahead bias and take all values from a single matched row."""

import random

import pytest
from pyspark.sql.functions import col

from barloom import (
    AlignmentReport,
    add_indicators,
    align_daily,
    asof_join,
    research_frame,
)
from barloom.operators import asof
from barloom.sources.datasets import Datasets
from tests.support.compare import assert_same_rows
from tests.support.rows import bar, column, daily_bar, frame


@pytest.fixture(scope="module")
def daily(spark):
    return frame(
        spark,
        [
            daily_bar("A", "2024-03-04", 21.0),
            daily_bar("A", "2024-03-05", 22.0),
            daily_bar("A", "2024-03-11", None, open=23.0),
            daily_bar("A", "2024-03-01", 99.0, eob=None),
            daily_bar("B", "2024-03-04", 71.0, open=1.0),
            daily_bar("B", "2024-03-04", 70.0, open=2.0),
            daily_bar(None, "2024-03-04", 88.0),
        ],
    )


CASES = {
    "before any daily bar has closed": (bar("A", "2024-03-04 14:45"), None),
    "at the instant the day closes": (bar("A", "2024-03-04 15:00"), 21.0),
    "next morning": (bar("A", "2024-03-05 09:30"), 21.0),
    "last bar of a day that has its own daily bar": (
        bar("A", "2024-03-05 14:45"),
        21.0,
    ),
    "after days without a daily bar": (bar("A", "2024-03-08 10:00"), 22.0),
    "a null in the match is not filled": (bar("A", "2024-03-12 10:00"), None),
    "own symbol only, greatest version": (bar("B", "2024-03-08 10:00"), 70.0),
    "unknown symbol": (bar("A ", "2024-03-08 10:00"), None),
    "null symbol": (bar(None, "2024-03-08 10:00"), None),
    "null time": (bar("A", "2024-03-08 10:00", bob=None), None),
}


@pytest.fixture(scope="module")
def intraday(spark):
    return frame(
        spark, [row | {"exchange": case} for case, (row, _) in CASES.items()] * 2
    )


def test_align_daily_matches_latest_closed_daily_bar(intraday, daily, either_layout):
    aligned = align_daily(intraday, daily)
    actual = sorted((row.exchange, row.prev_1d_close) for row in aligned.collect())
    assert actual == sorted([(case, close) for case, (_, close) in CASES.items()] * 2)
    added_columns = ["open", "close", "high", "low", "volume", "amount"]
    assert aligned.columns == [
        *intraday.columns,
        *(f"prev_1d_{name}" for name in added_columns),
    ]


@pytest.mark.parametrize("sort", [False, True])
def test_alignment_report_counts_input_and_output_rows(
    intraday, daily, sort, either_layout
):
    report = AlignmentReport()
    align_daily(intraday, daily, sort, report).collect()
    assert report.counts() == {"rows_in": 20, "rows_out": 20, "rows_no_close": 10}


def test_align_daily_optionally_sorts_by_symbol_and_time(intraday, daily):
    aligned = align_daily(intraday, daily, sort=True).toArrow()
    assert aligned["exchange"].to_pylist() == column(aligned, "exchange")


def test_align_daily_rejects_already_aligned_input(intraday, daily):
    with pytest.raises(ValueError, match="prev_1d_close"):
        align_daily(align_daily(intraday, daily), daily)


def test_research_frame_matches_alignment_and_indicators_in_either_order(
    spark, odd_tables
):
    datasets = Datasets(spark, odd_tables)
    combined = research_frame(datasets.intraday, datasets.daily).toArrow()
    assert_same_rows(
        add_indicators(align_daily(datasets.intraday, datasets.daily)), combined
    )
    assert_same_rows(
        align_daily(add_indicators(datasets.intraday), datasets.daily)[
            combined.column_names
        ],
        combined,
    )


@pytest.mark.parametrize(
    ("by", "time_type", "max_offers"),
    [
        (["key"], "timestamp", 64),
        (["key"], "timestamp", 0),
        (["key"], "long", 64),
        ([], "timestamp", 64),
    ],
    ids=["broadcast lookup", "too dense to broadcast", "numeric time", "no key"],
)
def test_asof_join_with_skewed_keys_matches_brute_force(
    spark, cut_long_series, monkeypatch, by, time_type, max_offers
):
    monkeypatch.setattr(asof, "MAX_OFFERS_PER_DAY", max_offers)
    rng = random.Random(5)
    keys = ["hot"] * 6 + ["cold", None]
    times = [None, *range(-200_000, 900_000, 20_000)]
    left = [
        (row_id, rng.choice([*keys, "lonely"]), rng.choice(times))
        for row_id in range(150)
    ]
    right = [(row_id, rng.choice(keys), rng.choice(times[:40])) for row_id in range(30)]

    def find_expected_match(key, time):
        candidates = [
            (right_time, row_id)
            for row_id, right_key, right_time in right
            if None not in (time, right_time)
            and right_time <= time
            and (not by or key and key == right_key)
        ]
        return max(candidates)[1] if candidates else None

    input_dfs = [
        spark.createDataFrame(rows, "id int, key string, t long").withColumn(
            "t", col("t").cast(time_type)
        )
        for rows in (left, right)
    ]
    joined = asof_join(*input_dfs, "t", "t", by, ["id"], prefix="matched_")
    assert joined.columns == ["id", "key", "t", "matched_id"]
    assert column(joined, "matched_id", ["id"]) == [
        find_expected_match(key, time) for _, key, time in left
    ]


def test_bitemporal_lookup_matches_brute_force(spark):
    rng = random.Random(8)
    queries, facts = (
        [
            (row_id, rng.choice("AAB"), rng.randrange(30), rng.randrange(30))
            for row_id in range(count)
        ]
        for count in (200, 70)
    )
    common_schema = "key string, valid_at int, known_at int"
    actual = asof.bitemporal_lookup(
        spark.createDataFrame(queries, f"question_id int, {common_schema}"),
        spark.createDataFrame(facts, f"fact int, {common_schema}"),
        ["key"],
    )
    visible_facts = {
        query_id: [
            fact
            for fact, fact_key, valid_at, known_at in facts
            if fact_key == key and valid_at <= valid_cutoff and known_at <= known_cutoff
        ]
        for query_id, key, valid_cutoff, known_cutoff in queries
    }
    assert dict(actual.collect()) == {
        query_id: max(matches) for query_id, matches in visible_facts.items() if matches
    }
