"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from barloom import BarStore
from barloom.operators import series
from barloom.operators.skew import MAX_ROWS_SETTING
from barloom.plans import (
    features,
    loading,
    research,
    strategies,
    strategies_sql,
    timeframes,
)
from barloom.session import session_setting
from barloom.sources.datasets import Datasets
from tests.support.compare import assert_same_rows, run_sql
from tests.support.metrics import shuffled_rows


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "shuffles", "sorts", "python_passes"),
    [
        (features.sma_15m, 1, 1, 0),
        (features.macd_15m, 1, 1, 1),
        (features.custom_indicator_settings, 1, 1, 1),
        (features.intraday_features, 1, 1, 1),
        (timeframes.align_daily_to_15m, 1, 1, 0),
        (strategies.sma_crossovers, 1, 1, 0),
        (strategies.atr_channel_breakouts, 1, 1, 1),
        (strategies.atr_trailing_stop, 1, 1, 1),
    ],
)
def test_chained_transformations_share_one_shuffle(
    spark, small_tables, explained, query, shuffles, sorts, python_passes
):
    plan = explained(query(spark, small_tables))
    counts = [
        count_nodes(plan, name) for name in ("Exchange", "Sort", "ArrowEvalPython")
    ]
    assert counts == [shuffles, sorts, python_passes]


@pytest.mark.parametrize(
    "query",
    [
        strategies.prev_day_breakouts,
        strategies.sma_crossovers,
        features.intraday_features,
    ],
)
def test_sort_partitions_scale_with_row_count(
    spark, medium_tables, explained, monkeypatch, query
):
    expected = query(spark, medium_tables).toArrow()
    monkeypatch.setattr(series, "SORTED_ROWS_PER_TASK", 3_000, raising=False)
    result_df = query(spark, medium_tables)
    assert count_nodes(explained(result_df), "Exchange") == 1
    assert (
        result_df.rdd.getNumPartitions()
        >= Datasets(spark, medium_tables).intraday.count() // 3_000
    )
    assert_same_rows(result_df, expected)


def test_breakouts_with_hot_symbol_do_not_reshuffle_other_symbols(spark, medium_tables):
    with session_setting(spark, MAX_ROWS_SETTING, "2000"):
        breakouts_df = strategies.prev_day_breakouts(spark, medium_tables)
        results = []
    n_shuffled = shuffled_rows(spark, lambda: results.append(breakouts_df.toArrow()))
    assert_same_rows(
        results[0], run_sql(strategies_sql.PREV_DAY_BREAKOUTS, medium_tables)
    )
    assert (
        0
        < n_shuffled
        < 1.1 * sum(df.count() for df in Datasets(spark, medium_tables).bars.values())
    )


def test_signal_query_prunes_unused_columns(spark, small_tables, explained):
    plan = explained(strategies.macd_crossovers(spark, small_tables))
    assert (
        "ReadSchema: struct<symbol:string,close:double,bob:timestamp,sequence:int>"
        in plan
    )


def test_load_pushes_down_symbol_and_time_filters(
    spark, small_tables, tmp_path, explained
):
    store = BarStore(spark, tmp_path)
    store.append("1d", Datasets(spark, small_tables).daily)
    plan = explained(store.load("009900", "2024-03-01", "2024-03-31", "1d"))
    assert re.search(r"PartitionFilters: .*year#\d+ >= 2024", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(bob.*LessThan\(bob.*EqualTo\(symbol,009900",
        plan,
    )


def test_market_day_filter_is_pushed_down_to_both_scans(spark, small_tables, explained):
    assert (
        explained(loading.load_market_day(spark, small_tables)).count(
            "GreaterThanOrEqual(bob"
        )
        == 2
    )


def test_rsi_screen_applies_top_ten_limit_before_shuffle(
    spark, small_tables, explained
):
    assert "row_number(), 10, Partial" in explained(
        research.daily_rsi_screen(spark, small_tables)
    )
