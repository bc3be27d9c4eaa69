"""Tests that approximate aggregations match exact results within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import reverse

from barloom.analytics.distributions import count_active_symbols
from barloom.plans import research, sql_parts
from tests.support.compare import assert_same_rows, run_sql


def test_return_quantiles_are_within_rank_error_bound(spark, tables):
    returns = run_sql(
        f"""
        SELECT {sql_parts.day("bob")} AS trade_date, list(close / open - 1) AS returns FROM bars_15m
        WHERE bob IS NOT NULL AND open > 0 AND close > 0 GROUP BY ALL
        """,
        tables,
    )
    returns_by_day = {
        row["trade_date"]: np.array(row["returns"]) for row in returns.to_pylist()
    }
    daily_quantiles = research.approx_return_quantiles(spark, tables).collect()
    assert {day.trade_date: day.n_bars for day in daily_quantiles} == {
        date: len(values) for date, values in returns_by_day.items()
    }
    for day in daily_quantiles:
        exact = returns_by_day[day.trade_date]
        tolerance = 0.001 * day.n_bars + 1
        for quantile, estimate in ((0.01, day.p01), (0.5, day.p50), (0.99, day.p99)):
            assert (
                (exact < estimate).sum() - tolerance
                <= quantile * day.n_bars
                <= (exact <= estimate).sum() + tolerance
            )


def test_active_symbol_counts_are_exact_at_low_cardinality(spark, tables):
    exact_sql = f"""
        SELECT freq, grain, strftime({sql_parts.day("bob")}, '%Y%m%d')[:digits] AS period, count(*) AS n_rows,
            count(DISTINCT symbol) AS n_symbols
        FROM (
            SELECT *, unnest(['day', 'month', 'year']) AS grain, unnest([8, 6, 4]) AS digits
            FROM ({sql_parts.ALL_BARS})
        )
        WHERE symbol IS NOT NULL AND bob IS NOT NULL AND volume > 0 GROUP BY ALL
    """
    assert_same_rows(
        research.approx_active_symbols(spark, tables), run_sql(exact_sql, tables)
    )


def test_high_cardinality_symbol_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    bars = spark.range(100_000).selectExpr(
        "string(id) AS symbol",
        "timestamp_seconds(id % 2 * 86400) AS bob",
        "1.0D AS volume",
    )
    counts = count_active_symbols({"1d": bars}).drop("n_rows")
    for row in counts.collect():
        assert row.n_symbols == pytest.approx(
            50_000 if row.grain == "day" else 100_000, rel=0.03
        )
    duplicated = bars.union(bars).repartition(3, reverse("symbol"))
    assert_same_rows(count_active_symbols({"1d": duplicated}).drop("n_rows"), counts)


def test_atr_percentiles_are_monotonic_and_within_error_bound(spark, tables):
    exact_sql = f"""
        SELECT symbol, bob, atr_14 / close AS relative_atr
        FROM ({sql_parts.with_atr(sql_parts.clean_intraday("close, high, low"))}) WHERE atr_14 IS NOT NULL
    """
    bars = (
        research.approx_atr_percentile(spark, tables).toArrow().sort_by("relative_atr")
    )
    assert_same_rows(bars.drop_columns("market_percentile"), run_sql(exact_sql, tables))
    values = bars["relative_atr"].to_numpy()
    percentiles = bars["market_percentile"].to_numpy()
    assert (
        (np.diff(percentiles) >= 0).all()
        and 0 <= percentiles[0]
        and percentiles[-1] <= 1
    )
    assert (
        percentiles >= np.searchsorted(values, values, "left") / len(values) - 0.01
    ).all()
    assert (
        percentiles <= np.searchsorted(values, values, "right") / len(values) + 0.01
    ).all()


def test_price_levels_are_volume_weighted_quantiles(spark, tables):
    bars_by_symbol = (
        run_sql(sql_parts.clean_intraday("close, volume"), tables)
        .to_pandas()
        .groupby("symbol")
    )
    levels = research.approx_volume_price_levels(spark, tables).collect()
    assert {row.symbol: row.total_volume for row in levels} == pytest.approx(
        bars_by_symbol.volume.sum().to_dict()
    )
    for row in levels:
        bars = bars_by_symbol.get_group(row.symbol)
        for quantile, price in ((0.15, row.p15), (0.5, row.p50), (0.85, row.p85)):
            volume_below = bars.volume[bars.close < price].sum()
            volume_at_or_below = bars.volume[bars.close <= price].sum()
            assert volume_below <= quantile * row.total_volume <= volume_at_or_below
