"""Tests for indicator values, warm-up periods and per-symbol isolation on series with known results."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, rank

from barloom import (
    Atr,
    Ema,
    Macd,
    Rsi,
    Sma,
    add_atr,
    add_ema,
    add_indicators,
    add_macd,
    add_rsi,
    add_sma,
)
from barloom.operators.indicators import ewm_mean
from barloom.sources.datasets import Datasets
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.rows import at, bar, column, frame, series

SHORT_WINDOWS = [
    Sma(window=3),
    Ema(window=3),
    Macd(fast=3, slow=5, signal=3),
    Rsi(window=5),
    Atr(3),
]

# Per output column: leading null count, then the first and last value for a rising and a falling series.
KNOWN_VALUES = {
    "close_sma_3": (2, (11.0, 23.0), (23.0, 11.0)),
    "close_ema_3": (2, (11.25, 23.000061035), (22.75, 10.999938965)),
    "close_macd_diff": (4, (0.667438272, 0.99321006), (-0.667438272, -0.99321006)),
    "close_macd_dea": (6, (0.778849451, 0.987050064), (-0.778849451, -0.987050064)),
    "close_macd_bar": (6, (0.122385117, 0.012319993), (-0.122385117, -0.012319993)),
    "close_rsi_5": (5, (100.0, 100.0), (0.0, 0.0)),
    "atr_3": (2, (1.277777778, 1.498287256), (1.277777778, 1.498287256)),
}


@pytest.fixture(scope="module")
def staircases(spark):
    return frame(
        spark, series("RISING", range(10, 25)) + series("SINKING", range(24, 9, -1))
    )


@pytest.fixture(scope="module")
def computed(staircases):
    return add_indicators(staircases, SHORT_WINDOWS).toArrow()


@pytest.mark.parametrize("name", KNOWN_VALUES)
def test_warmup_and_values_are_computed_per_symbol(computed, name):
    n_warmup, *endpoints = KNOWN_VALUES[name]
    all_values = column(computed, name)
    for values, (first, last) in zip((all_values[:15], all_values[15:]), endpoints):
        assert [value is None for value in values] == [i < n_warmup for i in range(15)]
        assert (values[n_warmup], values[-1]) == pytest.approx((first, last), abs=1e-9)


def test_appends_only_indicator_columns(staircases, computed):
    assert computed.column_names == [*staircases.columns, *KNOWN_VALUES]


def test_chained_calls_match_add_indicators(staircases, computed):
    chained = (
        add_sma(staircases, window=3)
        .transform(add_ema, window=3)
        .transform(add_macd, "close", 3, 5, 3)
    )
    assert_same_rows(add_atr(add_rsi(chained, window=5), 3), computed)


def test_adding_indicator_is_idempotent(staircases):
    with_ema = add_ema(staircases, window=3)
    assert_same_rows(add_ema(with_ema, window=3), with_ema)


def test_null_close_is_not_filled(spark):
    closes = [1.0, 2.0, 4.0, None, 8.0, 6.0, 7.0]
    result = add_indicators(
        frame(spark, series("A", closes)), [Sma(window=2), Ema(window=3), Rsi(window=1)]
    )
    result = result.toArrow()
    assert column(result, "close_sma_2") == [None, 1.5, 3.0, None, None, 7.0, 6.5]
    assert column(result, "close_ema_3") == pytest.approx(
        [None, None, 2.75, None, 6.25, 6.125, 6.5625]
    )
    assert column(result, "close_rsi_1") == [None, 100.0, 100.0, None, None, 0.0, 100.0]


def test_rsi_is_100_without_losses_and_stable_over_long_flat_period(spark):
    bars = series("FLAT", [5.0] * 20) + series(
        "FROZEN", [5.0, 6.0, 4.0] * 5 + [4.0] * 3000
    )
    rsi = column(add_rsi(frame(spark, bars)), "close_rsi_14")
    assert rsi[14:20] == [100.0] * 6
    assert 0 < rsi[-1] == pytest.approx(rsi[34]) and rsi[-1] < 100


def test_bar_versions_are_ordered_by_sequence_then_values(spark):
    versions = [(3.0, 2), (1.0, 2), (9.0, None), (5.0, 1)]
    bars = frame(
        spark,
        [
            bar("A", "2024-01-02 09:30", close, sequence=sequence)
            for close, sequence in versions
        ],
    )
    assert column(add_sma(bars, window=2), "close_sma_2", ["sequence", "close"]) == [
        None,
        7.0,
        3.0,
        2.0,
    ]


def test_ewm_mean_supports_custom_partitioning_ordering_and_column_types(spark):
    data = [
        ("x", 3, 30, {"k": [1]}),
        ("x", 1, 10, None),
        (None, 1, 7, {}),
        ("x", 2, None, None),
    ]
    df = spark.createDataFrame(
        data, "desk string, step int, lots int, _notes map<string, array<int>>"
    )
    result = ewm_mean(
        df, "lots", "mean", 0.25, partition_by=["desk"], order_by=["step"]
    )
    assert result.columns == [*df.columns, "mean"]
    expected = [7.0, *by_hand.ewm([10, None, 30], 0.25)]
    assert column(result, "mean", ["desk", "step"]) == pytest.approx(expected)


def test_upstream_window_does_not_affect_indicator_ordering(staircases, computed):
    price_window = Window.partitionBy("symbol", "type").orderBy("close")
    ranked = staircases.withColumn("rank", rank().over(price_window))
    assert column(add_ema(ranked, window=3), "close_ema_3") == column(
        computed, "close_ema_3"
    )


def test_indicators_are_independent_of_future_bars_and_input_partitioning(
    spark, odd_tables
):
    bars = Datasets(spark, odd_tables).intraday.dropna(subset="bob")
    is_before_cutoff = col("bob") < at("2025-01-02")
    repartitioned = bars.where(is_before_cutoff).repartition(7, "close")
    assert_same_rows(
        add_indicators(repartitioned), add_indicators(bars).where(is_before_cutoff)
    )


@pytest.mark.parametrize("indicator", [Sma, Ema, Rsi, Atr])
@pytest.mark.parametrize("window", [0, -3, 2.5])
def test_rejects_invalid_window(indicator, window):
    with pytest.raises(ValueError, match="window"):
        indicator(window=window)
