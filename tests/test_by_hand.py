"""Edge case tests on small inputs with manually calculated expected results."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from barloom.analytics import backtests, market, signals
from barloom.jobs import completeness, store_reports
from barloom.operators.adjust import adjust_prices, adjustment_steps
from barloom.operators.resample import resample_weekly
from barloom.sources.datasets import ACTION_SCHEMA, CALENDAR_SCHEMA, LISTING_SCHEMA
from tests.support.rows import (
    at,
    bar,
    column,
    date_range,
    daily_bar,
    daily_series,
    frame,
    series,
    session_bar_starts,
)


def january(day):
    return dt.date(2024, 1, day)


def rows(df, *columns):
    return sorted(zip(*df.select(*columns).toArrow().to_pydict().values()))


@pytest.fixture
def calendar(spark):
    """Return a ten-day trading calendar starting on Monday, 2024-01-01."""
    return spark.createDataFrame(
        [(day, day.weekday() < 5) for day in date_range("2024-01-01", 10)],
        CALENDAR_SCHEMA,
    )


def test_sma_crossings_ignore_touch_without_crossover(spark):
    """With windows 1 and 2, the fast SMA exceeds the slow SMA exactly when the close has risen."""
    crossings = signals.sma_crossings(
        frame(spark, series("A", [5, 6, 6, 7, 7, 4, 3, 8])), fast=1, slow=2
    )
    assert rows(crossings, "close", "direction") == [(4, "down"), (8, "up")]


def test_macd_crosses_on_reversal_and_forward_returns_stop_at_midnight(spark):
    bars = frame(spark, series("A", [10.0] * 53 + [11.0, 5.0, 4.0, 2.5, 2.0, 1.0]))
    assert rows(signals.macd_crossings(bars), "bob", "direction") == [
        (at("2024-01-01 23:00"), "down")
    ]
    forward_returns = rows(
        signals.returns_after_macd_crossovers(bars),
        "horizon",
        "n_signals",
        "mean_return",
    )
    assert forward_returns == [(1, 1, pytest.approx(-0.2)), (2, 1, -0.5)]


def test_rsi_episode_ends_when_zone_changes(spark):
    episodes = signals.rsi_episodes(
        frame(spark, series("A", [5, 6, 7, 6, 7])), window=1
    ).orderBy("first_bob")
    assert episodes["zone", "n_bars", "extreme_rsi", "ongoing"].collect() == [
        ("overbought", 2, 100, False),
        ("oversold", 1, 0, False),
        ("overbought", 1, 100, True),
    ]


def test_channel_breakouts_exclude_close_on_band(spark):
    closes = {
        "ON": [10, 10, 12],
        "ABOVE": [10, 10, 12.5],
        "BELOW": [10, 10, 7.5],
        "COLD": [10, 99],
    }
    bars = frame(
        spark,
        [row for symbol, values in closes.items() for row in series(symbol, values)],
    )
    breakouts = signals.channel_breakouts(bars, ema_window=2, atr_window=2)
    assert rows(breakouts, "symbol", "direction", "upper_band") == [
        ("ABOVE", "up", 12),
        ("BELOW", "down", 12),
    ]


def test_day_range_breakouts_require_close_outside_previous_day_range(spark):
    daily = frame(spark, daily_series("A", [10.0, 50.0]))
    intraday = frame(
        spark, series("A", [10.5, 9.5, 11.0, 10.0, 12.0, 9.0], "2024-01-02 09:30")
    )
    breakouts = signals.day_range_breakouts(intraday, daily)
    assert rows(breakouts, "direction", "close", "level", "n_bars") == [
        ("down", 9, 9.5, 1),
        ("up", 11, 10.5, 2),
    ]


def test_resample_weekly_ends_weeks_on_sunday(spark):
    weekly = resample_weekly(
        frame(spark, daily_series("A", [3.0, 5.0, 4.0, 9.0], "2024-01-05"))
    )
    assert rows(weekly, "bob", "open", "close", "high", "volume", "n_days") == [
        (at("2024-01-01"), 3, 4, 5.5, 300, 3),
        (at("2024-01-08"), 9, 9, 9.5, 100, 1),
    ]


def test_breadth_rsi_screen_and_rank_correlation_for_three_symbols(spark):
    closes = {"A": [10, 12, 11, 22], "B": [10, 11, 9, 10], "C": [10, 10, 10, 5]}
    daily = frame(
        spark,
        [
            row
            for symbol, values in closes.items()
            for row in daily_series(symbol, values)
        ],
    )
    breadth = market.breadth(daily, window=2).orderBy("trade_date")
    assert breadth[
        "n_up", "n_down", "n_above_sma", "advance_decline_line"
    ].collect() == [
        (0, 0, 0, 0),
        (2, 0, 2, 2),
        (0, 2, 0, 0),
        (2, 1, 2, 1),
    ]
    screen = market.rsi_screen(daily, places=1, window=2).where(
        col("trade_date") == january(3)
    )
    assert rows(screen, "side", "symbol") == [("strongest", "C"), ("weakest", "B")]
    correlations = rows(
        market.rsi_information_coefficient(daily, window=2),
        "trade_date",
        "rank_correlation",
    )
    assert correlations == [(january(3), pytest.approx(-0.5))]


def test_rolling_beta_is_numerically_stable_with_low_variance_benchmark(spark):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=70)
    returns = {"M": 0.01 + 1e-8 * noise, "A": 0.01 * (noise + rng.normal(size=70))}
    closes = {
        symbol: 100 * np.cumprod(1 + values) for symbol, values in returns.items()
    }
    daily = frame(
        spark,
        [
            row
            for symbol, values in closes.items()
            for row in daily_series(symbol, values)
        ],
    )
    x, y = (values[1:] / values[:-1] - 1 for values in closes.values())
    expected = [
        np.corrcoef(x[end - 60 : end], y[end - 60 : end])[0, 1] for end in range(60, 70)
    ]
    actual = column(
        market.rolling_beta(daily, benchmark="M"), "correlation", ["trade_date"]
    )
    assert actual == pytest.approx(expected, abs=1e-9, rel=0)


def test_reconcile_and_rebuild_require_all_sixteen_intraday_bars(spark):
    symbols = ["incomplete", "no_daily", "ok", "price_mismatch", "volume_mismatch"]
    intraday = frame(
        spark,
        [
            bar(symbol, time)
            for symbol in symbols
            for time in session_bar_starts("2024-01-02")
        ][1:],
    )
    cases = {
        "incomplete": {},
        "ok": {},
        "price_mismatch": {"high": 11.0},
        "volume_mismatch": {"volume": 1700.0},
    }
    daily = frame(
        spark,
        [
            daily_bar(symbol, "2024-01-02", volume=1600.0) | overrides
            for symbol, overrides in cases.items()
        ],
    )
    assert rows(store_reports.reconcile(intraday, daily), "symbol", "status") == list(
        zip(symbols, symbols)
    )
    rebuilt = completeness.rebuild_missing_daily_bars(
        intraday, daily.where("symbol <> 'incomplete'")
    )
    assert rows(rebuilt, "symbol", "eob", "volume") == [
        ("no_daily", at("2024-01-02 15:00"), 1600)
    ]


def test_missing_days_exclude_weekends_and_suspensions(spark, calendar):
    daily = frame(
        spark,
        [daily_bar("A", january(day)) for day in (1, 5, 8)]
        + [daily_bar("B", january(9))],
    )
    gaps = completeness.find_bar_gaps(daily, calendar)
    assert rows(gaps, "last_seen", "seen_again", "n_missing_days") == [
        (january(1), january(5), 3)
    ]
    intervals = [
        (1, "A", "listed", dt.date(1999, 1, 1), None),
        (2, "A", "suspended", january(2), january(3)),
    ]
    missing_days = completeness.find_missing_days(
        daily, spark.createDataFrame(intervals, LISTING_SCHEMA), calendar
    )
    assert rows(missing_days, "symbol", "trade_date") == [
        ("A", january(4)),
        ("A", january(9)),
    ]


def test_calendar_reconciliation_flags_missing_and_unexpected_deliveries(
    spark, calendar
):
    files = spark.createDataFrame(
        [(f"1d/202401{day:02d}/a.csv",) for day in (1, 2, 3, 4, 5, 6, 8, 10)], ["path"]
    )
    mismatches = completeness.reconcile_deliveries_with_calendar(files, calendar).where(
        "status <> 'delivered'"
    )
    assert rows(mismatches, "folder_day", "status") == [
        ("20240106", "unexpected"),
        ("20240109", "missing"),
    ]


def test_malformed_symbols_are_reported_with_normalized_symbol(spark):
    symbols = ["000012", "000012", "12.0", "００００１３", "1234567"]
    report = completeness.find_malformed_symbols(
        {"1d": frame(spark, [daily_bar(symbol, "2024-01-02") for symbol in symbols])}
    )
    assert rows(report, "symbol", "likely_symbol", "n_rows_of_likely") == [
        ("12.0", "000012", 2),
        ("1234567", None, 0),
        ("００００１３", "000013", 0),
    ]


def test_corporate_actions_adjust_only_bars_before_ex_date(spark):
    daily = frame(spark, daily_series("A", [40.0, 20.0, 10.0, 10.0]))
    actions = [
        (1, "A", january(2), 2.0, None, None),
        (2, "A", january(3), 9.0, 1.0, at("2023-12-01")),
        (3, "A", january(3), None, 5.0, at("2023-12-02")),
        (4, "A", january(4), -1.0, 10.0, None),
        (5, "A", january(5), 2.0, None, None),
    ]
    steps = adjustment_steps(
        spark.createDataFrame(actions, ACTION_SCHEMA), daily, daily.limit(0)
    )
    adjusted = adjust_prices(daily, steps).orderBy("bob")["factor", "close", "volume"]
    assert adjusted.collect() == [
        (0.375, 15, 200),
        (0.75, 15, 100),
        (1, 10, 100),
        (1, 10, 100),
    ]


def test_trade_exits_on_next_sell_signal_or_end_of_day(spark):
    def generate_signals(closes):
        close = col("close")
        return closes.with_columns(
            {"direction": when(close % 2 == 1, "up").when(close == 4, "down")}
        )

    bars = series("A", [1, 3, 4, 5, 6, 4, 7], "2024-01-02 13:30") + series(
        "A", [2, 9], "2024-01-03 09:30"
    )
    trades = backtests.simulate_trades(
        frame(spark, bars), generate_signals, slippage=0.25
    )
    assert rows(trades, "entry_price", "exit_price", "exit_reason", "n_bars") == [
        (1.25, 3, "signal", 2),
        (6.25, 3, "day_end", 2),
    ]


def test_position_slot_is_allocated_by_liquidity_and_released_on_exit(spark):
    candidates = [
        ("A", 2, "09:30", "10:00", 0.9),
        ("B", 2, "09:30", "10:30", 0.25),
        ("C", 2, "10:15", "11:00", 0.9),
    ]
    candidates += [("A", 2, "10:30", "11:00", 0.75), ("C", 4, "09:30", "10:00", -0.25)]
    trades = spark.createDataFrame(
        [
            (
                symbol,
                at(f"2024-01-0{day} {start}"),
                at(f"2024-01-0{day} {end}"),
                net_return,
            )
            for symbol, day, start, end, net_return in candidates
        ],
        "symbol string, entry_bob timestamp, exit_bob timestamp, net_return double",
    )
    daily = frame(
        spark, [daily_bar("A", "2024-01-01", 1.0), daily_bar("B", "2024-01-01", 2.0)]
    )
    curve = backtests.equity_curve(
        trades, frame(spark, daily_series("A", [1.0] * 3, "2024-01-02")), daily, 1
    )
    assert sorted(curve.collect()) == [
        (january(2), 4, 2, 1, 2, 0),
        (january(3), 0, 0, 0, 2, 0),
        (january(4), 1, 1, -0.25, 1.5, 0.25),
    ]


def test_walk_forward_selects_best_prior_week_rule_and_charges_round_trip_cost(spark):
    """Rule (1, 2) buys at 2 and ends the day at a loss. Rule (1, 3) stays flat, then profits the next week."""
    bars = series("A", [1, 2, 1], "2024-01-07 09:30") + series(
        "A", [4, 8], "2024-01-08 09:30"
    )
    result = backtests.walk_forward(
        frame(spark, bars), windows=[1, 2, 3], past_weeks=1, cost=0.01
    )
    assert result.collect() == [
        ("A", january(8), 1, 3, 0, pytest.approx(np.log(2) - 0.02))
    ]
