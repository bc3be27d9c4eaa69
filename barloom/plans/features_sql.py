"""DuckDB reference queries for the ``features`` plans."""

from barloom.plans.sql_parts import (
    ARRIVAL_ORDER,
    ALL_BARS,
    DAILY_COLUMNS,
    INDICATOR_COLUMNS,
    INTRADAY_COLUMNS,
    MACD_COLUMNS,
    clean_daily,
    clean_intraday,
    day,
    format_each,
    raw_intraday_series,
    top_row_per_key,
    filter_non_null_keys,
    research_frame,
    series,
    with_atr,
    with_ema,
    with_indicators,
    with_macd,
    with_rsi,
    with_sma,
    with_true_range,
)

_BARS = raw_intraday_series()

SMA_15M = f"SELECT {INTRADAY_COLUMNS}, close_sma_20 FROM ({with_sma(_BARS)})"

EMA_15M = f"SELECT {INTRADAY_COLUMNS}, close_ema_20 FROM ({with_ema(_BARS)})"

MACD_15M = f"SELECT {INTRADAY_COLUMNS}, {MACD_COLUMNS} FROM ({with_macd(_BARS)})"

RSI_15M = f"SELECT {INTRADAY_COLUMNS}, close_rsi_14 FROM ({with_rsi(_BARS)})"

ATR_15M = f"SELECT {INTRADAY_COLUMNS}, atr_14 FROM ({with_atr(_BARS)})"

BAR_CHANGES = f"""
    SELECT {INTRADAY_COLUMNS}, prev_close, close - prev_close AS delta,
        (abs(delta) + delta) / 2 AS gain, (abs(delta) - delta) / 2 AS loss, true_range
    FROM ({with_true_range(_BARS)})
"""

_CUSTOM_AVERAGES = with_ema(with_sma(_BARS, "volume", 5), "amount", 120)

CUSTOM_INDICATOR_SETTINGS = f"""
    SELECT {INTRADAY_COLUMNS}, volume_sma_5, amount_ema_120, open_macd_diff, open_macd_dea, open_macd_bar,
        high_rsi_6, atr_3
    FROM ({with_atr(with_rsi(with_macd(_CUSTOM_AVERAGES, "open", 6, 13, 5), "high", 6), 3)})
"""

DAILY_INDICATORS = f"""
    SELECT {DAILY_COLUMNS}, {INDICATOR_COLUMNS}
    FROM ({with_indicators(series(filter_non_null_keys("bars_1d"), f"bob, {DAILY_COLUMNS}"))})
"""

INTRADAY_FEATURES = research_frame("bars_15m", "bars_1d")

INDICATOR_WARMUP_REPORT = f"""
    SELECT symbol, count(*) AS n_bars,
        count(*) - count(close_sma_20) AS sma_nulls, count(*) - count(close_ema_20) AS ema_nulls,
        count(*) - count(close_macd_diff) AS diff_nulls, count(*) - count(close_macd_dea) AS dea_nulls,
        count(*) - count(close_rsi_14) AS rsi_nulls, count(*) - count(atr_14) AS atr_nulls,
        min(bob) FILTER ({INDICATOR_COLUMNS.replace(",", " +")} IS NOT NULL) AS first_ready_bob,
        min(close_rsi_14) AS rsi_min, max(close_rsi_14) AS rsi_max
    FROM ({with_indicators(_BARS)}) GROUP BY symbol
"""

LATEST_INDICATOR_SNAPSHOT = f"""
    SELECT symbol, bob, close, n AS n_bars, {INDICATOR_COLUMNS}
    FROM ({with_indicators(clean_intraday("close, high, low"))})
    QUALIFY n = max(n) OVER (PARTITION BY symbol)
"""

_UPDATES = top_row_per_key(
    f"{filter_non_null_keys('bar_updates')} AND freq = '15m' AND close > 0",
    "symbol, bob",
    ARRIVAL_ORDER,
)

_UPDATED_BARS = f"""
    SELECT symbol, bob, close FROM ({_UPDATES})
    UNION ALL
    SELECT symbol, bob, close FROM ({clean_intraday()}) ANTI JOIN ({_UPDATES}) USING (symbol, bob)
"""

INDICATORS_AFTER_UPDATES = f"""
    SELECT symbol, bob, close, close_ema_20, close_rsi_14
    FROM ({with_rsi(with_ema(series(_UPDATED_BARS, "bob")))})
    JOIN (SELECT symbol, min(bob) AS first_update FROM ({_UPDATES}) GROUP BY symbol) USING (symbol)
    WHERE bob >= first_update
"""

MOVING_AVERAGE_SWEEP = " UNION ALL ".join(f"""
    SELECT symbol, trade_date, {size} AS window_size, close_sma_{size} AS sma, close_ema_{size} AS ema
    FROM ({with_ema(with_sma(clean_daily(), window=size), window=size)})
    """ for size in (1, 5, 10, 20, 60, 120, 250))

_NOTICES = top_row_per_key(
    "SELECT * FROM corporate_actions", "symbol, ex_date", "announced_at, action_id"
)

_ACTIONS = f"""
    SELECT notice.symbol, ex_date, CASE WHEN split_ratio > 0 THEN split_ratio ELSE 1 END AS ratio,
        CASE WHEN cash_dividend > 0 AND cash_dividend < close THEN 1 - cash_dividend / close ELSE 1 END AS kept
    FROM ({_NOTICES}) AS notice
    ASOF LEFT JOIN ({clean_daily()}) AS days ON notice.symbol = days.symbol AND ex_date > trade_date
    WHERE ex_date <= (SELECT max({day("bob")}) FROM ({ALL_BARS}) WHERE symbol = notice.symbol)
"""


def _adjusted_prices_sql(freq: str, bars_sql: str) -> str:
    adjusted_sql = f"""
        WITH bars AS MATERIALIZED ({bars_sql}),
        factors AS (
            SELECT bars.symbol, n, coalesce(product(kept / ratio), 1) AS factor,
                coalesce(product(ratio), 1) AS shares
            FROM bars LEFT JOIN ({_ACTIONS}) AS actions ON actions.symbol = bars.symbol AND ex_date > {day("bob")}
            GROUP BY ALL
        )
        SELECT symbol, n, bob, factor, {format_each("{0} * factor AS {0}", "open, close, high, low")},
            volume * shares AS volume
        FROM bars JOIN factors USING (symbol, n)
    """
    return f"""
        SELECT '{freq}' AS freq, symbol, bob, factor, open, close, high, low, volume, {INDICATOR_COLUMNS}
        FROM ({with_indicators(adjusted_sql)})
    """


ADJUSTED_PRICES = f"""
    {_adjusted_prices_sql("15m", _BARS)} UNION ALL {_adjusted_prices_sql("1d", series(filter_non_null_keys("bars_1d"), f"bob, {DAILY_COLUMNS}"))}
"""
