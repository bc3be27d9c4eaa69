"""DuckDB reference queries for the ``timeframes`` plans."""

from barloom.plans.sql_parts import (
    ARRIVAL_ORDER,
    SYMBOL_WINDOW,
    OHLCV_AGGREGATES,
    VALUES,
    clean_daily,
    deduplicate_daily_bars,
    day,
    format_each,
    top_row_per_key,
    hourly_bars,
    filter_non_null_keys,
    with_atr,
    asof_join_closed_bars,
    with_ema,
    with_rsi,
)

_CLOSES = "SELECT symbol, bob, close FROM bars_15m"
_VALID_DAILY_BARS = clean_daily("close, high, low", time="eob")

ALIGN_DAILY_TO_15M = asof_join_closed_bars(
    "SELECT * FROM bars_15m", deduplicate_daily_bars(), VALUES
)

ALIGNMENT_COVERAGE = f"""
    SELECT symbol, count(*) AS n_bars, count(*) - count(prev_1d_eob) AS n_unmatched,
        count(*) - count(prev_1d_close) AS n_null_prev_close,
        max({day("bob")} - {day("prev_1d_eob")})::INTEGER AS max_age_days
    FROM ({asof_join_closed_bars(_CLOSES, deduplicate_daily_bars(), "eob, close")})
    WHERE symbol IS NOT NULL GROUP BY symbol
"""

RESAMPLE_60M = hourly_bars("SELECT * FROM bars_15m", f"sequence, {VALUES}")

_WEEKLY_BARS = f"""
    SELECT symbol, timezone('Asia/Shanghai', start::TIMESTAMP) AS bob,
        timezone('Asia/Shanghai', (start + 7)::TIMESTAMP) AS eob, * EXCLUDE (symbol)
    FROM (
        SELECT symbol, date_trunc('week', {day("bob")})::DATE AS start, {OHLCV_AGGREGATES},
            count(*)::INTEGER AS n_days
        FROM ({top_row_per_key(filter_non_null_keys("bars_1d"), f"symbol, {day('bob')}", VALUES)}) GROUP BY ALL
    )
"""

RESAMPLE_WEEKLY = f"SELECT * EXCLUDE (start) FROM ({_WEEKLY_BARS})"

ALIGN_60M_TO_15M = asof_join_closed_bars(
    _CLOSES, RESAMPLE_60M, f"eob, {VALUES}", "prev_60m_"
)

ALIGN_WEEKLY_TO_DAILY = asof_join_closed_bars(
    "SELECT symbol, bob, close FROM bars_1d",
    _WEEKLY_BARS,
    f"start, {VALUES}",
    "prev_1w_",
)

_DAILY_CHANGES = f"""
    SELECT *, close / lag(close) OVER ({SYMBOL_WINDOW}) - 1 AS pct_change,
        (high - low) / lag(close) OVER ({SYMBOL_WINDOW}) AS amplitude
    FROM ({_VALID_DAILY_BARS})
"""

ALIGN_DAILY_DERIVED = f"""
    SELECT * EXCLUDE (prev_1d_close), close / prev_1d_close - 1 AS change_since_close
    FROM ({asof_join_closed_bars(_CLOSES, _DAILY_CHANGES, "pct_change, amplitude, close")})
"""

ALIGN_DAILY_INDICATORS = asof_join_closed_bars(
    _CLOSES,
    with_atr(with_rsi(with_ema(_VALID_DAILY_BARS))),
    "close_ema_20, close_rsi_14, atr_14",
)

ALIGN_AS_RECEIVED = f"""
    WITH messages AS (
        SELECT DISTINCT update_id, symbol, bob, received_at FROM bar_updates WHERE freq = '15m'
    ),
    days AS (SELECT * FROM bars_1d UNION ALL BY NAME SELECT * FROM bar_updates WHERE freq = '1d')
    SELECT messages.*, {format_each("days.{0} AS prev_1d_{0}", f"eob, {VALUES}")}
    FROM messages LEFT JOIN days ON days.symbol = messages.symbol AND days.eob <= messages.bob
        AND coalesce(days.received_at, '-infinity') <= messages.received_at
    QUALIFY row_number() OVER (
        PARTITION BY messages.update_id
        ORDER BY {format_each("days.{} DESC NULLS LAST", f"eob, {ARRIVAL_ORDER}, {VALUES}")}
    ) = 1
"""

_BENCHMARK = top_row_per_key(
    "SELECT * FROM bars_15m WHERE symbol = '009900' AND eob IS NOT NULL AND close > 0",
    "eob",
    "sequence, close",
)

ALIGN_BENCHMARK = f"""
    SELECT bar.symbol, bar.eob, bar.close, market.eob AS benchmark_eob, market.close AS benchmark_close,
        bar.close / market.close AS relative_price
    FROM bars_15m AS bar ASOF LEFT JOIN ({_BENCHMARK}) AS market ON bar.eob >= market.eob
    WHERE bar.symbol <> '009900'
"""
