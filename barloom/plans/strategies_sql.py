"""DuckDB reference queries for the ``strategies`` plans."""

from barloom.plans.sql_parts import (
    SYMBOL_WINDOW,
    clean_daily,
    clean_intraday,
    local_timestamp,
    deduplicate_daily_bars,
    day,
    series,
    with_atr,
    asof_join_closed_bars,
    with_ema,
    with_macd,
    with_rsi,
    with_sma,
    zone,
)

_CLOSES = clean_intraday()
_RANGES = clean_intraday("close, high, low")


def _detect_crossovers(query: str, fast_column: str, slow_column: str) -> str:
    return f"""
        SELECT symbol, bob, CASE WHEN {fast_column} > {slow_column} THEN 'up' ELSE 'down' END AS direction,
            close, {fast_column}, {slow_column}
        FROM ({query}) WHERE abs({fast_column} - {slow_column}) > 1e-7
        QUALIFY direction <> lag(direction) OVER ({SYMBOL_WINDOW})
    """


SMA_CROSSOVERS = _detect_crossovers(
    with_sma(with_sma(_CLOSES, window=5)), "close_sma_5", "close_sma_20"
)

MACD_CROSSOVERS = _detect_crossovers(
    with_macd(_CLOSES), "close_macd_diff", "close_macd_dea"
)

SIGNAL_FORWARD_RETURNS = f"""
    WITH bars AS ({_CLOSES}),
    outcomes AS (
        SELECT direction, horizon, later.close / bars.close - 1 AS change
        FROM (SELECT symbol, bob, direction, unnest([1, 2, 4, 8]) AS horizon FROM ({MACD_CROSSOVERS}))
        JOIN bars USING (symbol, bob)
        JOIN bars AS later ON later.symbol = bars.symbol AND later.n = bars.n + horizon
        WHERE later.trade_date = bars.trade_date
    )
    SELECT direction, horizon, count(*) AS n_signals, avg(change) AS mean_return,
        stddev_samp(change) AS stddev_return, count(*) FILTER (change > 0) / count(*) AS share_positive
    FROM outcomes GROUP BY ALL
"""

RSI_ZONE_EPISODES = f"""
    WITH runs AS (
        SELECT *, n - row_number() OVER (PARTITION BY symbol, zone ORDER BY n) AS run,
            n = max(n) OVER (PARTITION BY symbol) AS is_last
        FROM (SELECT *, {zone()} AS zone FROM ({with_rsi(_CLOSES)}))
    )
    SELECT symbol, zone, min(bob) AS first_bob, max(bob) AS last_bob, count(*) AS n_bars,
        CASE zone WHEN 'overbought' THEN max(close_rsi_14) ELSE min(close_rsi_14) END AS extreme_rsi,
        bool_or(is_last) AS ongoing
    FROM runs WHERE zone IS NOT NULL GROUP BY symbol, zone, run
"""

ATR_CHANNEL_BREAKOUTS = f"""
    WITH bands AS (
        SELECT *, lag(close_ema_20 + 2 * atr_14) OVER ({SYMBOL_WINDOW}) AS upper_band,
            lag(close_ema_20 - 2 * atr_14) OVER ({SYMBOL_WINDOW}) AS lower_band
        FROM ({with_atr(with_ema(_RANGES))})
    )
    SELECT symbol, bob,
        CASE WHEN close > upper_band + 1e-7 THEN 'up' WHEN close < lower_band - 1e-7 THEN 'down' END
            AS direction,
        close, upper_band, lower_band
    FROM bands WHERE direction IS NOT NULL
"""

ATR_TRAILING_STOP = f"""
    WITH RECURSIVE bars AS MATERIALIZED (
        SELECT symbol, n, bob, close, close - 3 * atr_14 AS below, close + 3 * atr_14 AS above
        FROM ({with_atr(_RANGES)})
    ),
    trail AS (
        SELECT symbol, n, bob, close, 'up' AS trend, below AS stop_price FROM bars WHERE n = 14
        UNION ALL
        SELECT bars.symbol, bars.n, bars.bob, bars.close,
            CASE WHEN trend = 'up' AND bars.close < stop_price - 1e-7 THEN 'down'
                WHEN trend = 'down' AND bars.close > stop_price + 1e-7 THEN 'up' ELSE trend END,
            CASE WHEN trend = 'up' AND bars.close < stop_price - 1e-7 THEN above
                WHEN trend = 'up' THEN greatest(stop_price, below)
                WHEN bars.close > stop_price + 1e-7 THEN below ELSE least(stop_price, above) END
        FROM trail JOIN bars ON bars.symbol = trail.symbol AND bars.n = trail.n + 1
    )
    SELECT * EXCLUDE (n) FROM trail
"""

PREV_DAY_BREAKOUTS = f"""
    WITH bars AS ({asof_join_closed_bars(_CLOSES, clean_daily("close, high, low", time="eob"), "high, low")}),
    breakouts AS (
        SELECT *, 'up' AS direction, prev_1d_high AS level FROM bars WHERE close > prev_1d_high
        UNION ALL
        SELECT *, 'down', prev_1d_low FROM bars WHERE close < prev_1d_low
    )
    SELECT symbol, trade_date, direction, bob, close, level, count(*) OVER same_day AS n_bars
    FROM breakouts WINDOW same_day AS (PARTITION BY symbol, trade_date, direction)
    QUALIFY bob = min(bob) OVER same_day
"""

_RSI_RECOVERIES = f"""
    SELECT symbol, bob, close, close_rsi_14 FROM ({with_rsi(_CLOSES)})
    QUALIFY round(close_rsi_14, 6) >= 30 AND round(lag(close_rsi_14) OVER ({SYMBOL_WINDOW}), 6) < 30
"""

MULTI_TIMEFRAME_SIGNALS = f"""
    SELECT * FROM ({asof_join_closed_bars(_RSI_RECOVERIES, with_ema(clean_daily(time="eob")), "close, close_ema_20")})
    WHERE {local_timestamp("bob")}::TIME < '14:45' AND prev_1d_close > prev_1d_close_ema_20 + 1e-7
"""

_BARS_BEFORE_CLOSE = (
    f"SELECT * FROM ({_CLOSES}) WHERE {local_timestamp('bob')}::TIME < '15:00'"
)

INTRADAY_BACKTEST = f"""
    WITH bars AS MATERIALIZED (
        SELECT symbol, bob, n, bar.close, direction, max(n) OVER (PARTITION BY symbol, trade_date) AS closing,
            min(n) FILTER (direction = 'down') OVER ({SYMBOL_WINDOW} DESC) AS next_down
        FROM ({_BARS_BEFORE_CLOSE}) AS bar LEFT JOIN ({MACD_CROSSOVERS}) USING (symbol, bob)
    )
    SELECT buy.symbol, buy.bob AS entry_bob, sell.bob AS exit_bob,
        CASE WHEN sell.n < buy.closing THEN 'signal' ELSE 'day_end' END AS exit_reason,
        buy.close * 1.0005 AS entry_price, sell.close * 0.9995 AS exit_price,
        exit_price / entry_price - 1 AS net_return, sell.n - buy.n AS n_bars
    FROM bars AS buy JOIN bars AS sell ON sell.symbol = buy.symbol AND sell.n = least(buy.next_down, buy.closing)
    WHERE buy.direction = 'up' AND buy.n < buy.closing
"""

_ENTRIES = (
    f"SELECT *, entry_bob AS bob FROM ({INTRADAY_BACKTEST}) WHERE symbol <> '009900'"
)

PORTFOLIO_EQUITY_CURVE = f"""
    WITH RECURSIVE queue AS MATERIALIZED (
        SELECT *, {day("bob")} AS trade_date,
            row_number() OVER (PARTITION BY trade_date ORDER BY bob, prev_1d_amount DESC NULLS LAST, symbol) AS turn
        FROM ({asof_join_closed_bars(_ENTRIES, deduplicate_daily_bars(), "amount")})
    ),
    account AS (
        SELECT DISTINCT {day("bob")} AS trade_date, 0::BIGINT AS turn, []::TIMESTAMPTZ[] AS exits, 0::DOUBLE AS gain
        FROM bars_15m WHERE bob IS NOT NULL
        UNION ALL
        SELECT trade_date, turn, if(n_held < 10, list_append(exits, exit_bob), exits),
            gain + if(n_held < 10, net_return, 0)
        FROM (
            SELECT queue.*, exits, gain, len([sale FOR sale IN exits IF sale > entry_bob]) AS n_held
            FROM account JOIN queue ON queue.trade_date = account.trade_date AND queue.turn = account.turn + 1
        )
    ),
    days AS (
        SELECT trade_date, max(turn) AS n_candidates, max(len(exits)) AS n_taken,
            arg_max(gain, turn) / 10 AS day_return
        FROM account GROUP BY trade_date
    )
    SELECT *, 1 - equity / greatest(max(equity) OVER (ORDER BY trade_date), 1) AS drawdown
    FROM (SELECT *, product(1 + day_return) OVER (ORDER BY trade_date) AS equity FROM days)
"""

WALK_FORWARD_TUNING = f"""
    WITH sizes AS (SELECT unnest([5, 10, 20, 30, 60]) AS size),
    bars AS (
        SELECT *, list(close) OVER ({SYMBOL_WINDOW} ROWS 59 PRECEDING) AS recent,
            ln(close / lag(close) OVER ({SYMBOL_WINDOW})) AS move,
            n = max(n) OVER (PARTITION BY symbol, trade_date) AS ends_day
        FROM ({series(f"SELECT * EXCLUDE (n) FROM ({_BARS_BEFORE_CLOSE})", "bob")})
    ),
    positions AS (
        SELECT symbol, n, trade_date, move, a.size AS fast, b.size AS slow,
            (n >= slow AND NOT ends_day AND list_avg(recent[-fast:]) - list_avg(recent[-slow:]) > 1e-7)::INT AS holds
        FROM bars, sizes AS a, sizes AS b WHERE fast < slow
    ),
    weeks AS (
        SELECT symbol, date_trunc('week', trade_date)::DATE AS week_start, fast, slow,
            coalesce(sum(held * move - 0.0005 * abs(holds - held)), 0) AS test_gain
        FROM (SELECT *, lag(holds) OVER (PARTITION BY symbol, fast, slow ORDER BY n) AS held FROM positions)
        GROUP BY ALL
    ),
    trained AS (
        SELECT symbol, week_start, fast, slow, sum(test_gain) OVER past AS train_gain, test_gain FROM weeks
        WINDOW past AS (PARTITION BY symbol, fast, slow ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER past = 4
    )
    SELECT * FROM (FROM trained QUALIFY train_gain >= max(train_gain) OVER (PARTITION BY symbol, week_start) - 1e-9)
    QUALIFY row_number() OVER (PARTITION BY symbol, week_start ORDER BY fast, slow) = 1
"""
