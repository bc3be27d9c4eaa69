"""DuckDB reference queries for the ``research`` plans that have exact results."""

from barloom.plans.sql_parts import SYMBOL_WINDOW, clean_daily, with_rsi, with_sma

_CLOSES = clean_daily()

_RETURNS = f"""
    SELECT symbol, trade_date, close / lag(close) OVER ({SYMBOL_WINDOW}) - 1 AS change
    FROM ({_CLOSES}) QUALIFY change IS NOT NULL
"""

DAILY_RSI_SCREEN = " UNION ALL ".join(f"""
    SELECT trade_date, '{side}' AS side,
        row_number() OVER (PARTITION BY trade_date ORDER BY round(close_rsi_14, 6) {order}, symbol)::INTEGER
            AS place,
        symbol, close, close_rsi_14
    FROM ({with_rsi(_CLOSES)}) WHERE close_rsi_14 IS NOT NULL QUALIFY place <= 10
    """ for side, order in (("strongest", "DESC"), ("weakest", "ASC")))

MARKET_BREADTH = f"""
    WITH days AS (
        SELECT trade_date, count(*) AS n_symbols, count(*) FILTER (close > previous) AS n_up,
            count(*) FILTER (close < previous) AS n_down, count(*) FILTER (n >= 20) AS n_with_sma,
            count(*) FILTER (close > close_sma_20 + 1e-7) AS n_above_sma
        FROM (SELECT *, lag(close) OVER ({SYMBOL_WINDOW}) AS previous FROM ({with_sma(_CLOSES)}))
        WHERE symbol <> '009900' GROUP BY trade_date
    )
    SELECT *, sum(n_up - n_down) OVER (ORDER BY trade_date)::BIGINT AS advance_decline_line FROM days
"""

RSI_RANK_CORRELATION = f"""
    WITH scored AS (
        SELECT trade_date, round(close_rsi_14, 6) AS x,
            round(lead(close) OVER ({SYMBOL_WINDOW}) / close - 1, 9) AS y
        FROM ({with_rsi(_CLOSES)}) QUALIFY x IS NOT NULL AND y IS NOT NULL
    ),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY x) AS x_place,
            row_number() OVER (PARTITION BY trade_date ORDER BY y) AS y_place
        FROM scored
    ),
    ranked AS (
        SELECT *, avg(x_place) OVER (PARTITION BY trade_date, x) AS x_rank,
            avg(y_place) OVER (PARTITION BY trade_date, y) AS y_rank
        FROM placed
    )
    SELECT trade_date, count(*) AS n_symbols,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS rank_correlation
    FROM ranked GROUP BY trade_date HAVING count(*) >= 3
"""

ROLLING_BENCHMARK_BETA = f"""
    WITH returns AS ({_RETURNS}),
    paired AS (
        SELECT own.symbol, trade_date, own.change AS y, market.change AS x
        FROM returns AS own JOIN returns AS market USING (trade_date)
        WHERE market.symbol = '009900' AND own.symbol <> '009900'
    )
    SELECT symbol, trade_date,
        covar_pop(x, y) OVER recent / nullif(var_pop(x) OVER recent, 0) AS beta,
        CASE WHEN var_pop(x) OVER recent > 0 AND var_pop(y) OVER recent > 0 THEN corr(x, y) OVER recent END
            AS correlation
    FROM paired WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 59 PRECEDING)
    QUALIFY count(*) OVER recent = 60
"""

CORRELATED_PAIRS = f"""
    WITH returns AS ({_RETURNS})
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
        corr(a.change, b.change) AS correlation
    FROM returns AS a JOIN returns AS b ON a.trade_date = b.trade_date AND a.symbol < b.symbol
    GROUP BY ALL
    HAVING n_days >= 120 AND var_pop(a.change) > 0 AND var_pop(b.change) > 0 AND correlation >= 0.8
"""

COMOVEMENT_GROUPS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({CORRELATED_PAIRS}),
    links AS (
        SELECT symbol_a AS symbol, symbol_b AS other FROM pairs
        UNION ALL
        SELECT symbol_b, symbol_a FROM pairs
    ),
    reach AS (
        SELECT DISTINCT symbol AS origin, symbol FROM ({_CLOSES})
        UNION
        SELECT origin, other FROM reach JOIN links USING (symbol)
    )
    SELECT origin AS symbol, min(symbol) AS group_id, count(*) AS group_size FROM reach GROUP BY origin
"""
