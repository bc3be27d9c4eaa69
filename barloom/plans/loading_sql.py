"""DuckDB reference queries for the ``loading`` plans."""

from barloom.plans.sql_parts import (
    ALL_BARS,
    VALUES,
    clean_daily,
    day,
    format_each,
    top_row_per_key,
    with_ema,
    with_rsi,
    with_sma,
)

_PARSE_DATE_TEMPLATE = r"CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d') THEN try_cast({0} AS DATE) END AS {0}"

_REQUESTS = f"SELECT request_id, symbol, freq, {format_each(_PARSE_DATE_TEMPLATE, 'start_date, end_date')} FROM load_requests"


def _requested_bars_sql(table: str) -> str:
    return f"""
        SELECT request_id, bar.* FROM ({_REQUESTS}) AS request JOIN {table} AS bar USING (symbol)
        WHERE request.freq = '15m' AND {day("bob")} BETWEEN start_date AND end_date
    """


LOAD_BARS_15M = f"""
    SELECT *, strftime({day("bob")}, '%Y') AS year, strftime({day("bob")}, '%Y%m') AS month
    FROM bars_15m WHERE symbol = '009900' AND {day("bob")} BETWEEN '2024-12-16' AND '2025-01-10'
"""

LOAD_BARS_1D = f"""
    SELECT *, strftime({day("bob")}, '%Y') AS year
    FROM bars_1d WHERE symbol = '009900' AND {day("bob")} BETWEEN '2024-03-01' AND '2025-01-09'
"""

LOAD_MARKET_DAY = f"SELECT * FROM ({ALL_BARS}) WHERE {day('bob')} = '2025-01-02' AND close IS NOT NULL"

LOAD_BARS_BATCH = f"""
    SELECT request_id, freq, symbol, bob, eob, {VALUES}
    FROM ({_REQUESTS}) JOIN (SELECT *, {day("bob")} AS trade_date FROM ({ALL_BARS})) USING (freq, symbol)
    WHERE trade_date BETWEEN start_date AND end_date
"""

LOAD_REQUEST_REPORT = f"""
    WITH found AS (
        SELECT request_id, count(*) AS n_found, min(bob) AS first_bob, max(bob) AS last_bob
        FROM ({LOAD_BARS_BATCH}) GROUP BY ALL
    )
    SELECT request_id,
        CASE WHEN freq IS NULL OR freq NOT IN ('15m', '1d') THEN 'bad_freq'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN coalesce(n_found, 0) END AS n_rows, first_bob, last_bob
    FROM ({_REQUESTS}) LEFT JOIN found USING (request_id)
"""

LOAD_AND_ALIGN = f"""
    SELECT bar.request_id, bar.symbol, bar.bob, bar.close, {format_each("closed.{0} AS prev_1d_{0}", VALUES)}
    FROM ({_requested_bars_sql("bars_15m")}) AS bar
    ASOF LEFT JOIN ({top_row_per_key(_requested_bars_sql("bars_1d"), "request_id, eob", VALUES)}) AS closed
        ON bar.request_id = closed.request_id AND bar.bob >= closed.eob
"""

LOAD_WITH_WARMUP = f"""
    SELECT request_id, symbol, trade_date, close, close_sma_20, close_ema_20, close_rsi_14
    FROM ({_REQUESTS}) JOIN ({with_rsi(with_ema(with_sma(clean_daily())))}) USING (symbol)
    WHERE freq = '1d' AND trade_date BETWEEN start_date AND end_date AND n >= 20
"""
