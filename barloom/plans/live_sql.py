"""DuckDB reference queries for the output of the ``live`` plans after a full replay."""

from barloom.plans.sql_parts import (
    ARRIVAL_ORDER,
    DELIVERED_FILES,
    DELIVERED_LINES,
    SYMBOL_WINDOW,
    INDICATOR_COLUMNS,
    VALUES,
    clean_intraday,
    top_row_per_key,
    hourly_bars,
    filter_non_null_keys,
    series,
    asof_join_closed_bars,
    with_indicators,
    with_rsi,
    zone,
)

_INTRADAY_MESSAGES = f"{filter_non_null_keys('bar_updates')} AND freq = '15m'"


def _in_order_messages(messages: str) -> str:
    """Select messages whose bob is later than that of every message received earlier for the same symbol."""
    return f"""
        SELECT * FROM ({messages})
        QUALIFY bob > coalesce(max(bob) OVER (
            PARTITION BY symbol ORDER BY {ARRIVAL_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), '-infinity')
    """


STREAM_INGEST_FILES = f"""
    SELECT path, freq, count(line_no) - count(reason) AS n_stored, count(reason) AS n_rejected,
        sum(volume) FILTER (reason IS NULL) AS total_volume
    FROM ({DELIVERED_FILES}) LEFT JOIN ({DELIVERED_LINES}) USING (path, freq) GROUP BY ALL
"""

STREAM_UPSERT_BARS = top_row_per_key(
    filter_non_null_keys("bar_updates"), "freq, symbol, bob", ARRIVAL_ORDER
)

STREAM_RESAMPLE_60M = hourly_bars(_INTRADAY_MESSAGES, ARRIVAL_ORDER)

STREAM_ALIGN_DAILY = asof_join_closed_bars(
    f"SELECT symbol, bob, close FROM ({top_row_per_key(_INTRADAY_MESSAGES, 'symbol, bob', ARRIVAL_ORDER)})",
    top_row_per_key(
        "SELECT * FROM bars_1d UNION ALL BY NAME SELECT * FROM bar_updates WHERE freq = '1d'",
        "symbol, eob",
        f"{ARRIVAL_ORDER}, {VALUES}",
    ),
    VALUES,
)

_ACCEPTED = _in_order_messages(
    f"{_INTRADAY_MESSAGES} AND close > 0 AND high > 0 AND low > 0"
)

STREAM_INDICATORS = f"""
    SELECT update_id, symbol, bob, close, {INDICATOR_COLUMNS}
    FROM ({with_indicators(series(_ACCEPTED, "bob"))})
"""

_EXTENDED_HISTORY = f"""
    WITH history AS ({clean_intraday()})
    SELECT update_id, symbol, bob, close FROM ({_in_order_messages(f"{_INTRADAY_MESSAGES} AND close > 0")})
    LEFT JOIN (SELECT symbol, max(bob) AS last_stored FROM history GROUP BY symbol) USING (symbol)
    WHERE last_stored IS NULL OR bob > last_stored
    UNION ALL
    SELECT NULL, symbol, bob, close FROM history
"""

STREAM_RSI_ALERTS = f"""
    SELECT update_id, symbol, bob, {zone()} AS zone, close_rsi_14
    FROM ({with_rsi(series(_EXTENDED_HISTORY, "bob"))})
    QUALIFY update_id IS NOT NULL AND zone IS NOT NULL AND zone IS DISTINCT FROM lag(zone) OVER ({SYMBOL_WINDOW})
"""

STREAM_FEED_LATENESS = """
    WITH messages AS (
        SELECT DISTINCT update_id, freq, eob, (epoch_us(received_at) - epoch_us(eob)) / 1e6 AS delay
        FROM bar_updates WHERE eob IS NOT NULL
    )
    SELECT freq, to_timestamp(floor(epoch(eob) / 900) * 900) AS window_start, count(*) AS n_messages,
        count(*) FILTER (delay > 900) AS n_late, count(*) FILTER (delay < 0) AS n_early,
        max(delay) AS max_delay_seconds
    FROM messages GROUP BY ALL
"""
