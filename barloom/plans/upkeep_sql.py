"""DuckDB SQL equivalents of the ``upkeep`` plans."""

from barloom.plans.sql_parts import (
    ARRIVAL_ORDER,
    ALL_BARS,
    DAILY_COLUMNS,
    INGESTED_BARS,
    OPEN_DAYS,
    OHLCV_AGGREGATES,
    VALUES,
    day,
    format_each,
    top_row_per_key,
    filter_non_null_keys,
    regular_session_bars,
    series,
    with_atr,
    with_ema,
    with_rsi,
)

_KEY = "freq, symbol, bob"

UPSERT_BARS = f"""
    WITH winners AS ({top_row_per_key(f"{filter_non_null_keys('bar_updates')} AND freq IN ('15m', '1d')", _KEY, ARRIVAL_ORDER)})
    SELECT freq, {DAILY_COLUMNS}, CASE WHEN freq = '15m' THEN sequence END AS sequence, update_id FROM winners
    UNION ALL
    SELECT *, NULL FROM ({ALL_BARS}) ANTI JOIN winners USING ({_KEY})
"""

_VERSIONS = f"SELECT *, count(*) AS copies FROM ({filter_non_null_keys(f'({ALL_BARS})')}) GROUP BY ALL"

COMPACT_STORE = top_row_per_key(
    f"""
    SELECT * EXCLUDE (copies), sum(copies) OVER bar::BIGINT AS n_rows, count(*) OVER bar AS n_versions
    FROM ({_VERSIONS}) WINDOW bar AS (PARTITION BY {_KEY})
    """,
    _KEY,
    f"sequence, {DAILY_COLUMNS}",
)

BAR_VERSION_HISTORY = f"""
    WITH openings AS (
        SELECT * FROM (SELECT DISTINCT * FROM ({filter_non_null_keys("bar_updates")}))
        WINDOW bar AS (PARTITION BY {_KEY} ORDER BY {ARRIVAL_ORDER})
        QUALIFY row_number() OVER bar = 1 OR {format_each("{0} IS DISTINCT FROM lag({0}) OVER bar", VALUES, " OR ")}
    )
    SELECT update_id, {_KEY}, row_number() OVER bar::INTEGER AS version, {VALUES},
        received_at AS valid_from, lead(received_at) OVER bar AS valid_to
    FROM openings WINDOW bar AS (PARTITION BY {_KEY} ORDER BY {ARRIVAL_ORDER})
"""

_QUALITY_ISSUES = f"""
    concat_ws(',',
        CASE WHEN symbol IS NULL OR bob IS NULL OR eob IS NULL THEN 'null_key' END,
        CASE WHEN {format_each("{} IS NULL", VALUES, " OR ")} THEN 'null_value' END,
        CASE WHEN open <= 0 OR close <= 0 OR high <= 0 OR low <= 0 THEN 'bad_price' END,
        CASE WHEN high < low OR open > high OR close > high OR open < low OR close < low THEN 'bad_range' END,
        CASE WHEN volume < 0 OR amount < 0 THEN 'negative_size' END,
        CASE WHEN eob <= bob OR freq = '15m' AND eob <> bob + INTERVAL 15 MINUTE THEN 'bad_span' END
    )
"""

BAR_QUALITY_AUDIT = f"""
    SELECT {_KEY}, eob, {VALUES}, {_QUALITY_ISSUES} AS problems FROM ({ALL_BARS}) WHERE problems <> ''
"""

STORE_PROFILE = f"""
    SELECT freq, strftime({day("bob")}, '%Y') AS year, column_name, count(*) AS n_rows,
        count(*) - count(value) AS n_null, min(value) AS min_value, max(value) AS max_value
    FROM ({ALL_BARS}) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({VALUES})) GROUP BY ALL
"""

_RECONCILED_COLUMNS = "open, close, high, low, volume"


def _filter_complete_bars(table: str) -> str:
    not_null_condition = format_each("{} IS NOT NULL", _RECONCILED_COLUMNS, " AND ")
    return f"SELECT *, {day('bob')} AS trade_date FROM ({filter_non_null_keys(table)}) WHERE {not_null_condition}"


RECONCILE_DAILY_INTRADAY = f"""
    WITH summed AS (
        SELECT symbol, trade_date, count(*)::INTEGER AS n_bars, {OHLCV_AGGREGATES}
        FROM ({regular_session_bars(_filter_complete_bars("bars_15m"), f"sequence, {_RECONCILED_COLUMNS}")}) GROUP BY ALL
    ),
    daily AS ({top_row_per_key(_filter_complete_bars("bars_1d"), "symbol, trade_date", _RECONCILED_COLUMNS)})
    SELECT symbol, trade_date, n_bars, daily.volume - summed.volume AS volume_gap, CASE
        WHEN daily.volume IS NULL THEN 'no_daily'
        WHEN n_bars < 16 THEN 'incomplete'
        WHEN {format_each("abs(daily.{0} - summed.{0}) > 0.005", "open, close, high, low", " OR ")}
            THEN 'price_mismatch'
        WHEN abs(volume_gap) > 0.5 THEN 'volume_mismatch'
        ELSE 'ok' END AS status
    FROM summed LEFT JOIN daily USING (symbol, trade_date)
"""

OPEN_DAY_GAPS = f"""
    WITH seen AS (
        SELECT DISTINCT symbol, calendar_date AS seen_again
        FROM ({filter_non_null_keys("bars_1d")}) JOIN {OPEN_DAYS} ON calendar_date = {day("bob")}
    ),
    steps AS (SELECT *, lag(seen_again) OVER (PARTITION BY symbol ORDER BY seen_again) AS last_seen FROM seen)
    SELECT symbol, last_seen, seen_again, count(*)::INTEGER AS n_missing_days
    FROM steps JOIN {OPEN_DAYS} ON calendar_date > last_seen AND calendar_date < seen_again
    GROUP BY ALL
"""

SYMBOL_SPELLING_REPORT = f"""
    WITH symbols AS (
        SELECT freq, symbol, count(*) AS n_rows, min(bob) AS first_bob, max(bob) AS last_bob,
            regexp_replace(trim(translate(symbol, '０１２３４５６７８９', '0123456789'), ' '), '[.]0$', '')
                AS digits
        FROM ({ALL_BARS}) GROUP BY ALL
    ),
    damaged AS (
        SELECT * EXCLUDE (digits),
            CASE WHEN regexp_full_match(digits, '[0-9]{{1,6}}') THEN lpad(digits, 6, '0') END AS likely_symbol
        FROM symbols WHERE NOT regexp_full_match(symbol, '[0-9]{{6}}')
    )
    SELECT damaged.*, coalesce(symbols.n_rows, 0) AS n_rows_of_likely
    FROM damaged LEFT JOIN symbols ON symbols.freq = damaged.freq AND symbols.symbol = likely_symbol
"""

_VALID_INTRADAY_BARS = f"""
    SELECT * FROM bars_15m
    WHERE {format_each("{} > 0", "open, close, high, low", " AND ")} AND volume >= 0 AND amount >= 0
"""

REBUILD_MISSING_DAILY = f"""
    SELECT symbol, min(bob) AS bob, max(bob) + INTERVAL 15 MINUTE AS eob, {OHLCV_AGGREGATES}
    FROM ({regular_session_bars(_VALID_INTRADAY_BARS, f"sequence, {VALUES}")}) AS bar
    ANTI JOIN bars_1d AS daily ON daily.symbol = bar.symbol AND {day("daily.bob")} = {day("bar.bob")}
    GROUP BY symbol, {day("bob")} HAVING count(*) = 16
"""

LOST_DAILY_BARS = f"""
    WITH covered AS (
        SELECT symbol, calendar_date AS trade_date, status
        FROM listing_spans JOIN {OPEN_DAYS} ON calendar_date BETWEEN first_date AND coalesce(last_date, 'infinity')
        WHERE symbol IS NOT NULL AND calendar_date
            BETWEEN (SELECT min({day("bob")}) FROM bars_1d) AND (SELECT max({day("bob")}) FROM bars_1d)
    )
    SELECT symbol, trade_date FROM covered WHERE status = 'listed'
    EXCEPT SELECT symbol, trade_date FROM covered WHERE status = 'suspended'
    EXCEPT SELECT symbol, {day("bob")} FROM bars_1d
"""

_CANDIDATES = f"""
    SELECT *, NULL AS arrived_at FROM ({ALL_BARS})
    UNION ALL SELECT freq, {DAILY_COLUMNS}, if(freq = '15m', sequence, NULL), received_at FROM bar_updates
    UNION ALL SELECT freq, {DAILY_COLUMNS}, if(freq = '15m', sequence, NULL)::INT, modified_at FROM ({INGESTED_BARS})
"""


def _refresh_summary(freq: str) -> str:
    valid_bars = f"SELECT * FROM ({_CANDIDATES}) WHERE freq = '{freq}' AND {_QUALITY_ISSUES} = ''"
    latest_bars = series(
        top_row_per_key(valid_bars, _KEY, f"arrived_at, sequence, {DAILY_COLUMNS}"),
        "bob",
    )
    return f"""
        SELECT freq, symbol, count(*) AS n_bars, count(arrived_at) AS n_delivered, sum(volume) AS total_volume,
            max(bob) AS last_bob, {format_each("last({0} ORDER BY n) AS {0}", "close, close_ema_20, close_rsi_14, atr_14")}
        FROM ({with_atr(with_rsi(with_ema(latest_bars)))}) GROUP BY ALL
    """


NIGHTLY_REFRESH = f"{_refresh_summary('15m')} UNION ALL {_refresh_summary('1d')}"
