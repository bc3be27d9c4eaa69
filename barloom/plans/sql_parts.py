"""Shared SQL fragments for the ``*_sql`` modules.

The reference queries compute each result as directly as possible, evaluating recurrences row by row, and share
no code with the Spark plans. They expect the exported tables to be registered as DuckDB views of the same name.
A *series* is a query with the columns ``symbol`` and ``n``, the row number within each symbol.
"""

from barloom.sources.datasets import CALENDAR_TABLE

OPEN_DAYS = f"(SELECT calendar_date, is_open FROM {CALENDAR_TABLE} WHERE is_open)"
VALUES = "open, close, high, low, volume, amount"
DAILY_COLUMNS = (
    "exchange, symbol, open, close, high, low, amount, volume, bob, eob, type"
)
INTRADAY_COLUMNS = f"{DAILY_COLUMNS}, sequence"
MACD_COLUMNS = "close_macd_diff, close_macd_dea, close_macd_bar"
INDICATOR_COLUMNS = f"close_sma_20, close_ema_20, {MACD_COLUMNS}, close_rsi_14, atr_14"
ARRIVAL_ORDER = "received_at, update_id"
SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY n"

ALL_BARS = """
    SELECT '15m' AS freq, * FROM bars_15m
    UNION ALL BY NAME
    SELECT '1d' AS freq, * FROM bars_1d
"""


def format_each(template: str, columns: str, separator: str = ", ") -> str:
    return separator.join(
        template.format(column.strip()) for column in columns.split(",")
    )


def local_timestamp(timestamp: str) -> str:
    return f"timezone('Asia/Shanghai', {timestamp})"


def day(timestamp: str) -> str:
    return f"{local_timestamp(timestamp)}::DATE"


def top_row_per_key(query: str, keys: str, rank_by: str) -> str:
    order = format_each("{} DESC NULLS LAST", rank_by)
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1"


def series(query: str, order_by: str) -> str:
    order = format_each("{} NULLS FIRST", order_by)
    return f"SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {order}) AS n FROM ({query})"


def filter_non_null_keys(table: str) -> str:
    return f"SELECT * FROM {table} WHERE symbol IS NOT NULL AND bob IS NOT NULL"


def raw_intraday_series(table: str = "bars_15m") -> str:
    return series(filter_non_null_keys(table), f"bob, sequence, {DAILY_COLUMNS}")


def _clean_series(table: str, time: str, value_columns: str, rank_by: str) -> str:
    valid_bars = f"""
        SELECT * FROM (SELECT *, {day("bob")} AS trade_date FROM {table})
        WHERE symbol IS NOT NULL AND {time} IS NOT NULL AND {format_each("{} > 0", value_columns, " AND ")}
    """
    return series(top_row_per_key(valid_bars, f"symbol, {time}", rank_by), time)


def clean_intraday(value_columns: str = "close") -> str:
    return _clean_series("bars_15m", "bob", value_columns, f"sequence, {value_columns}")


def clean_daily(value_columns: str = "close", time: str = "trade_date") -> str:
    return _clean_series("bars_1d", time, value_columns, value_columns)


def with_ewm(
    query: str, output_column: str, value_expr: str, alpha: str, min_samples: int
) -> str:
    decay = f"pow(1 - {alpha}, samples.n - walk.n)"
    return f"""
        WITH RECURSIVE source AS MATERIALIZED ({query}),
        samples AS MATERIALIZED (
            SELECT symbol, n, {value_expr} AS x, row_number() OVER ({SYMBOL_WINDOW}) AS k
            FROM source WHERE ({value_expr}) IS NOT NULL
        ),
        walk AS (
            SELECT symbol, n, k, x AS y FROM samples WHERE k = 1
            UNION ALL
            SELECT samples.symbol, samples.n, samples.k, ({decay} * y + {alpha} * x) / ({decay} + {alpha})
            FROM walk JOIN samples ON samples.symbol = walk.symbol AND samples.k = walk.k + 1
        )
        SELECT source.*, CASE WHEN k >= {min_samples} THEN y END AS {output_column}
        FROM source LEFT JOIN walk USING (symbol, n)
    """


def with_sma(query: str, column: str = "close", window: int = 20) -> str:
    return f"""
        SELECT *, CASE WHEN count({column}) OVER recent = {window} THEN avg({column}) OVER recent END
            AS {column}_sma_{window}
        FROM ({query}) WINDOW recent AS ({SYMBOL_WINDOW} ROWS {window - 1} PRECEDING)
    """


def with_ema(query: str, column: str = "close", window: int = 20) -> str:
    return with_ewm(
        query, f"{column}_ema_{window}", column, f"(2 / {window + 1})", window
    )


def with_macd(
    query: str, column: str = "close", fast: int = 12, slow: int = 26, signal: int = 9
) -> str:
    query = with_ewm(query, "fast", column, f"(2 / {fast + 1})", slow)
    query = with_ewm(query, "slow", column, f"(2 / {slow + 1})", slow)
    query = with_ewm(
        query, f"{column}_macd_dea", "fast - slow", f"(2 / {signal + 1})", signal
    )
    return f"""
        SELECT *, fast - slow AS {column}_macd_diff,
            2 * (fast - slow - {column}_macd_dea) AS {column}_macd_bar
        FROM ({query})
    """


def with_rsi(query: str, column: str = "close", window: int = 14) -> str:
    query = f"SELECT *, {column} - lag({column}) OVER ({SYMBOL_WINDOW}) AS change FROM ({query})"
    query = with_ewm(
        query, "gains", "(abs(change) + change) / 2", f"(1 / {window})", window
    )
    query = with_ewm(
        query, "losses", "(abs(change) - change) / 2", f"(1 / {window})", window
    )
    return f"""
        SELECT *, CASE WHEN losses = 0 THEN 100 ELSE 100 - 100 / (1 + gains / losses) END
            AS {column}_rsi_{window}
        FROM ({query})
    """


def with_true_range(query: str) -> str:
    return f"""
        SELECT *, greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS true_range
        FROM (SELECT *, lag(close) OVER ({SYMBOL_WINDOW}) AS prev_close FROM ({query}))
    """


def with_atr(query: str, window: int = 14) -> str:
    return with_ewm(
        with_true_range(query), f"atr_{window}", "true_range", f"(1 / {window})", window
    )


def with_indicators(query: str) -> str:
    return with_atr(with_rsi(with_macd(with_ema(with_sma(query)))))


def asof_join_closed_bars(
    bars: str, higher_tf_bars: str, value_columns: str, prefix: str = "prev_1d_"
) -> str:
    """As-of join the latest closed higher-timeframe bar; ``higher_tf_bars`` must be unique on (symbol, eob)."""
    return f"""
        SELECT bar.*, {format_each(f"longer.{{0}} AS {prefix}{{0}}", value_columns)}
        FROM ({bars}) AS bar
        ASOF LEFT JOIN ({higher_tf_bars}) AS longer ON bar.symbol = longer.symbol AND bar.bob >= longer.eob
    """


def deduplicate_daily_bars(table: str = "bars_1d") -> str:
    return top_row_per_key(f"SELECT * FROM {table}", "symbol, eob", VALUES)


PREVIOUS_DAY_COLUMNS = format_each("prev_1d_{}", VALUES)


def research_frame(intraday: str, daily: str) -> str:
    aligned = asof_join_closed_bars(
        with_indicators(raw_intraday_series(intraday)),
        deduplicate_daily_bars(daily),
        VALUES,
    )
    return f"SELECT {INTRADAY_COLUMNS}, {PREVIOUS_DAY_COLUMNS}, {INDICATOR_COLUMNS} FROM ({aligned})"


OHLCV_AGGREGATES = """
    first(open ORDER BY bob) FILTER (open IS NOT NULL) AS open,
    last(close ORDER BY bob) FILTER (close IS NOT NULL) AS close,
    max(high) AS high, min(low) AS low, sum(volume) AS volume, sum(amount) AS amount
"""


def regular_session_bars(query: str, rank_by: str) -> str:
    """Select bars starting on the session's sixteen 15-minute boundaries, keeping the top-ranked version of each."""
    session_bars = f"""
        SELECT * FROM (SELECT *, {local_timestamp("bob")}::TIME AS begins FROM ({query}))
        WHERE symbol IS NOT NULL AND minute(begins) % 15 = 0 AND microsecond(begins) = 0
            AND (begins BETWEEN '09:30' AND '11:15' OR begins BETWEEN '13:00' AND '14:45')
    """
    return top_row_per_key(session_bars, "symbol, bob", rank_by)


def hourly_bars(query: str, rank_by: str) -> str:
    return f"""
        SELECT symbol, opens AS bob, opens + INTERVAL 1 HOUR AS eob, * EXCLUDE (symbol, opens)
        FROM (
            SELECT symbol, timezone('Asia/Shanghai', {day("bob")} + CASE
                WHEN begins < '10:30' THEN TIME '09:30' WHEN begins < '13:00' THEN TIME '10:30'
                WHEN begins < '14:00' THEN TIME '13:00' ELSE TIME '14:00' END) AS opens,
                {OHLCV_AGGREGATES}, count(*)::INTEGER AS n_bars
            FROM ({regular_session_bars(query, rank_by)}) GROUP BY ALL
        )
    """


def zone(rsi: str = "close_rsi_14") -> str:
    return f"CASE WHEN round({rsi}, 6) > 70 THEN 'overbought' WHEN round({rsi}, 6) < 30 THEN 'oversold' END"


DELIVERED_FILES = r"""
    SELECT path, modified_at, content, split(path, '/')[1] AS freq, split(path, '/')[-2] AS folder_day,
        regexp_replace(split(content, chr(10))[1], '^\x{FEFF}|\r$', '', 'g') AS header
    FROM csv_files
    WHERE freq IN ('15m', '1d') AND path LIKE '%.csv' AND regexp_full_match(folder_day, '[0-9]{8}')
"""

DELIVERED_LINES = rf"""
    WITH lines AS (
        SELECT path, modified_at, freq, folder_day, split(header, ',') AS names,
            generate_subscripts(split(content, chr(10)), 1) AS line_no,
            regexp_replace(unnest(split(content, chr(10))), '\r$', '') AS line
        FROM ({DELIVERED_FILES})
    ),
    fields AS (
        SELECT *, generate_subscripts(parts, 1) AS place, unnest(parts) AS field
        FROM (SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts FROM lines)
        WHERE line_no > 1 AND line <> ''
    ),
    texts AS (
        SELECT *, names[place] AS name,
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') AS text
        FROM fields
    ),
    checked AS (
        SELECT *, text IS NOT NULL AND NOT CASE
            WHEN name IN ({format_each("'{}'", VALUES)})
                THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            WHEN name IN ('bob', 'eob')
                THEN regexp_full_match(text, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d')
                    AND try_strptime(text, '%Y-%m-%d %H:%M:%S%z') IS NOT NULL
            WHEN name = 'type' OR name = 'sequence' AND freq = '15m'
                THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INTEGER) IS NOT NULL
            ELSE true END AS is_bad
        FROM texts
    )
    SELECT path, modified_at, freq, folder_day, line_no, line,
        CASE WHEN bool_or(place > len(names)) THEN 'surplus_fields' WHEN bool_or(is_bad) THEN 'bad_value' END
            AS reason,
        arg_min(name, place) FILTER (is_bad AND len(parts) <= len(names)) AS bad_column,
        {format_each("max(text) FILTER (name = '{0}') AS {0}", "exchange, symbol, sequence")},
        {format_each("try_cast(max(text) FILTER (name = '{0}') AS DOUBLE) AS {0}", VALUES)},
        {format_each("try_cast(max(text) FILTER (name = '{0}') AS TIMESTAMPTZ) AS {0}", "bob, eob")},
        try_cast(max(text) FILTER (name = 'type') AS INTEGER) AS type
    FROM checked GROUP BY ALL
"""

INGESTED_BARS = f"""
    SELECT *, strftime({day("bob")}, '%Y') AS year, CASE WHEN freq = '15m' THEN folder_day[:6] END AS month
    FROM ({DELIVERED_LINES}) WHERE reason IS NULL
"""


def partition_report(bars: str) -> str:
    return f"""
        SELECT freq, year, month, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
            min(bob) AS first_bob, max(bob) AS last_bob, sum(volume) AS total_volume
        FROM ({bars}) GROUP BY ALL
    """
