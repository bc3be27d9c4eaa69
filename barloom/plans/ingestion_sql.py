"""DuckDB reference queries for the ``ingestion`` plans."""

from barloom.plans.sql_parts import (
    ALL_BARS,
    DAILY_COLUMNS,
    DELIVERED_FILES,
    DELIVERED_LINES,
    INGESTED_BARS,
    INTRADAY_COLUMNS,
    OPEN_DAYS,
    day,
    partition_report,
    research_frame,
)

INGEST_15M = f"""
    SELECT {DAILY_COLUMNS}, sequence::INTEGER AS sequence, year, month
    FROM ({INGESTED_BARS}) WHERE freq = '15m'
"""

INGEST_1D = (
    f"SELECT {DAILY_COLUMNS}, sequence, year FROM ({INGESTED_BARS}) WHERE freq = '1d'"
)

INGEST_ALL = partition_report(INGESTED_BARS)

DAY_FOLDER_INVENTORY = """
    WITH places AS (
        SELECT split(path, '/') AS parts, generate_subscripts(parts, 1) AS depth, strlen(content) AS size,
            path LIKE '%.csv' AS is_csv
        FROM csv_files
    )
    SELECT array_to_string(parts[:depth], '/') AS folder, parts[1] AS freq,
        parts[depth][:4] AS year, parts[depth][:6] AS month,
        count(*) FILTER (is_csv AND depth = len(parts) - 1) AS n_csv_files,
        coalesce(sum(size) FILTER (is_csv AND depth = len(parts) - 1), 0)::BIGINT AS csv_bytes,
        count(*) FILTER (NOT is_csv OR depth < len(parts) - 1) AS n_other_files
    FROM places
    WHERE parts[1] IN ('15m', '1d') AND depth < len(parts) AND regexp_full_match(parts[depth], '[0-9]{8}')
    GROUP BY ALL
"""

INGEST_OVERWRITE = partition_report(f"""
    SELECT freq, symbol, bob, volume, year, month FROM ({INGESTED_BARS})
    UNION ALL
    SELECT * FROM (
        SELECT freq, symbol, bob, volume, strftime({day("bob")}, '%Y') AS year,
            CASE WHEN freq = '15m' THEN strftime({day("bob")}, '%Y%m') END AS month
        FROM ({ALL_BARS})
    ) ANTI JOIN ({DAY_FOLDER_INVENTORY}) USING (freq, year)
""")

CSV_TO_FEATURES = research_frame(
    f"({INGEST_15M})", f"({INGEST_1D} AND bob IS NOT NULL)"
)

INGEST_REJECTS = f"""
    SELECT path, line_no, reason, bad_column, line FROM ({DELIVERED_LINES}) WHERE reason IS NOT NULL
"""

HEADER_DRIFT_REPORT = f"""
    WITH headers AS (
        SELECT freq, folder_day[:6] AS month, header, count(*) AS n_files, split(header, ',') AS names,
            split(CASE freq WHEN '15m' THEN '{INTRADAY_COLUMNS}' ELSE '{DAILY_COLUMNS}' END, ', ') AS declared
        FROM ({DELIVERED_FILES}) WHERE content <> '' GROUP BY ALL
    )
    SELECT freq, month, header, n_files, len(names)::INTEGER AS n_columns,
        coalesce(array_to_string([x FOR x IN declared IF x NOT IN names], ','), '') AS missing_columns,
        coalesce(array_to_string([x FOR x IN names IF x NOT IN declared], ','), '') AS extra_columns,
        count(*) OVER (PARTITION BY freq, month) > 1 AS mixed_month
    FROM headers
"""

MISFILED_ROWS = f"""
    SELECT path, line_no, symbol, bob, folder_day,
        CASE WHEN own_day[:4] <> folder_day[:4] THEN 'year' WHEN own_day[:6] <> folder_day[:6] THEN 'month'
            ELSE 'day' END AS mismatch
    FROM (SELECT *, strftime({day("bob")}, '%Y%m%d') AS own_day FROM ({INGESTED_BARS}))
    WHERE own_day <> folder_day
"""

DELIVERY_CALENDAR_CHECK = f"""
    WITH delivered AS (SELECT freq, folder_day, count(*) AS n_files FROM ({DELIVERED_FILES}) GROUP BY ALL),
    expected AS (
        SELECT DISTINCT freq, strftime(calendar_date, '%Y%m%d') AS folder_day, is_open
        FROM delivered JOIN {OPEN_DAYS} ON strftime(calendar_date, '%Y%m') = folder_day[:6]
    )
    SELECT freq, folder_day, coalesce(n_files, 0) AS n_files,
        CASE WHEN n_files IS NULL THEN 'missing' WHEN is_open THEN 'delivered' ELSE 'unexpected' END AS status
    FROM delivered FULL JOIN expected USING (freq, folder_day)
"""
