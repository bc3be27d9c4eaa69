"""A small market dataset covering edge cases and data quality issues.

All data is synthetic, and the invalid records are intentional.
"""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from barloom.functions.csv_text import BYTE_ORDER_MARK
from barloom.schema import BENCHMARK_SYMBOL, DAILY, FEED_SCHEMA, INTRADAY
from barloom.sources.datasets import CALENDAR_TABLE
from tests.support.rows import (
    CSV_HEADER,
    to_arrow_table,
    at,
    bar,
    csv_file,
    csv_line,
    date_range,
    daily_bar,
    feed_message,
    session_bar_starts,
)

FLAT_SYMBOL = "000003"
SYMBOLS = [
    BENCHMARK_SYMBOL,
    "000001",
    "000002",
    FLAT_SYMBOL,
    "1",
    "000001 ",
    "００００02",
    "",
    "\U0001d7d8",
]

_MONDAYS = date_range("2024-11-04", 42)[::7]
_VALID_LINE = csv_line("000001", "2023-01-03 09:30")
EDGE_CASE_FILES = {
    "15m/2022/202212/20221230/plain.csv": csv_file(
        csv_line("000001", "2022-12-30 09:30"),
        csv_line("000001", "2023-01-01 00:00"),
        csv_line("000001", "2022-11-30 09:30"),
        csv_line("", "2022-12-29 09:30"),
    ),
    "15m/202301/20230103/marked.csv": BYTE_ORDER_MARK
    + csv_file("", _VALID_LINE).replace("\n", "\r\n"),
    "15m/202301/20230103/a b+c%20[1].csv": csv_file(_VALID_LINE, _VALID_LINE).rstrip(),
    "15m/202301/20230103/empty.csv": "",
    **{
        f"15m/202301/20230103/{name}.csv": csv_file(_VALID_LINE)
        for name in ("_b", ".c", "SH:600000")
    },
    "15m/_late/20230103/d.csv": csv_file(_VALID_LINE.replace("09:30:59", "09:45:00")),
    "15m/202301/20230103/header_only.csv": CSV_HEADER,
    "15m/202301/20230103/reordered.csv": csv_file(
        '"late, ""checked"" 复核",2023-01-02 20:45:00-05:00,"1.5e1",007,',
        '"",2023-01-03 10:00:00+08:00,.5, 7 ,+3',
        'tail,,"",',
        "both bad,yesterday,--,007,",
        header="remark,bob,close,symbol,sequence",
    ),
    "15m/202301/20230103/broken.csv": csv_file(
        *(
            csv_line("000002", "2023-01-03 09:30", text)
            for text in ("NaN", " 1", "1d", '"1,5"', "0x1", "5.")
        ),
        *(
            csv_line("000002", time)
            for time in ("2023-02-29 09:30", "2023-01-03 25:00", "2023-1-3 09:30")
        ),
        _VALID_LINE + ",",
        _VALID_LINE + "0000000000",
        _VALID_LINE + ".0",
        "EX,000002,1",
        CSV_HEADER,
    ),
    "15m/202301/20230103/skipped.CSV": csv_file(_VALID_LINE),
    "15m/202301/20230103/old/skipped.csv": csv_file(_VALID_LINE),
    "15m/202301/20230103/redo/20230104/nested.csv": csv_file(_VALID_LINE),
    "15m/202301/202301031/skipped.csv": csv_file(_VALID_LINE),
    "15m/{odd} folder/20259999/no_real_date.csv": csv_file(
        csv_line("000001", "2024-12-31 09:30")
    ),
    "1d/2022/202212/20221230/market.csv": csv_file(
        _VALID_LINE + "x", csv_line("000002", "2022-12-30 09:30")
    ),
    "1d/202301/20230103/market.csv": csv_file(_VALID_LINE, "EX,000009"),
    "1d/202402/20240201/notes.txt": "nothing today",
}


def _corrupt_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Randomly drop, duplicate or revise rows, and inject null or invalid values."""
    result = []
    for row in rows:
        random_value = rng.random()
        if random_value < 0.03:
            continue
        result.append(row)
        if random_value < 0.06:
            result.append(row)
        elif random_value < 0.12:
            revised_column = rng.choice(
                ["open", "close", "high", "low", "volume", "amount"]
            )
            result.append(
                row
                | {
                    revised_column: row[revised_column] + 0.25,
                    "sequence": rng.choice([None, 0, 1, 2]),
                }
            )
        elif random_value < 0.18:
            result[-1] = row | {rng.choice(INTRADAY.columns): None}
        elif random_value < 0.20:
            invalid_overrides = [
                {"close": 0.0},
                {"high": row["low"] - 1},
                {"volume": -5.0},
                {"open": -1.0},
            ]
            result[-1] = row | rng.choice(
                [*invalid_overrides, {"eob": row["eob"] - dt.timedelta(3)}]
            )
    return result


def _generate_market_bars(rng: random.Random, times: list, make_bar) -> list[dict]:
    """Generate bars from correlated random walks plus one constant-price symbol, then corrupt some rows."""
    market_returns = [rng.gauss(0, 0.02) for _ in times]
    rows = []
    for symbol_index, symbol in enumerate(SYMBOLS):
        close = 50.0
        for time, market_return in zip(times, market_returns):
            if symbol != FLAT_SYMBOL:
                close = round(
                    close * (1 + market_return + rng.gauss(0, 0.002 * symbol_index)), 2
                )
            rows.append(make_bar(symbol, time, close, volume=100.0 * rng.randint(0, 9)))
    return _corrupt_rows(rng, rows)


def _generate_intraday_bars(rng: random.Random) -> list[dict]:
    edge_case_times = [
        "1969-12-31 23:59",
        "1988-07-01 09:30",
        "2025-01-02 00:00",
        "2025-01-11 00:00",
    ]
    return [
        *_generate_market_bars(
            rng,
            session_bar_starts(
                "2024-12-16", "2024-12-30", "2024-12-31", "2025-01-02", "2025-01-10"
            ),
            bar,
        ),
        *(
            bar(BENCHMARK_SYMBOL, time, 50.0)
            for time in (*edge_case_times, "2024-12-31 15:00")
        ),
        *(
            bar(BENCHMARK_SYMBOL, f"2025-01-02 09:30:00.00000{step}", 50.0 + step)
            for step in range(9)
        ),
        *[bar("000002", "2024-12-31 10:00", 51.0)] * 60,
        *(
            bar("000004", time)
            for time in session_bar_starts("2024-12-30", "2024-12-31")
        ),
        *(
            bar("000006", f"{date} 10:{minute}0", 9.0 + minute)
            for date in _MONDAYS
            for minute in range(3)
        ),
        dict.fromkeys(INTRADAY.columns),
    ]


def _generate_daily_bars(rng: random.Random) -> list[dict]:
    return [
        *_generate_market_bars(rng, date_range("2024-07-20", 175), daily_bar),
        daily_bar("000001", "2025-01-02", 49.0, bob=at("2025-01-02 00:00")),
        daily_bar("000004", "2024-12-30", volume=1600.0),
        daily_bar("000005", "2099-01-01"),
        dict.fromkeys(DAILY.columns),
    ]


def _generate_feed(
    rng: random.Random, intraday: list[dict], daily: list[dict]
) -> list[dict]:
    live_days = date_range("2025-01-13", 4)
    updates = [
        *(
            ("15m", row)
            for row in _generate_market_bars(rng, session_bar_starts(*live_days), bar)
        ),
        *(
            ("1d", row)
            for row in _generate_market_bars(rng, live_days, daily_bar)
            + _generate_market_bars(rng, live_days, daily_bar)
        ),
        *(("15m", row | {"close": 44.0}) for row in rng.sample(intraday, 30)),
        *(("1d", row | {"close": None}) for row in rng.sample(daily, 30)),
        ("5m", bar("000001", "2025-01-13 09:30")),
    ]
    messages = []
    for update_id, (freq, row) in zip(
        rng.sample(range(-5000, 5000), len(updates)), updates
    ):
        delay = rng.choice([0, 0, 0, 0, 0, 1, 1, 900, 900.5] * 4 + [-900, 2700, 90_000])
        if freq == "1d":
            delay = rng.choice([-30_000, 60, 72_000, 200_000])
        received_at = (row["eob"] or at("2025-01-14 12:00")) + dt.timedelta(
            seconds=delay
        )
        messages.append(feed_message(update_id, received_at, row, freq))
    return messages + rng.sample(messages, 40)


def _generate_requests() -> pa.Table:
    date_ranges = [
        ("2024-12-31", "2025-01-02"),
        ("2025-01-02", "2025-01-02"),
        ("0001-01-01", "9999-12-31"),
        ("2025-01-10", "2024-12-30"),
        ("2030-01-01", "2030-02-01"),
        ("2025-02-30", "2025-03-01"),
        ("2025-1-2", "2025-01-10"),
        ("2025-01-02\n", "2025-01-10"),
        ("", None),
    ]
    requests = [
        {"symbol": symbol, "start_date": start, "end_date": end, "freq": freq}
        for symbol in (BENCHMARK_SYMBOL, "000001", "000001", "", None, "unknown")
        for start, end in date_ranges
        for freq in ("15m", "1d", "1D", None)
    ]
    return pa.Table.from_pylist(
        [
            {"request_id": request_id} | request
            for request_id, request in enumerate(requests)
        ]
    )


def _generate_corporate_actions(rng: random.Random) -> pa.Table:
    dates = [
        None,
        dt.date(2020, 1, 1),
        *date_range("2024-07-20", 200)[::15],
        dt.date(2024, 12, 31),
    ]
    actions = [
        {
            "action_id": action_id,
            "symbol": rng.choice([*SYMBOLS, None, "000006", "unknown"]),
            "ex_date": rng.choice(dates),
            "split_ratio": rng.choice([None, 0.0, -2.0, 1.0, 2.0, 0.25]),
            "cash_dividend": rng.choice([None, 0.0, -1.0, 0.5, 3.0, 50.0, 900.0]),
            "announced_at": rng.choice([None, at("2024-07-01"), at("2025-07-01")]),
        }
        for action_id in range(150)
    ]
    return pa.Table.from_pylist(actions)


def _generate_listings(rng: random.Random) -> pa.Table:
    dates = [
        None,
        dt.date(1, 1, 1),
        dt.date(9999, 12, 31),
        *date_range("2024-07-01", 200)[::30],
    ]
    spans = [
        {
            "span_id": span_id,
            "symbol": rng.choice([*SYMBOLS, None, "without bars"]),
            "status": rng.choice(
                ["listed", "listed", "listed", "suspended", "SUSPENDED", None]
            ),
            "first_date": rng.choice(dates),
            "last_date": rng.choice(dates),
        }
        for span_id in range(80)
    ]
    return pa.Table.from_pylist(spans)


def write_edge_case_tables(output_dir: Path, seed: int = 2) -> str:
    """Write all exported tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    intraday = _generate_intraday_bars(rng)
    daily = _generate_daily_bars(rng)
    updates = _generate_feed(rng, intraday, daily)
    for rows in (intraday, daily, updates):
        rng.shuffle(rows)
    files = [
        {
            "path": path,
            "modified_at": at("2023-01-02 12:00") + dt.timedelta(index % 2),
            "content": content,
        }
        for index, (path, content) in enumerate(EDGE_CASE_FILES.items())
    ]
    calendar = [
        {"calendar_date": day, "is_open": day.weekday() < 5}
        for day in date_range("2022-12-01", 800)
    ]
    tables = {
        "bars_15m": to_arrow_table(intraday, INTRADAY.schema),
        "bars_1d": to_arrow_table(daily, DAILY.schema),
        "bar_updates": to_arrow_table(updates, FEED_SCHEMA),
        "csv_files": pa.Table.from_pylist(files),
        "load_requests": _generate_requests(),
        "corporate_actions": _generate_corporate_actions(rng),
        "listing_spans": _generate_listings(rng),
        CALENDAR_TABLE: pa.Table.from_pylist(calendar),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
