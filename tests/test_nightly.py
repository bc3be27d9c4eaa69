"""Tests for the nightly refresh, using synthetic bars that include deliberately invalid ones."""

import pytest

from barloom import BarStore, ingest_bars
from barloom.jobs import nightly
from barloom.jobs.ingest import rejects_table
from barloom.operators import skew
from barloom.schema import FEED_SCHEMA
from tests.support.failures import parquet_file_mtimes, inject_failure_before_move
from tests.support.metrics import shuffled_bytes
from tests.support.rows import (
    CSV_HEADER,
    at,
    bar,
    make_padded_bars,
    column,
    csv_file,
    csv_line,
    daily_bar,
    daily_series,
    frame,
    feed_message,
    write_tree,
)

FILE = "1d/20240102/_all:2.csv"


def test_refresh_keeps_latest_valid_bar_and_is_idempotent(spark, tmp_path, caplog):
    store = BarStore(spark, tmp_path / "store")
    store.append(
        "1d",
        frame(
            spark,
            daily_series("A", [1.0, 2.0, 3.0, 4.0, -5.0])
            + [daily_bar("A", "2024-01-01", 1.5)],
        ),
    )
    lines = [
        csv_line("A", f"2024-01-0{day} 09:30", close)
        for day, close in ((2, 9.25), (3, 9.5), (4, "?"))
    ]
    write_tree(tmp_path, {FILE: csv_file(*lines)})
    landed_files_df = spark.createDataFrame(
        [(FILE, at("2024-02-02"))], "path string, modified_at timestamp"
    )
    updates = [
        ("02-01", "01-02", 20.0),
        ("02-03", "01-03", 30.0),
        ("02-03", "01-04", 0.0),
    ]
    messages = [
        feed_message(i, f"2024-{received}", daily_bar("A", f"2024-{day}", close), "1d")
        for i, (received, day, close) in enumerate(updates)
    ]

    def refresh():
        nightly.refresh(
            store,
            str(tmp_path),
            frame(spark, messages * 2, FEED_SCHEMA),
            landed_files_df,
        )

    with inject_failure_before_move(
        lambda target: "store/1d/year=2024/refresh" in target
    ):
        refresh()
    refresh()
    mtimes = parquet_file_mtimes(tmp_path / "store")
    refresh()
    assert parquet_file_mtimes(tmp_path / "store") == mtimes
    assert column(store.read("1d"), "close") == [1.5, 9.25, 30, 4]
    assert column(nightly.unsound_bars(store, "1d").read(), "close") == [0, -5]
    assert rejects_table(store, "1d").read()["line_no", "reason"].collect() == [
        (4, "bad_value")
    ]

    caplog.set_level("INFO", "barloom")
    assert nightly.symbol_report(store)[
        "freq", "n_bars", "n_delivered", "close"
    ].collect() == [("1d", 4, 2, 4)]
    assert [record.args[:2] for record in caplog.records] == [(0, "15m"), (4, "1d")]


def test_refresh_after_ingest_adds_no_duplicates_and_is_incremental(spark, tmp_path):
    def make_csv_with_remarks(*day_closes):
        lines = (
            f"{csv_line('A', f'2024-01-0{day} 09:30', close)},note"
            for day, close in day_closes
        )
        return csv_file(
            *(line.replace("09:30:59", "09:45:00") for line in lines),
            header=f"{CSV_HEADER},remark",
        )

    store = BarStore(spark, tmp_path / "store")
    empty_feed_df = frame(spark, [], FEED_SCHEMA)
    write_tree(
        tmp_path,
        {"15m/20240102/A.csv": make_csv_with_remarks((2, 10), (2, 10), (2, "?"))},
    )
    ingest_bars(store, tmp_path, "15m")
    nightly.refresh(store, str(tmp_path), empty_feed_df)
    mtimes = parquet_file_mtimes(tmp_path / "store/15m")
    write_tree(tmp_path, {"15m/20240103/A.csv": make_csv_with_remarks((3, 11))})
    nightly.refresh(store, str(tmp_path), empty_feed_df)
    assert mtimes.items() < parquet_file_mtimes(tmp_path / "store/15m").items()
    assert sorted(
        store.read("15m", fields=["remark"])["close", "remark"].collect()
    ) == [(10, "note"), (11, "note")]
    assert rejects_table(store, "15m").read().count() == 1


@pytest.mark.parametrize("max_broadcast_rows", [2, 1000])
def test_initial_refresh_shuffles_only_keys_of_non_conflicting_bars(
    spark, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    store = BarStore(spark, tmp_path / "a store")
    start_time = "2024-01-02 09:30"
    extra_bars = [
        bar("1", start_time, 11.0),
        bar("2", start_time, -1.0),
        bar("alone", start_time, -2.0),
        bar(None, start_time, 3.0),
    ]
    store.append(
        "15m",
        make_padded_bars(spark, 20_000, start_time).union(
            frame(spark, [row | {"sequence": 2} for row in extra_bars])
        ),
    )
    updates = [("9999", 12.0), ("3", 0.0), ("new", 13.0), ("4", 14.0)]
    messages = [
        feed_message(i, "2024-01-03", bar(symbol, start_time, close))
        for i, (symbol, close) in enumerate(updates)
    ]
    n_bytes = shuffled_bytes(
        spark,
        lambda: nightly.refresh(
            store, str(tmp_path), frame(spark, messages, FEED_SCHEMA)
        ),
    )
    expected = {str(i): 10 for i in range(20_000)} | {
        "1": 11,
        "9999": 12,
        "new": 13,
        "4": 14,
    }
    assert sorted(store.read("15m")["symbol", "close"].collect()) == sorted(
        expected.items()
    )
    assert column(nightly.unsound_bars(store, "15m").read(), "close", ["close"]) == [
        -2,
        -1,
        0,
        3,
    ]
    assert 0 < n_bytes < sum(store.table("15m").files().values()) / 4
