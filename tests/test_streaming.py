"""Test that streaming jobs update affected rows and give the same results after a mid-micro-batch failure."""

import pyarrow.parquet as pq
import pytest

from barloom import BarStore, Ema, Macd, Rsi, Sma, add_indicators, ingest_bars
from barloom.jobs.ingest import rejects_table
from barloom.schema import DAILY, FEED_SCHEMA
from barloom.streaming import live_indicators
from barloom.streaming.file_ingest import FileIngest
from barloom.streaming.job import read_feed
from barloom.streaming.live_indicators import LiveIndicators, RsiAlerts
from barloom.streaming.live_tables import (
    AlignedBars,
    CurrentBars,
    FeedLateness,
    HourlyBars,
)
from tests.support.compare import assert_same_rows
from tests.support.failures import parquet_file_mtimes, inject_failure_before_move
from tests.support.odd_tables import EDGE_CASE_FILES
from tests.support.rows import (
    to_arrow_table,
    bar,
    column,
    csv_file,
    csv_line,
    daily_bar,
    frame,
    feed_message,
    series,
    write_tree,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write messages to the inbox and run a job until it catches up, optionally after one injected failure."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_job(job, messages, fail_at=None):
        pq.write_table(
            to_arrow_table(messages, FEED_SCHEMA),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        if fail_at:
            with inject_failure_before_move(lambda target: fail_at in target):
                job.start(read_feed(spark, str(inbox))).awaitTermination()
        job.start(read_feed(spark, str(inbox))).awaitTermination()
        return job.read()

    return run_job


def make_on_time_messages(bars, first_id=0):
    return [
        feed_message(update_id, row["eob"], row)
        for update_id, row in enumerate(bars, first_id)
    ]


def test_current_bars_keeps_latest_version_regardless_of_read_order(
    spark, tmp_path, deliver
):
    job = CurrentBars(spark, f"{tmp_path}/job")
    latest_message = feed_message(
        1, "2025-01-02 12:00", bar("A", "2025-01-02 09:30", None)
    )
    deliver(
        job,
        [
            latest_message,
            feed_message(2, "2025-01-02 10:00", bar("A", "2025-01-02 09:45", 1.0)),
        ],
    )
    second_batch = [
        feed_message(3, "2025-01-02 11:00", bar("A", "2025-01-02 09:30", 5.0)),
        feed_message(4, "2025-03-01 10:00", bar("A", "2025-01-02 09:45", 2.0)),
        feed_message(5, "2025-01-02 10:00", bar(None, "2025-01-02 09:45")),
    ]
    assert column(deliver(job, second_batch, fail_at="job/bars/day="), "close") == [
        None,
        2.0,
    ]
    assert column(job.quarantine.read(), "update_id") == [5]


def test_late_and_corrected_bars_update_hourly_aggregate(spark, tmp_path, deliver):
    job = HourlyBars(spark, f"{tmp_path}/job")
    deliver(
        job,
        make_on_time_messages(
            [bar("A", "2025-01-02 10:45", 99.0), bar("A", "2025-01-02 11:15", 12.0)]
        ),
    )
    late_bars = [bar("A", "2025-01-02 10:30", 9.0), bar("A", "2025-01-02 10:45", 11.0)]
    hourly_df = deliver(
        job,
        [feed_message(7 + i, "2025-02-01", row) for i, row in enumerate(late_bars)],
        "hours/done/",
    )
    assert hourly_df["open", "close", "high", "low", "volume", "n_bars"].collect() == [
        (9, 12, 12.5, 8.5, 300, 3)
    ]


def test_late_daily_bar_realigns_subsequent_bars(spark, tmp_path, deliver):
    history_df = frame(
        spark, [daily_bar(symbol, "2025-01-02", 1.0) for symbol in "AB"], DAILY.schema
    )
    job = AlignedBars(spark, f"{tmp_path}/job", history_df)
    live_bars = [
        bar(symbol, f"2025-01-0{day} 10:00") for symbol in "AB" for day in (3, 6)
    ]
    assert column(deliver(job, make_on_time_messages(live_bars)), "prev_1d_close") == [
        1,
        1,
        1,
        1,
    ]
    late_daily_bars = [
        daily_bar("A", "2025-01-03", 2.0),
        daily_bar("B", "2025-01-02", None),
    ]
    messages = [
        feed_message(7 + i, "2025-01-07", row, "1d")
        for i, row in enumerate(late_daily_bars)
    ]
    assert column(
        deliver(job, messages, fail_at="job/aligned/day="), "prev_1d_close"
    ) == [1, 2, None, None]


def test_alignment_prunes_month_partitions_batch_cannot_match(spark, tmp_path, deliver):
    bars = [daily_bar("A", f"2024-0{month}-10", month) for month in range(1, 7)] + [
        daily_bar("HALTED", "2024-01-10", 9)
    ]
    job = AlignedBars(spark, f"{tmp_path}/job", frame(spark, bars, DAILY.schema))
    deliver(job, [])
    for path in tmp_path.glob("job/days/month=20240[236]/*.parquet"):
        path.write_text("deliberately corrupted for the test")
    live_bars = [bar(symbol, "2024-05-02 10:00") for symbol in ("A", "HALTED", "NEW")]
    assert column(deliver(job, make_on_time_messages(live_bars)), "prev_1d_close") == [
        4,
        9,
        None,
    ]


def test_batch_writes_state_only_for_its_symbols_until_compaction(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(live_indicators, "MIN_FILES_TO_PACK", 3)
    job = LiveIndicators(spark, f"{tmp_path}/job", [Sma(window=3)])
    messages = make_on_time_messages(series("B", [1.0] * 4) + series("A", range(1, 7)))
    deliver(job, messages[:7])
    mtimes_before = parquet_file_mtimes(tmp_path / "job/tails")
    deliver(job, messages[7:8])
    mtimes_after = parquet_file_mtimes(tmp_path / "job/tails")
    assert mtimes_before.items() < mtimes_after.items()
    assert column(
        job.tails.read(files=mtimes_after.keys() - mtimes_before.keys()), "symbol"
    ) == ["A"]
    deliver(job, messages[8:9])
    assert column(job.tails.read(), "close") == [4, 5, 1, 1]
    assert column(deliver(job, messages[9:]), "close_sma_3")[2:6] == [2, 3, 4, 5]


def test_feed_lateness_deduplicates_messages_across_batches(spark, tmp_path, deliver):
    job = FeedLateness(spark, f"{tmp_path}/job")
    row = bar("A", "2025-01-02 09:30")
    first_batch = [
        feed_message(1, "2025-01-02 09:44", row),
        feed_message(2, "2025-01-02 10:00", row),
    ]
    deliver(job, first_batch)
    counts_df = deliver(
        job,
        [*first_batch, feed_message(3, "2025-01-02 10:00:00.5", row)],
        fail_at="counts/done/",
    )
    assert counts_df.drop("freq", "window_start").collect() == [(3, 1, 1, 900.5)]


def test_live_indicators_preserve_state_across_batches_and_restarts(
    spark, tmp_path, deliver, either_layout
):
    indicators = [
        Sma(window=5),
        Ema(window=18),
        Macd(fast=3, slow=6, signal=4),
        Rsi(window=3),
    ]
    job = LiveIndicators(spark, f"{tmp_path}/job", indicators)
    busy_bars = series("BUSY", [10.0 + i * i % 7 for i in range(40)])
    quiet_bars = series("QUIET", range(1, 9))
    messages = make_on_time_messages(busy_bars) + make_on_time_messages(
        quiet_bars, first_id=100
    )
    deliver(job, messages[:15] + messages[40:45])
    invalid_messages = [
        messages[14],
        feed_message(200, "2024-01-01 15:00", busy_bars[3] | {"close": 99.0}),
        feed_message(201, "2024-01-01 15:00", bar("BUSY", "2024-02-01 09:30", 0.0)),
    ]
    result_df = deliver(
        job,
        messages[15:40] + messages[45:] + invalid_messages,
        fail_at="tails/pending/",
    )
    result_df = result_df.drop("update_id")
    assert_same_rows(
        result_df,
        add_indicators(frame(spark, busy_bars + quiet_bars), indicators)[
            result_df.columns
        ],
    )
    assert column(job.set_aside.read(), "reason", ["update_id"]) == [
        "not_later",
        "not_later",
        "unusable",
    ]


def test_rsi_alert_is_emitted_once_on_zone_entry(spark, tmp_path, deliver):
    bars = series("A", [10.0, 11.0, 12.0, 13.0, 14.0, 5.0, 4.0, 30.0])
    job = RsiAlerts(spark, f"{tmp_path}/job", frame(spark, bars[:4]), window=2)
    messages = make_on_time_messages(bars)
    assert deliver(job, messages[2:6])["update_id", "zone"].collect() == [
        (5, "oversold")
    ]
    deliver(job, make_on_time_messages(series("B", [1.0]), first_id=50))
    alerts_df = deliver(job, messages[6:], fail_at="job/tails/batch")
    assert sorted(alerts_df["update_id", "zone"].collect()) == [
        (5, "oversold"),
        (7, "overbought"),
    ]


def test_batch_ids_do_not_collide_between_streams_sharing_a_store(spark, tmp_path):
    store = BarStore(spark, tmp_path / "kbars")
    for symbol in ("A", "B"):
        write_tree(
            tmp_path / symbol,
            {"1d/20240102/all.csv": csv_file(csv_line(symbol, "2024-01-02 09:30"))},
        )
        FileIngest(
            store, f"{tmp_path}/{symbol}/job", f"{tmp_path}/{symbol}"
        ).watch().awaitTermination()
    assert column(store.read("1d"), "symbol") == ["A", "B"]


def test_files_are_ingested_on_arrival_even_for_stored_years(spark, tmp_path):
    store = BarStore(spark, tmp_path / "kbars")
    job = FileIngest(store, f"{tmp_path}/job", str(tmp_path))

    def ingest_available_files():
        job.watch().awaitTermination()

    # Synthetic files; one line is deliberately malformed.
    content = csv_file(
        csv_line("A", "2024-01-02 09:30"), csv_line("A", "2024-01-02 09:45", "?")
    )
    write_tree(
        tmp_path,
        {"15m/202401/20240102/A.csv": content, "15m/202401/no_day/A.csv": content},
    )
    ingest_available_files()
    write_tree(
        tmp_path,
        {"15m/202402/20240201/copy.csv": content, "1d/20240102/all.csv": csv_file()},
    )
    with inject_failure_before_move(lambda target: "ledger/pending/" in target):
        ingest_available_files()
    ingest_available_files()
    assert sorted(job.read().collect()) == [
        ("15m/202401/20240102/A.csv", "15m", 1, 1, 100.0),
        ("15m/202402/20240201/copy.csv", "15m", 1, 1, 100.0),
        ("1d/20240102/all.csv", "1d", 0, 0, None),
    ]
    assert store.load("A", "2024-01-02", "2024-01-02", "15m").count() == 2
    assert rejects_table(store, "15m").read().count() == 2


def test_streaming_ingest_matches_batch_ingest_and_records_every_file(spark, tmp_path):
    write_tree(tmp_path, EDGE_CASE_FILES)
    stream_store = BarStore(spark, tmp_path / "streamed")
    batch_store = BarStore(spark, tmp_path / "batched")
    job = FileIngest(stream_store, f"{tmp_path}/job", str(tmp_path))
    job.watch().awaitTermination()
    ingest_bars(batch_store, tmp_path, "15m")
    assert_same_rows(
        *(
            store.read("15m", fields=["remark"]).drop("undeclared")
            for store in (stream_store, batch_store)
        )
    )
    n_stored = {
        row.path.rpartition("/")[2]: row.n_stored for row in job.read().collect()
    }
    assert [
        n_stored[name]
        for name in ("empty.csv", "_b.csv", ".c.csv", "SH:600000.csv", "d.csv")
    ] == [0, 1, 1, 1, 1]
