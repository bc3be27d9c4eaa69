"""Tests for ``BarStore`` loads and merges, and for the guarantees of the underlying ``Table``."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barloom import BarStore, add_sma, ingest_all, load_bars
from barloom.jobs import maintenance
from barloom.operators import skew
from barloom.schema import FEED_SCHEMA
from barloom.session import session_setting
from barloom.sources import filesystem
from barloom.sources.datasets import Datasets
from barloom.sources.table import Table
from tests.support.compare import assert_same_rows
from tests.support.failures import parquet_file_mtimes, inject_failure_before_move
from tests.support.metrics import shuffled_bytes
from tests.support.rows import (
    bar,
    make_padded_bars,
    column,
    csv_file,
    csv_line,
    daily_bar,
    frame,
    feed_message,
    write_tree,
)

BARS = [
    bar("000001", "2024-11-29 10:00", 1.0),
    bar("000001", "2024-12-30 23:59:59.999999", 2.0),
    bar("000001", "2024-12-31 00:00", 3.0),
    bar("000001", "2024-12-31 00:00", 3.0),
    bar("000001", "2025-01-01 00:00", 4.0),
    bar("000001", "2025-01-02 23:59:59.999999", 5.0),
    bar("000001", "2025-01-03 00:00", 6.0),
    bar("1", "2025-01-02 10:00", 7.0),
    bar("000001", "2025-01-02 10:00", 8.0, bob=None),
]

MISPARTITIONED_FILES = {
    "15m/20240102/A.csv": csv_file(
        csv_line("A", "2024-01-02 09:30", 1), csv_line("A", "2024-03-01 09:30", 2)
    ),
    "15m/20240201/A.csv": csv_file(
        "A,3,2024-02-01 09:30:00+08:00,kept", header="symbol,close,bob,re.mark"
    ),
}


@pytest.fixture
def store(spark, tmp_path):
    store = BarStore(spark, tmp_path)
    store.append("15m", frame(spark, reversed(BARS)))
    return store


def closes(bars_df):
    return [row.close for row in bars_df.collect()]


def updates(spark, *messages):
    return frame(spark, messages, FEED_SCHEMA)


def test_load_returns_sorted_bars_for_inclusive_range_in_market_time(spark, store):
    assert closes(
        load_bars(spark, store.root, "000001", "2024-12-31", "2025-01-02", "15m")
    ) == [3, 3, 4, 5]
    assert closes(store.load(["1", "000001"], "2025-01-02", "2025-01-02", "15m")) == [
        7,
        5,
    ]
    assert closes(store.load(None, "2025-01-02", "9999-12-31", "15m")) == [7, 5, 6]
    assert closes(store.load("000001", "2025-01-02", "2024-12-31", "15m")) == []
    assert closes(store.load("000001", "2024-01-01", "2025-12-31", "1d")) == []


def test_load_prunes_files_from_other_months(store, tmp_path):
    for path in tmp_path.glob("15m/*/*/*.parquet"):
        if path.parent.name != "month=202412":
            path.write_text("deliberately corrupted for the test")
    assert closes(store.load("000001", "2024-12-01", "2024-12-31", "15m")) == [2, 3, 3]


@pytest.mark.parametrize(
    ("start_date", "freq", "complaint"),
    [
        ("2024-01-02", "5m", "freq"),
        ("20240102", "1d", "YYYY-MM-DD"),
        ("2024-02-30", "1d", "day"),
    ],
)
def test_load_rejects_invalid_arguments_before_reading(
    spark, tmp_path, start_date, freq, complaint
):
    with pytest.raises(ValueError, match=complaint):
        load_bars(spark, tmp_path / "absent", "000001", start_date, "2024-03-01", freq)


def test_mispartitioned_bar_is_loaded_and_updated(spark, tmp_path):
    write_tree(tmp_path, MISPARTITIONED_FILES)
    ingest_all(spark, tmp_path)
    store = BarStore(spark, tmp_path / "kbars")
    assert store.load("A", "2024-03-01", "2024-03-01", "15m")[
        "close", "month"
    ].collect() == [(2, "202401")]
    store.merge(
        "15m",
        updates(
            spark, feed_message(1, "2024-03-02", bar("A", "2024-03-01 09:30", 9.0))
        ),
    )
    all_bars_df = store.load("A", "2024-01-01", "2024-12-31", "15m").select(
        "close", col("undeclared")["re.mark"]
    )
    assert all_bars_df.collect() == [(1, None), (3, "kept"), (9, None)]


def test_externally_written_store_supports_load_and_ingest(spark, tmp_path):
    external_df = frame(spark, [bar("A", "2024-03-01 09:30", 2.0)]).withColumn(
        "remark", lit("theirs")
    )
    external_df.write.parquet(f"{tmp_path}/kbars/15m/year=2024/month=202401")
    store = BarStore(spark, tmp_path / "kbars")
    assert store.load("A", "2024-03-01", "2024-03-01", "15m").first().remark == "theirs"
    write_tree(
        tmp_path,
        MISPARTITIONED_FILES
        | {"15m/20250102/A.csv": csv_file(csv_line("A", "2025-01-02 09:30", 5))},
    )
    assert ingest_all(spark, tmp_path)["15m"].skipped_years == ["2024"]
    assert closes(store.load("A", "2024-03-01", "2025-03-01", "15m")) == [2, 5]


def test_append_drops_indicator_columns(spark, store):
    store.append("15m", add_sma(frame(spark, BARS)))
    assert (
        "close_sma_20"
        not in spark.read.option("mergeSchema", True)
        .parquet(f"{store.root}/15m")
        .columns
    )


def test_out_of_order_updates_keep_latest_version_and_rewrite_only_affected_files(
    spark, store, tmp_path
):
    newer_update = feed_message(
        2, "2025-01-05", bar("000001", "2024-12-31 00:00", 30.0)
    )
    older_update = feed_message(
        9, "2025-01-04", bar("000001", "2024-12-31 00:00", 20.0)
    )
    new_bar = feed_message(3, "2025-01-06", bar("000001", "2025-01-06 09:30", 40.0))
    null_key_update = feed_message(4, "2025-01-06", bar(None, "2025-01-06 09:30"))
    mtimes_before = parquet_file_mtimes(tmp_path / "15m")
    for batch in (
        [newer_update, new_bar, null_key_update],
        [older_update, null_key_update, null_key_update],
    ):
        maintenance.apply_updates(store, updates(spark, *batch))
        assert column(store.read("15m"), "close", ["close"]) == [
            1,
            2,
            4,
            5,
            6,
            7,
            8,
            30,
            40,
        ]
        assert column(
            store.quarantine(maintenance.INVALID_UPDATES).read(), "update_id"
        ) == [4]
    rewritten_files = (
        mtimes_before.items() - parquet_file_mtimes(tmp_path / "15m").items()
    )
    assert [path.split("/")[1] for path, _ in rewritten_files] == ["month=202412"]


def test_merge_rewrites_only_affected_month_and_is_idempotent(spark, tmp_path):
    store = BarStore(spark, tmp_path)
    store.append(
        "1d",
        frame(
            spark,
            [
                daily_bar(symbol, f"2024-0{month}-02")
                for symbol in "AB"
                for month in "123"
            ],
        ),
    )
    corrections = [
        feed_message(i, "2024-04-01", daily_bar(symbol, "2024-01-02", 1.0), "1d")
        for i, symbol in enumerate("AB")
    ]
    mtimes_before = parquet_file_mtimes(tmp_path / "1d")
    store.merge("1d", updates(spark, *corrections))
    mtimes_after = parquet_file_mtimes(tmp_path / "1d")
    assert (len(mtimes_before), len(mtimes_before.items() & mtimes_after.items())) == (
        3,
        2,
    )
    stale_update = feed_message(
        7, "2024-03-01", daily_bar("A", "2024-01-02", 2.0), "1d"
    )
    store.merge("1d", updates(spark, *corrections, stale_update))
    assert parquet_file_mtimes(tmp_path / "1d") == mtimes_after


def test_merge_above_broadcast_limit_shuffles_only_keys_of_unmatched_bars(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    store = BarStore(spark, tmp_path / "a store")
    start_time = "2024-01-02 09:30"
    extra_bars = [bar("0", start_time), bar("1", start_time), bar(None, start_time)]
    store.append(
        "15m",
        make_padded_bars(spark, 20_000, start_time).union(frame(spark, extra_bars)),
    )
    updated_closes = {str(i): 20.0 for i in range(0, 21_000, 97)}
    updates_df = updates(
        spark,
        *(
            feed_message(int(symbol), "2024-01-03", bar(symbol, start_time, 20.0))
            for symbol in [*updated_closes, "97"]
        ),
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        n_bytes = shuffled_bytes(spark, lambda: store.merge("15m", updates_df))
    expected = [
        *({str(i): 10.0 for i in range(20_000)} | updated_closes).items(),
        ("1", 10.0),
        (None, 10.0),
    ]
    assert Counter(
        map(tuple, store.read("15m")["symbol", "close"].collect())
    ) == Counter(expected)
    assert 0 < n_bytes < sum(store.table("15m").files().values()) / 4
    mtimes = parquet_file_mtimes(tmp_path / "a store/15m")
    store.merge("15m", updates_df)
    assert parquet_file_mtimes(tmp_path / "a store/15m") == mtimes


def test_load_logs_bar_count(store, caplog):
    caplog.set_level("INFO", "barloom")
    for symbol in ("000001", "00001"):
        store.load(symbol, "2024-12-31", "2024-12-31", "15m")
    assert [(record.levelname, record.args[0]) for record in caplog.records] == [
        ("INFO", 2),
        ("WARNING", 0),
    ]


@pytest.mark.parametrize("is_open_to_arrow", [True, False])
def test_bulk_file_moves_run_on_executors_when_supported(
    spark, tmp_path, monkeypatch, is_open_to_arrow
):
    monkeypatch.setattr(filesystem, "MAX_LOCAL_MOVES", 2)
    monkeypatch.setattr(filesystem.FileSystem, "_is_open_to_arrow", is_open_to_arrow)
    table = Table(spark, f"{tmp_path}/a table", period=col("id"))
    table.append(spark.range(5))
    driver_moves = []
    with inject_failure_before_move(
        lambda target: "/done/" in target or driver_moves.append(target)
    ):
        table.replace(spark.range(3, 9))
    assert len(driver_moves) == (1 if is_open_to_arrow else 12)
    assert table.recover() == ["replace"]
    assert column(table.read(), "id", ["id"]) == list(range(3, 9))


def test_compaction_accounts_for_every_row_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    bars_by_freq, first_store, second_store = Datasets(spark, odd_tables).bars, *(
        BarStore(spark, tmp_path / name) for name in "ab"
    )
    n_merged = (
        maintenance.compact(bars_by_freq, first_store).agg(F.sum("n_rows")).first()[0]
    )
    n_null_key = first_store.quarantine(maintenance.NULL_KEY_BARS).read().count()
    assert n_null_key and n_merged + n_null_key == sum(
        df.count() for df in bars_by_freq.values()
    )
    maintenance.compact(
        {freq: first_store.read(freq) for freq in bars_by_freq}, second_store
    )
    for freq in bars_by_freq:
        assert_same_rows(second_store.read(freq), first_store.read(freq))


@pytest.mark.parametrize("job", [maintenance.compact, maintenance.audit])
def test_maintenance_rejects_same_source_and_target_store(store, job):
    with pytest.raises(ValueError, match="another store"):
        job({"15m": store.read("15m")}, store)


def test_audit_splits_valid_and_invalid_rows_without_loss_or_duplication(
    spark, odd_tables, tmp_path
):
    bars_by_freq = Datasets(spark, odd_tables).bars
    target_store = BarStore(spark, tmp_path)
    invalid_df = maintenance.audit(bars_by_freq, target_store)
    for freq, bars_df in bars_by_freq.items():
        freq_invalid_df = invalid_df.where(col("freq") == freq)
        assert_same_rows(
            target_store.read(freq)[bars_df.columns].union(
                freq_invalid_df[bars_df.columns]
            ),
            bars_df,
        )


@pytest.mark.parametrize("completed_moves", range(4))
def test_merge_can_be_retried_after_failure_at_any_step(
    spark, tmp_path, completed_moves
):
    table = Table(spark, f"{tmp_path}/a table")
    table.append(spark.range(3, numPartitions=1).withColumn("version", lit(1)))

    def merge():
        changes_df = spark.range(2, 4).withColumn("version", lit(2))
        table.merge(
            changes_df,
            ["id"],
            lambda df: df.groupBy("id").agg(F.max("version").alias("version")),
        )

    move_counter = itertools.count()
    with inject_failure_before_move(lambda _: next(move_counter) == completed_moves):
        merge()
    merge()
    assert column(table.read(), "version", ["id"]) == [1, 1, 2, 2]


def test_append_is_idempotent_per_label_and_rejects_column_type_changes(
    spark, tmp_path
):
    table = Table(spark, f"{tmp_path}/table")
    for label in ("first", "first", "second"):
        table.append(spark.range(1), label)
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="id:bigint"):
        table.append(spark.range(1).select(col("id").cast("string")))
