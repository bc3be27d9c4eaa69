"""Tests for batch ingestion, using synthetic directory trees that include deliberately malformed files."""

import pyarrow.parquet as pq
import pytest

from barloom import RejectedLinesError, ingest_all
from barloom.__main__ import main
from barloom.jobs import ingest
from barloom.jobs.ingest import open_store, rejects_table
from barloom.schema import FEED_SCHEMA
from barloom.sources import deliveries
from barloom.sources.datasets import unpack_archive
from barloom.sources.deliveries import delivered_files, read_lines
from barloom.sources.records import parse_lines
from tests.support.compare import assert_same_rows
from tests.support.failures import parquet_file_mtimes, inject_failure_before_move
from tests.support.odd_tables import EDGE_CASE_FILES
from tests.support.rows import (
    at,
    column,
    csv_file,
    csv_line,
    daily_bar,
    frame,
    feed_message,
    write_tree,
)

TWO_YEAR_FILES = {
    "15m/2023/202312/20231229/A.csv": csv_file(
        csv_line("000001", "2023-12-29 09:30", 1.0)
    ),
    "15m/202401/20240102/A.csv": csv_file(csv_line("000001", "2024-01-02 09:30", 2.0)),
    "15m/202402/20240201/A.csv": csv_file(csv_line("000001", "2024-02-01 09:30", 3.0)),
}
MALFORMED_FILES = {
    "15m/202401/20240102/B.csv": csv_file(
        "", csv_line("000002", "2024-01-02 09:30", "n/a")
    )
}


def read_stored_closes(spark, data_dir, freq="15m"):
    return column(open_store(spark, data_dir).read(freq), "close", ["close"])


def test_ingests_both_layouts_as_zstd_parquet_partitioned_by_year_and_month(
    spark, tmp_path
):
    write_tree(tmp_path, TWO_YEAR_FILES)
    report = ingest_all(spark, tmp_path)["15m"]
    assert (report.ingested_years, report.n_stored, report.n_rejected) == (
        ["2023", "2024"],
        3,
        0,
    )
    files = sorted(parquet_file_mtimes(tmp_path / "kbars/15m"))
    partitions = [
        "year=2023/month=202312",
        "year=2024/month=202401",
        "year=2024/month=202402",
    ]
    assert [file.rsplit("/", 1)[0] for file in files] == partitions
    parquet_file = pq.ParquetFile(tmp_path / "kbars/15m" / files[0])
    bob_metadata = parquet_file.metadata.row_group(0).column(
        parquet_file.schema.names.index("bob")
    )
    assert (bob_metadata.compression, bob_metadata.statistics.min) == (
        "ZSTD",
        at("2023-12-29 09:30"),
    )
    assert parquet_file.read()["symbol"].to_pylist() == ["000001"]


def test_uses_per_file_headers_and_preserves_undeclared_columns(spark, tmp_path):
    files = {
        "1d/20240102/a.csv": csv_file("a,1,2", header="symbol,open,close"),
        "1d/20240102/b.csv": csv_file(
            "b,3,4,007", header='symbol,"close",open,sequence'
        ),
        "1d/20240102/c.csv": csv_file(
            "c,5,u,v,w,x,y", header="symbol,close,Close,year,close,,a.b"
        ),
    }
    write_tree(tmp_path, files)
    ingest_all(spark, tmp_path, "1d")
    bars = open_store(spark, tmp_path).read("1d", fields=["sequence", "a.b"])
    assert bars.orderBy("symbol")[
        "open", "close", "undeclared", "sequence", "`a.b`"
    ].collect() == [
        (1, 2, None, None, None),
        (4, 3, {"sequence": "007"}, "007", None),
        (
            None,
            5,
            {"Close": "u", "year": "v", "close_5": "w", "_6": "x", "a.b": "y"},
            None,
            "y",
        ),
    ]


def test_reads_hidden_files_and_paths_with_special_characters(spark, tmp_path):
    names = [
        "20240102/a",
        "20240102/_b",
        "20240102/.c",
        "_late/20240102/d",
        ".x:y/20240102/SH:600000",
    ]
    files = {
        f"15m/{name}.csv": csv_file(csv_line("1", "2024-01-02 09:30", n))
        for n, name in enumerate(names)
    }
    write_tree(tmp_path, files)
    ingest_all(spark, tmp_path)
    assert read_stored_closes(spark, tmp_path) == [0, 1, 2, 3, 4]


def test_malformed_lines_are_quarantined_with_path_and_line_number(spark, tmp_path):
    write_tree(tmp_path, TWO_YEAR_FILES | MALFORMED_FILES)
    assert ingest_all(spark, tmp_path)["15m"].n_rejected == 1
    (rejected_line,) = (
        rejects_table(open_store(spark, tmp_path), "15m").read().collect()
    )
    assert rejected_line[:4] == ("15m/202401/20240102/B.csv", 3, "bad_value", "close")
    assert read_stored_closes(spark, tmp_path) == [1.0, 2.0, 3.0]


def test_strict_ingest_fails_on_malformed_lines_and_stores_nothing(spark, tmp_path):
    write_tree(tmp_path, TWO_YEAR_FILES | MALFORMED_FILES)
    with pytest.raises(RejectedLinesError, match="B.csv"):
        ingest_all(spark, tmp_path, strict=True)
    assert read_stored_closes(spark, tmp_path) == []


def test_year_read_in_multiple_batches_is_committed_atomically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "DAY_FOLDERS_PER_PASS", 2)
    write_tree(
        tmp_path,
        TWO_YEAR_FILES | {"15m/202402/20240201/B.csv": csv_file("too,many" + "," * 12)},
    )
    with pytest.raises(RejectedLinesError):
        ingest_all(spark, tmp_path, strict=True)
    assert read_stored_closes(spark, tmp_path) == [1.0]
    monkeypatch.setattr(ingest, "DAY_FOLDERS_PER_PASS", 1)
    assert ingest_all(spark, tmp_path)["15m"].ingested_years == ["2024"]
    assert read_stored_closes(spark, tmp_path) == [1.0, 2.0, 3.0]


@pytest.mark.parametrize(
    "files", [{}, {"15m/202401/readme.txt": "x"}, {"15m/20240102/empty.csv": ""}]
)
def test_missing_or_empty_input_succeeds_with_no_rows(spark, tmp_path, files):
    write_tree(tmp_path, files)
    assert [report.n_stored for report in ingest_all(spark, tmp_path).values()] == [
        0,
        0,
    ]
    assert read_stored_closes(spark, tmp_path) == []


def test_year_with_only_temp_files_is_not_marked_ingested(spark, tmp_path):
    content = csv_file(csv_line("1", "2024-01-02 09:30", 1.0))
    for name, expected_years in (("all.csv.tmp", []), ("all.csv", ["2024"])):
        write_tree(tmp_path, {f"1d/20240102/{name}": content})
        assert ingest_all(spark, tmp_path)["1d"].ingested_years == expected_years


def test_rejects_unknown_frequency_before_reading():
    with pytest.raises(ValueError, match="freq"):
        ingest_all(None, "nowhere", "5m")


def test_rerun_skips_ingested_years_without_reading_them(spark, tmp_path):
    write_tree(tmp_path, TWO_YEAR_FILES)
    ingest_all(spark, tmp_path)
    mtimes_before = parquet_file_mtimes(tmp_path / "kbars/15m")
    write_tree(
        tmp_path,
        MALFORMED_FILES
        | {"15m/20250102/A.csv": csv_file(csv_line("1", "2025-01-02 09:30", 4))},
    )
    report = ingest_all(spark, tmp_path, strict=True)["15m"]
    assert (report.skipped_years, report.ingested_years) == (["2023", "2024"], ["2025"])
    mtimes_after = parquet_file_mtimes(tmp_path / "kbars/15m")
    assert mtimes_before.items() < mtimes_after.items()
    assert ingest_all(spark, tmp_path)["15m"].ingested_years == []
    assert parquet_file_mtimes(tmp_path / "kbars/15m") == mtimes_after


def test_overwrite_fully_replaces_delivered_years_and_archives_old_files(
    spark, tmp_path
):
    write_tree(tmp_path, TWO_YEAR_FILES)
    ingest_all(spark, tmp_path)
    mtimes_before = parquet_file_mtimes(tmp_path / "kbars/15m/year=2023")
    write_tree(
        tmp_path / "redone",
        {"15m/20240102/A.csv": csv_file(csv_line("1", "2024-01-02 09:30", 7.0))},
    )
    ingest.ingest_bars(
        open_store(spark, tmp_path), tmp_path / "redone", "15m", overwrite=True
    )
    assert read_stored_closes(spark, tmp_path) == [1.0, 7.0]
    assert parquet_file_mtimes(tmp_path / "kbars/15m/year=2023") == mtimes_before
    assert len(parquet_file_mtimes(tmp_path / "kbars/_log/15m/replaced")) == 2


def test_bar_in_wrong_year_folder_does_not_cause_skipped_year_or_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "DAY_FOLDERS_PER_PASS", 1)
    misfiled_csv = csv_file(
        csv_line("1", "2024-01-02 09:30", 1.0), csv_line("1", "2022-01-04 09:30", 2.0)
    )
    write_tree(tmp_path, {"1d/20231229/all.csv": misfiled_csv})
    ingest_all(spark, tmp_path)
    write_tree(
        tmp_path,
        {"1d/20240103/all.csv": csv_file(csv_line("1", "2024-01-03 09:30", 3.0))},
    )
    for overwrite in (False, True):
        ingest_all(spark, tmp_path, overwrite=overwrite)
        assert read_stored_closes(spark, tmp_path, "1d") == [1.0, 2.0, 3.0]


@pytest.mark.parametrize(
    ("stop_at", "ingested", "resumed"),
    [
        ("_log/15m/pending/ingest-2023", ["2023", "2024"], []),
        ("_log/15m/pending/ingest-2024", ["2024"], []),
        ("15m/year=2024/month=202402/ingest", [], ["2024"]),
    ],
    ids=["before any year", "between years", "halfway through a year"],
)
def test_interrupted_ingest_resumes_on_next_run(
    spark, tmp_path, stop_at, ingested, resumed
):
    write_tree(tmp_path, TWO_YEAR_FILES | MALFORMED_FILES)
    with inject_failure_before_move(lambda target: stop_at in target):
        ingest_all(spark, tmp_path)
    report = ingest_all(spark, tmp_path)["15m"]
    assert (report.ingested_years, report.resumed_years) == (ingested, resumed)
    assert read_stored_closes(spark, tmp_path) == [1.0, 2.0, 3.0]
    assert rejects_table(open_store(spark, tmp_path), "15m").read().count() == 1


@pytest.mark.parametrize("range_bytes", [1, 160])
def test_byte_range_reads_match_whole_file_reads(spark, tmp_path, range_bytes):
    write_tree(tmp_path, EDGE_CASE_FILES)

    def read_records(**options):
        parsed = parse_lines(
            read_lines(str(tmp_path), delivered_files(spark, str(tmp_path)), **options)
        )
        return parsed.withColumn(
            "undeclared", parsed["undeclared"].cast("string")
        ).toArrow()

    assert_same_rows(read_records(range_bytes=range_bytes), read_records())


def test_chunked_file_preserves_line_numbers(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "LINES_PER_CHUNK", 3)
    content = csv_file(
        *(csv_line("A", "2024-01-02 09:30", line_no) for line_no in range(2, 12))
    )
    files = spark.createDataFrame([("1d/20240102/a.csv", content)], ["path", "content"])
    records = parse_lines(deliveries.split_into_lines(files))["line_no", "close"]
    assert sorted(records.collect()) == [(line_no, line_no) for line_no in range(2, 12)]


def test_headerless_files_do_not_expand_store_schema(spark, tmp_path):
    write_tree(
        tmp_path,
        {"1d/20240102/a.csv": csv_file("1", header=",".join(map(str, range(300))))},
    )
    ingest_all(spark, tmp_path)
    (row,) = open_store(spark, tmp_path).read("1d").collect()
    assert len(row) < 20 and row.undeclared == dict.fromkeys(map(str, range(300))) | {
        "0": "1"
    }


def test_overwrite_and_year_skipping_work_after_upsert(spark, tmp_path):
    days = ["2023-12-29", "2024-01-02", "2024-01-03"]
    lines = (csv_line("1", f"{day} 09:30", close) for close, day in enumerate(days))
    write_tree(tmp_path, {"1d/20231229/all.csv": csv_file(*lines)})
    ingest_all(spark, tmp_path)
    corrections = [daily_bar("1", days[1], 8.0), daily_bar("2", days[1], 9.0)]
    updates = frame(
        spark,
        [feed_message(n, "2024-02-01", row, "1d") for n, row in enumerate(corrections)],
        FEED_SCHEMA,
    )
    open_store(spark, tmp_path).merge("1d", updates)
    assert read_stored_closes(spark, tmp_path, "1d") == [0, 2, 8, 9]
    ingest_all(spark, tmp_path, overwrite=True)
    assert read_stored_closes(spark, tmp_path, "1d") == [0, 1, 2, 9]
    write_tree(
        tmp_path,
        {"1d/20240104/all.csv": csv_file(csv_line("1", "2024-01-04 09:30", 3))},
    )
    report = ingest_all(spark, tmp_path)["1d"]
    assert (report.skipped_years, report.ingested_years) == (["2023"], ["2024"])
    assert read_stored_closes(spark, tmp_path, "1d") == [0, 1, 2, 3, 9]


def test_unpack_archive_preserves_bytes_and_rejects_path_traversal(spark, tmp_path):
    assert unpack_archive(
        spark.createDataFrame(EDGE_CASE_FILES.items(), ["path", "content"]),
        f"{tmp_path}/a b",
    )
    assert {
        path: (tmp_path / "a b" / path).read_bytes().decode()
        for path in EDGE_CASE_FILES
    } == EDGE_CASE_FILES
    assert (
        dict(deliveries.read_tree(spark, f"{tmp_path}/a b").collect())
        == EDGE_CASE_FILES
    )
    with pytest.raises(Exception, match="leads out"):
        unpack_archive(
            spark.createDataFrame([("../x", "")], ["path", "content"]),
            f"{tmp_path}/a b",
        )


def test_cli_runs_ingest(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("barloom.__main__.build_session", lambda name: spark)
    write_tree(tmp_path, TWO_YEAR_FILES)
    main(["--data-dir", str(tmp_path), "--freq", "15m", "--overwrite"])
    assert "n_stored=3" in capsys.readouterr().out
