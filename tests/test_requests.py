"""Tests for serving batches of load requests: date range boundaries and hot symbols."""

from pyspark.sql.functions import spark_partition_id

from barloom.operators import requests
from barloom.operators.skew import MAX_ROWS_SETTING
from barloom.session import session_setting
from barloom.sources.datasets import REQUEST_SCHEMA
from tests.support.rows import bar, column, daily_bar, frame, series


def make_requests_df(spark, *request_args):
    return spark.createDataFrame(
        [(request_id, *args) for request_id, args in enumerate(request_args)],
        REQUEST_SCHEMA,
    )


def test_date_range_includes_full_start_and_end_dates(spark):
    times = [
        "2024-01-01 23:59:59.999999",
        "2024-01-02 00:00",
        "2024-01-03 23:59:59.999999",
        "2024-01-04 00:00",
    ]
    bars_by_freq = {
        "15m": frame(
            spark, [bar("A", time, float(close)) for close, time in enumerate(times)]
        )
    }
    requests_df = make_requests_df(
        spark,
        ("A", "2024-01-02", "2024-01-03", "15m"),
        ("A", "2024-01-03", "2024-01-02", "15m"),
        ("A", "2024-01-02", "2024-02-30", "15m"),
        ("A", "2024-01-02", "2024-02-30", "5m"),
    )
    assert sorted(
        requests.serve_requests(requests_df, bars_by_freq)[
            "request_id", "close"
        ].collect()
    ) == [(0, 1), (0, 2)]
    report_df = requests.request_report(requests_df, bars_by_freq).orderBy(
        "request_id"
    )["status", "n_rows"]
    assert report_df.collect() == [
        ("ok", 2),
        ("ok", 0),
        ("bad_date", None),
        ("bad_freq", None),
    ]


def test_aligned_request_excludes_daily_bars_before_start_date(spark):
    intraday_df = frame(spark, [bar("A", f"2024-01-0{day} 10:00") for day in (2, 3)])
    daily_df = frame(
        spark, [daily_bar("A", f"2024-01-0{day}", float(day)) for day in (1, 2, 3)]
    )
    requests_df = make_requests_df(
        spark,
        *(("A", start, "2024-01-03", "15m") for start in ("2024-01-01", "2024-01-02")),
    )
    aligned_df = requests.serve_aligned(requests_df, intraday_df, daily_df)
    assert column(aligned_df, "prev_1d_close", ["request_id", "bob"]) == [1, 2, None, 2]


def test_hot_symbol_output_is_distributed_across_partitions(spark):
    symbols = ["POPULAR"] * 200 + [str(i) for i in range(40)] * 10
    bars_df = frame(
        spark, [row for symbol in set(symbols) for row in series(symbol, range(40))]
    ).coalesce(1)
    requests_df = make_requests_df(
        spark, *((symbol, "2024-01-01", "2024-01-01", "15m") for symbol in symbols)
    )
    with session_setting(spark, MAX_ROWS_SETTING, "100"):
        result_pdf = (
            requests.serve_requests(requests_df, {"15m": bars_df})
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert (
        len(result_pdf)
        == len(result_pdf.drop_duplicates(["request_id", "close"]))
        == 600 * 40
    )
    partition_shares = result_pdf[result_pdf.symbol == "POPULAR"].task.value_counts(
        normalize=True
    )
    assert partition_shares.max() <= 2.5 / min(
        spark.sparkContext.defaultParallelism, 10
    )
