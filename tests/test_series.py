"""Check that ``Series`` matches standard window functions, whether or not a series is split into blocks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from barloom.kernels.smoothing import Ewm
from barloom.operators import skew
from barloom.operators.series import Series, last_non_null, running_max, running_sum
from barloom.operators.versions import deduplicate_by_rank
from barloom.session import materialize
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.rows import column


def reference_window():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a long series with a null run longer than a block, a long null-key series, and two short series."""
    rng = random.Random(3)
    data = [
        (
            key,
            time,
            None if rng.random() < 0.2 or 30 <= time < 70 else float(rng.randint(0, 9)),
        )
        for key, length in (("long", 120), (None, 40), ("short", 9), ("single", 1))
        for time in range(length)
    ]
    rng.shuffle(data)
    return materialize(spark.createDataFrame(data, "key string, time int, x double"))


def test_window_frames_span_multiple_blocks(rows, either_layout):
    def build_window_columns(window):
        return {
            "sum": F.sum("x").over(window.rowsBetween(-30, 2)),
            "next": lead("x", 14).over(window),
        }

    series = Series.of(rows, ["key"], ["time"]).windowed(
        build_window_columns, behind=30, ahead=14
    )
    assert_same_rows(
        series.frame(), rows.withColumns(build_window_columns(reference_window()))
    )


def test_running_aggregates_cover_full_history(rows, either_layout):
    x = col("x")
    aggregates = {
        "sum": running_sum(x),
        "max": running_max(x, inclusive=False),
        "last": last_non_null(x),
    }
    preceding_window = reference_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.withColumns(
        {
            "sum": F.sum(x).over(reference_window()),
            "max": F.max(x).over(preceding_window),
            "last": last(x, True).over(reference_window()),
        }
    )
    assert_same_rows(
        Series.of(rows, ["key"], ["time"]).running(aggregates).frame(), expected_df
    )


def test_lag_skips_filtered_out_rows(rows, either_layout):
    def build_lag_columns(window):
        return {"previous": lag("time").over(window)}

    series = Series.of(rows, ["key"], ["time"]).windowed(build_lag_columns, behind=1)
    filtered_series = series.where(col("x") > 4).windowed(build_lag_columns, behind=1)
    assert_same_rows(
        filtered_series.frame(),
        rows.where("x > 4").withColumns(build_lag_columns(reference_window())),
    )


def test_tied_rows_share_mean_rank(rows, either_layout):
    ranked_df = rows.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("x"))
    )
    expected_df = ranked_df.withColumn(
        "rank", avg("rank").over(Window.partitionBy("key", "x"))
    )
    assert_same_rows(
        Series.of(rows, ["key"], ["x"]).with_mean_rank("rank").frame(), expected_df
    )


def test_scan_covers_full_series_despite_downstream_filter(rows, either_layout):
    smoothed_df = (
        Series.of(rows, ["key"], ["time"]).scan([Ewm("x", "mean", 0.1, 20)]).frame()
    )
    expected = by_hand.ewm(column(rows.where("key = 'long'"), "x", ["time"]), 0.1, 20)
    filtered_df = smoothed_df.where("key = 'long' AND time >= 25")
    assert column(filtered_df, "mean", ["time"]) == pytest.approx(expected[25:])


def test_reduce_is_applied_before_ordering(rows, either_layout):
    duplicated_df = rows.union(rows.withColumn("x", col("x") - 1))
    series = Series.of(
        duplicated_df,
        ["key"],
        ["time"],
        reduce=lambda df: deduplicate_by_rank(df, ["key", "time"]),
    )
    expected_df = rows.withColumn("sum", F.sum("x").over(reference_window()))
    assert_same_rows(
        series.running({"sum": running_sum(col("x"))}).frame(), expected_df
    )


def test_scan_is_correct_when_hot_key_and_broadcast_limits_are_exceeded(
    rows, cut_long_series, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 2)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    series = Series.of(rows, ["key"], ["time"])
    assert series.short.isEmpty()
    steps = [Ewm("x", "mean", 0.3)]
    assert_same_rows(
        series.scan(steps).frame(),
        Series.bounded(rows, ["key"], ["time"]).scan(steps).frame(),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "max_rows", [3, 1], ids=["hot part broadcast", "hot keys salted"]
)
def test_skew_join_matches_plain_join_when_side_table_exceeds_broadcast_limit(
    spark, rows, cut_long_series, monkeypatch, how, max_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_rows)
    side_df = spark.createDataFrame(
        [("long", 1), ("long", 2), ("short", 3), (None, 4)], ["key", "tag"]
    )
    assert_same_rows(
        skew.join_side_table(rows, side_df, ["key"], how),
        rows.join(side_df, "key", how),
    )


def test_block_states_stay_consistent_after_shuffle_output_loss(
    spark, rows, cut_long_series
):
    steps = [Ewm("x", "mean", 0.3)]
    smoothed_df = Series.of(rows.repartition(5), ["key"], ["time"]).scan(steps).frame()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(
        smoothed_df, Series.bounded(rows, ["key"], ["time"]).scan(steps).frame()
    )


def test_only_oversized_groups_are_hot(rows, cut_long_series):
    hot_groups = skew.find_hot_groups(rows, ["key"])
    assert {row.key for row in rows.where(hot_groups.condition).collect()} == {
        "long",
        None,
    }
    assert (hot_groups.n_rows, rows.where(~hot_groups.condition).count()) == (160, 10)
    assert skew.find_hot_groups(rows, ["key", "time"]) is None


@pytest.mark.parametrize(
    "time", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_hot_key_is_distributed_across_partitions_by_default(spark, time):
    skewed_df = spark.range(240_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", f"{time} AS time", "1.0D AS x"
    )
    running_counts = Series.of(skewed_df, ["key"], ["time"]).running(
        {"n": running_sum(col("x"))}
    )
    hot_key_df = running_counts.scan([Ewm("n", "mean", 0.5)]).frame().where("key = -1")
    partition_stats_df = hot_key_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("mean").alias("last")
    )
    n_rows, max_partition_rows, last_mean = partition_stats_df.agg(
        F.sum("rows"), F.max("rows"), F.max("last")
    ).first()
    assert (n_rows, last_mean) == (80_000, pytest.approx(79_999))
    assert max_partition_rows < n_rows / 2


def test_hot_key_detection_supports_struct_and_binary_types(rows, cut_long_series):
    struct_key_df = rows.select(
        struct(col("key").cast("binary"), lit(1)).alias("packed")
    )
    hot_groups = skew.find_hot_groups(struct_key_df, ["packed"])
    assert (
        struct_key_df.where(hot_groups.condition).count()
        == hot_groups.n_rows
        == skew.find_hot_groups(rows, ["key"]).n_rows
    )
