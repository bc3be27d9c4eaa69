"""Compute global running totals without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    row_number,
    spark_partition_id,
    struct,
)

from barloom.session import materialize


def prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Compute the exclusive prefix sum of ``weight`` over rows sorted by ``order_by``.

    Returns ``row`` (the input row as a struct), ``weight``, ``before`` (the total weight of preceding rows),
    ``rank`` (the zero-based row number) and ``total`` (the total weight of all rows). Nulls sort first. Ties are
    ordered by weight, and every row gets a unique rank.

    Rows are range-partitioned once and checkpointed to fix the partitioning, because range bounds are sampled.
    Only the per-partition totals are moved to a single partition and broadcast.
    """
    sort_key = struct(*order_by, weight.alias("weight"))
    partitioned = df.select(
        struct("*").alias("row"),
        sort_key.alias("place"),
        weight.cast("long").alias("weight"),
    )
    partitioned = materialize(
        partitioned.repartitionByRange("place").withColumn("part", spark_partition_id())
    )

    partition_totals = partitioned.groupBy("part").agg(
        F.sum("weight").alias("weight"), count("*").alias("n_rows")
    )
    running_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    global_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = partition_totals.select(
        "part",
        (F.sum("weight").over(running_window) - col("weight")).alias("weight_before"),
        (F.sum("n_rows").over(running_window) - col("n_rows")).alias("rows_before"),
        F.sum("weight").over(global_window).alias("total"),
    )
    partition_window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(partition_offsets), "part").select(
        "row",
        "weight",
        (
            col("weight_before")
            + F.sum("weight").over(partition_window)
            - col("weight")
        ).alias("before"),
        (col("rows_before") + row_number().over(partition_window) - 1).alias("rank"),
        "total",
    )
