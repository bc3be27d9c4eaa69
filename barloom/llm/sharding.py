"""Partition a corpus into contiguous shards of roughly equal byte size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
)

from barloom.llm.prefix_sums import prefix_sums
from barloom.llm.rows import unpack_row


def stored_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of a text (0 if null), plus one byte for a separator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (the zero-based, gapless row number within the shard).

    Rows are sorted by ``order_by`` and split at evenly spaced cumulative byte offsets. Each row is assigned by its
    midpoint, so a shard deviates from its target size by at most the largest row. Identical texts are not
    co-located, so a large group of duplicates cannot skew the shards. ``size`` defaults to ``stored_size()`` and
    must be positive.

    Null keys sort first. Duplicate rows each get a slot. A row larger than the target size can leave shards empty,
    and empty input returns no rows. Existing columns with the same names as the added ones are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    ranked = prefix_sums(docs, order_by, stored_size() if size is None else size)
    twice_midpoint = (2 * col("before") + col("weight")).cast("decimal(20,0)")
    shard = call_function("div", twice_midpoint * n_shards, 2 * col("total"))
    ranked = ranked.withColumn("shard", shard.cast("int"))
    first_ranks = ranked.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    new_columns = {
        "size": col("weight"),
        "shard": col("shard"),
        "slot": col("rank") - col("first_rank"),
    }
    return unpack_row(ranked.join(broadcast(first_ranks), "shard"), new_columns)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``shard=N`` Parquet partitions whose file names follow slot order. ``output_dir`` must not exist."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
