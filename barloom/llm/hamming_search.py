"""Exact top-k search over binary codes.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard
and searches it for one block of queries, and the per-shard results are merged. Candidates are verified within
the task, so only the top-k results are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from barloom.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    ragged_indices,
)
from barloom.llm.kernels.multi_index import MultiIndex
from barloom.llm.staging import stage

SHARD_ROWS = 1 << 20
BLOCK_QUERIES = 1 << 14
MIN_SHARDS = 2

_NEIGHBORS_SCHEMA = "query_id long, query_code binary, neighbor_id long, distance long"


def binary_quantize(vector: Column | str) -> Column:
    """Quantize a vector to one bit per component (1 if positive), packed into bytes.

    Null and NaN components map to 0, and a null vector maps to an empty code. The fraction of differing bits
    estimates the angle between two centred vectors.
    """

    @arrow_udf("binary")
    def pack_sign_bits(vectors: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(vectors).fill_null(0).to_numpy()
        offsets, (row, position) = sizes_to_offsets(-(-sizes // 8)), ragged_indices(
            sizes
        )
        bits = np.zeros(8 * offsets[-1], bool)
        bits[8 * offsets[row] + position] = (
            vectors.flatten().fill_null(0).to_numpy() > 0
        )
        return binary_array(np.packbits(bits), offsets)

    return pack_sign_bits(vector)


def _codes_to_matrix(codes: pa.Array) -> np.ndarray:
    return flatten_bytes(codes)[0].reshape(len(codes), -1)


def _search_shard(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """Find each query's k nearest neighbors in one shard. Duplicate query codes are searched only once."""
    query_idx = distance = neighbor_idx = np.empty(0, np.int64)
    if len(queries) and len(rows):
        rows = rows.sort_by("id")
        codes = queries["code"].combine_chunks().dictionary_encode()
        top_k = MultiIndex(_codes_to_matrix(rows["code"].combine_chunks()), k).search(
            _codes_to_matrix(codes.dictionary)
        )
        n_neighbors = min(k, len(rows))
        query_idx, rank = ragged_indices(np.full(len(queries), n_neighbors))
        _, distance, neighbor_idx = top_k[
            :, codes.indices.to_numpy()[query_idx] * n_neighbors + rank
        ]
    query_rows = (
        queries.select(["id", "code"])
        .take(query_idx)
        .rename_columns(["query_id", "query_code"])
    )
    return query_rows.append_column(
        "neighbor_id", rows["id"].take(neighbor_idx)
    ).append_column("distance", [distance.copy()])


def _stage_valid_codes(codes: DataFrame) -> DataFrame:
    valid_codes = codes.where(col("id").isNotNull() & (length("code") > 0))
    return stage(valid_codes.select(col("id").cast("long"), "code").distinct(), "codes")


def _partition_and_replicate(
    codes: DataFrame,
    partition_column: str,
    n_partitions: int,
    replica_column: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition, and replicate it for every partition of the other side."""
    partition_id = (
        pmod(xxhash64("id", "code"), lit(n_partitions))
        .cast("int")
        .alias(partition_column)
    )
    replica_id = explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_column)
    return codes.select(
        "id", "code", length("code").alias("n_bytes"), partition_id, replica_id
    )


def nearest_codes(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return (query_id, rank, neighbor_id, distance) for each query's ``k`` nearest rows by Hamming distance.

    Both inputs need an ``id`` and a binary ``code``; other columns are ignored. Ranks start at 1 and ties are
    broken by the smaller id. Self-matches are included. Only codes of equal length are compared, so a query gets
    fewer than ``k`` neighbors if there are too few such rows. Rows with a null id or a null or empty code are
    dropped from both inputs, duplicate rows count once, and an empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _stage_valid_codes(queries)
    rows = _stage_valid_codes(rows)
    n_shards = max(-(-rows.count() // shard_rows), MIN_SHARDS)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        -(-queries.count() // block_queries), -(-2 * parallelism // n_shards)
    )

    group_keys = ["n_bytes", "shard", "block"]
    grouped_queries = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy(group_keys)
    grouped_rows = _partition_and_replicate(
        rows, "shard", n_shards, "block", n_blocks
    ).groupBy(group_keys)
    shard_results = grouped_queries.cogroup(grouped_rows).applyInArrow(
        lambda left, right: _search_shard(k, left, right), _NEIGHBORS_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_code").orderBy("distance", "neighbor_id")
    )
    ranked = shard_results.withColumn("rank", rank).where(col("rank") <= k)
    return ranked.select("query_id", "rank", "neighbor_id", col("distance").cast("int"))
