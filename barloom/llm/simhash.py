"""Group near-duplicates by SimHash, using exact pairwise comparison of fingerprint tiles.

A tile holds distinct fingerprints with the same popcount. The Hamming distance between two fingerprints is at
least the difference in their popcounts, so tile pairs whose popcounts differ by more than the radius are pruned.

Pruning alone is still quadratic, so tiles are also partitioned into LSH buckets. When split into radius + k
blocks, two fingerprints within the radius match on k whole blocks (Manku, Jain and Das Sarma, 2007), so each
combination of k blocks hashes a fingerprint to one bucket. The bucket count grows with the corpus, and k rises
above 1 when a single block has too few values to fill the buckets. Neither optimization loses a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    nullif,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from barloom.llm.kernels.fingerprints import (
    compute_simhashes,
    lane_masks,
    spanning_links,
)
from barloom.llm.rows import MAX_ID, id_or_max
from barloom.operators.components import connected_components
from barloom.operators.skew import join_side_table
from barloom.session import materialize

BUCKET_ROWS = 16_384
TILE_ROWS = 2_048
_NODE_TYPE = "struct<first_id:long,fingerprint:long>"


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of a text as a signed long.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle is treated as one
    shingle. Null text or text with no words hashes to zero.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(compute_simhashes(texts, shingle_words))

    return fingerprint(text)


def _lsh_buckets(fingerprint: Column, radius: int, buckets_per_mask: int) -> Column:
    keys = (
        xxhash64(fingerprint.bitwiseAND(mask))
        for mask in lane_masks(radius, buckets_per_mask)
    )
    return array(
        *(
            pmod(key, lit(buckets_per_mask)) + i * buckets_per_mask
            for i, key in enumerate(keys)
        )
    )


def _tile_pairs(tile_counts: DataFrame, radius: int) -> DataFrame:
    """Return the keys of each unordered pair of tiles in a bucket whose popcounts differ by at most ``radius``."""
    popcount = col("ones")
    tile_index = col("piece")
    candidates = tile_counts.withColumn(
        "other_ones", explode(sequence(popcount, popcount + radius))
    )
    pairs = candidates.join(
        tile_counts.toDF("lane", "other_ones", "other_pieces"), ["lane", "other_ones"]
    )
    pairs = pairs.withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))
    min_other_index = when(popcount == col("other_ones"), tile_index).otherwise(0)
    pairs = pairs.withColumn(
        "other_piece", explode(sequence(min_other_index, col("other_pieces") - 1))
    )
    return pairs.select(
        array("lane", "ones", "piece").alias("tile"),
        array("lane", "other_ones", "other_piece").alias("other_tile"),
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["nodes"], batch["other_nodes"]):
            nodes = pa.concat_arrays([left.values, right.values])
            fingerprints = nodes.field("fingerprint").to_numpy().view(np.uint64)
            src, dst = spanning_links(
                fingerprints[: len(left)], fingerprints[len(left) :], radius
            )
            if (is_distinct := fingerprints[src] != fingerprints[dst]).any():
                yield pa.record_batch(
                    {
                        "one": nodes.take(src[is_distinct]),
                        "other": nodes.take(dst[is_distinct]),
                    }
                )


def _build_edges(
    nodes: DataFrame, radius: int, bucket_rows: int, tile_rows: int
) -> DataFrame:
    """Build edges connecting all nodes within the Hamming radius. Larger buckets are split into more tiles."""
    fingerprint = col("node.fingerprint")
    buckets = _lsh_buckets(fingerprint, radius, nodes.count() // bucket_rows + 1)
    bucketed = nodes.select(
        "node", explode(buckets).alias("lane"), bit_count(fingerprint).alias("ones")
    )
    tile_counts = materialize(
        bucketed.groupBy("lane", "ones").agg(
            ceil(count("*") / tile_rows).alias("pieces")
        )
    )
    tile = array("lane", "ones", pmod(F.hash(fingerprint), "pieces")).alias("tile")
    tiles = (
        join_side_table(bucketed, tile_counts, ["lane", "ones"])
        .groupBy(tile)
        .agg(collect_list("node").alias("nodes"))
    )
    pairs = _tile_pairs(tile_counts, radius).join(tiles.hint("merge"), "tile")
    pairs = pairs.join(
        tiles.toDF("other_tile", "other_nodes").hint("merge"), "other_tile"
    )
    pairs = pairs.select(
        *(col(name).cast(f"array<{_NODE_TYPE}>") for name in ("nodes", "other_nodes"))
    )
    return pairs.mapInArrow(
        partial(_compare_tiles, radius), f"one {_NODE_TYPE}, other {_NODE_TYPE}"
    )


def group_fingerprints(
    df: DataFrame,
    radius: int = 3,
    bucket_rows: int = BUCKET_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``root`` to a narrow DataFrame with ``doc_id`` and ``fingerprint`` columns.

    ``root`` is the (first_id, fingerprint) of the smallest id in the row's connected component, with null ids
    treated as ``MAX_ID``. Identical fingerprints are collapsed into one node before comparison.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must lie between 0 and 63")
    df, doc_id = materialize(df), id_or_max()
    node = struct(F.min(doc_id).alias("first_id"), "fingerprint").cast(_NODE_TYPE)
    nodes = materialize(
        df.groupBy("fingerprint").agg(node.alias("node"), count("*").alias("copies"))
    )
    components = connected_components(
        _build_edges(nodes, radius, bucket_rows, tile_rows), "one", "other"
    )
    duplicates = nodes.where(col("copies") > 1).select(
        "node", col("node").alias("root")
    )
    roots = (
        components.unionByName(duplicates)
        .groupBy("node.fingerprint")
        .agg(F.min("root").alias("root"))
    )
    default_root = struct(doc_id.alias("first_id"), "fingerprint")
    return join_side_table(df, roots, ["fingerprint"], "left").withColumn(
        "root", coalesce("root", default_root)
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs``, dropping all other columns.

    Fingerprints within Hamming distance ``radius`` are connected, and component_id is the smallest doc_id in the
    connected component. Texts are hashed in full; null and empty texts share fingerprint zero. Duplicate rows are
    preserved, a component with only null ids has a null component_id, and empty input returns no rows.
    """
    grouped = group_fingerprints(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
        radius,
    )
    return grouped.select(
        "doc_id",
        "fingerprint",
        nullif("root.first_id", lit(MAX_ID)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all its columns.

    The row with the smallest doc_id is kept, with nulls last. Ties are broken by a hash of the row.
    """
    row_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")
    hashed = docs.select(
        "doc_id", row_key, simhash("text", shingle_words).alias("fingerprint")
    )
    is_first = col("doc_id").eqNullSafe(nullif("root.first_id", lit(MAX_ID)))
    members = materialize(
        group_fingerprints(hashed, radius).select(
            "identity", "root", is_first.alias("is_first")
        )
    )
    candidates = members.where("is_first")
    tied_roots = (
        candidates.groupBy("root").count().where(col("count") > 1).select("root")
    )
    tied_keys = materialize(
        join_side_table(candidates, tied_roots, ["root"])
        .select("identity", "root")
        .distinct()
    )

    rows = docs.select(row_key, struct("*").alias("row"))
    excluded_keys = (
        members.where(~col("is_first"))
        .select("identity")
        .union(tied_keys.select("identity"))
    )
    result = join_side_table(rows, excluded_keys, ["identity"], "anti").select("row")
    if not tied_keys.isEmpty():
        tied_groups = join_side_table(rows, tied_keys, ["identity"]).groupBy("root")
        result = result.union(
            tied_groups.agg(
                min_by("row", xxhash64(to_json("row"))).alias("row")
            ).select("row")
        )
    return result.select("row.*")
