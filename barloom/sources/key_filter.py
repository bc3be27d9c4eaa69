"""Filter rows of Parquet files by a key set of any size while avoiding a shuffle of the full rows."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    try_element_at,
)

from barloom.functions.columns import bitmap_bit_mask, bitmap_word_index
from barloom.operators import skew
from barloom.session import materialize

SOURCE_FILE_COLUMN = "_source_file"
SOURCE_ROW_COLUMN = "_source_row"

# Each bitmap block covers 4,096 rows of a file and takes at most about 1 KB.
MAX_BROADCAST_BLOCKS = 200_000

_NUMBER = "_file_number"
_BLOCK = "_row_block"
_WORD = "_row_word"
_MASKS = "_row_masks"

KeyFilter = Callable[[DataFrame, bool], DataFrame]


def with_row_positions(scan: DataFrame) -> DataFrame:
    """Add each row's file path (``SOURCE_FILE_COLUMN``) and its index in that file (``SOURCE_ROW_COLUMN``)."""
    return scan.withColumns(
        {
            SOURCE_FILE_COLUMN: col("_metadata.file_path"),
            SOURCE_ROW_COLUMN: col("_metadata.row_index"),
        }
    )


def build_key_filter(
    stored_rows: DataFrame, lookup_keys: DataFrame, max_key_count: float = math.inf
) -> KeyFilter:
    """Build a function that semi-joins or anti-joins rows from ``with_row_positions`` against ``lookup_keys``.

    ``stored_rows`` must include every matching row that will be passed to the function. A small key set, judged
    by a count or by the caller's upper bound ``max_key_count``, is broadcast. A large one is joined with only the
    key columns, and the matching row positions are broadcast as bitmaps. Full rows are shuffled, by block, only
    if the bitmaps are also too large to broadcast.
    """
    key_columns = lookup_keys.columns
    if max_key_count > skew.MAX_BROADCAST_ROWS:
        lookup_keys = materialize(lookup_keys.distinct())
        max_key_count = lookup_keys.count()
    if max_key_count <= skew.MAX_BROADCAST_ROWS:
        return lambda df, keep_matches: df.join(
            broadcast(lookup_keys), key_columns, "semi" if keep_matches else "anti"
        )

    file_ids = (
        stored_rows.select(SOURCE_FILE_COLUMN)
        .distinct()
        .withColumn(_NUMBER, monotonically_increasing_id())
    )
    file_ids = broadcast(materialize(file_ids))
    # Use an inner join: Spark would push a semi join below the file ID join and shuffle a full path with every key.
    bitmap_blocks = materialize(
        stored_rows.join(file_ids, SOURCE_FILE_COLUMN)
        .select(*key_columns, _NUMBER, SOURCE_ROW_COLUMN)
        .join(lookup_keys, key_columns)
        .groupBy(_NUMBER, bitmap_word_index(SOURCE_ROW_COLUMN).alias(_WORD))
        .agg(bit_or(bitmap_bit_mask(SOURCE_ROW_COLUMN)).alias(_MASKS))
        .groupBy(_NUMBER, bitmap_word_index(_WORD).alias(_BLOCK))
        .agg(map_from_entries(collect_list(struct(_WORD, _MASKS))).alias(_MASKS))
        .join(file_ids, _NUMBER)
        .drop(_NUMBER)
    )
    if bitmap_blocks.count() <= MAX_BROADCAST_BLOCKS:
        bitmap_blocks = broadcast(bitmap_blocks)
    is_match = (
        coalesce(
            try_element_at(_MASKS, bitmap_word_index(SOURCE_ROW_COLUMN)), lit(0)
        ).bitwiseAND(bitmap_bit_mask(SOURCE_ROW_COLUMN))
        != 0
    )

    def filter_by_bitmap(df: DataFrame, keep_matches: bool) -> DataFrame:
        joined = df.withColumn(
            _BLOCK, bitmap_word_index(bitmap_word_index(SOURCE_ROW_COLUMN))
        ).join(bitmap_blocks, [SOURCE_FILE_COLUMN, _BLOCK], "left")
        return joined.where(is_match == keep_matches).drop(_BLOCK, _MASKS)

    return filter_by_bitmap
