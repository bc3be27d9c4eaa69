"""Find symbols with correlated returns or similar price charts."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from barloom.functions.columns import all_positive, all_not_null
from barloom.functions.prices import clip
from barloom.kernels.correlation import match_stored_tiles, verify_pairs
from barloom.kernels.neighbors import assign_cells, make_cell_searcher
from barloom.kernels.sketches import SKETCH_BITS, make_sketch_matcher, sketch_windows
from barloom.operators.components import connected_components
from barloom.operators.skew import MAX_TASKS, top_n_rows, join_side_table
from barloom.operators.versions import daily_returns, daily_series
from barloom.schema import BAR_KEY
from barloom.session import materialize, new_scratch_dir
from barloom.sources.filesystem import FileSystem

# Approximate limits on the number of symbols and (symbol, day) cells per tile.
MAX_TILE_SYMBOLS = 4_096
MAX_TILE_CELLS = 4_000_000

# Each nearest-neighbor query probes this many cells. The number of pivots is capped to bound the data
# sent to every task: the pivots themselves and one row of counts per cell.
PROBED_CELLS = 16
MAX_PIVOTS = 32_768
MAX_SHARD_ROWS = 20_000

# LSH bands are sized to leave about this many unrelated symbols per bucket. A pair is assumed to get one
# independent chance to collide for each non-overlapping window that fits into the default ``min_days``.
BUCKET_SYMBOLS = 128
SHARED_WINDOWS = 2

# Longer bands need more copies of each sketch, so the shuffle key uses only this many bits of a band. Each task
# splits its bucket on the remaining bits, repeating until this fraction of true pairs collides at least once.
MAX_SHUFFLED_BITS = 6
SPLIT_RECALL = 0.9
MAX_TILE_SKETCHES = 262_144

_PAIRS_SCHEMA = "symbol_a string, symbol_b string"
_CORRELATIONS_SCHEMA = f"{_PAIRS_SCHEMA}, n_days long, correlation double"


def _build_return_histories(daily: DataFrame, min_days: int) -> DataFrame:
    """Return (symbol, days, values) for symbols with at least ``min_days`` daily returns and nonzero variance."""
    dated_return = struct(unix_date("trade_date").alias("day"), "daily_return")
    return materialize(
        daily_returns(daily)
        .groupBy("symbol")
        .agg(collect_list(dated_return).alias("history"))
        .select(
            "symbol",
            col("history.day").alias("days"),
            col("history.daily_return").alias("values"),
        )
        .where((size("days") >= min_days) & (array_min("values") < array_max("values")))
    )


def _tile_id(symbol: str, n_tiles: int) -> Column:
    return pmod(xxhash64(symbol), lit(n_tiles))


def _write_tiles(histories: DataFrame) -> tuple[str, int]:
    """Write the histories as hash-partitioned tiles of bounded size. Return the directory and the tile count."""
    spark = histories.sparkSession
    n_symbols, n_days = histories.agg(count("*"), F.max(size("days"))).first()
    symbols_per_tile = max(1, min(MAX_TILE_SYMBOLS, MAX_TILE_CELLS // (n_days or 1)))
    n_tiles = max(
        math.ceil(n_symbols / symbols_per_tile),
        math.isqrt(2 * spark.sparkContext.defaultParallelism),
    )
    tile_dir = new_scratch_dir(spark, "tiles")
    tile_id = _tile_id("symbol", n_tiles)
    histories.withColumn("tile", tile_id).repartition("tile").write.parquet(
        tile_dir, partitionBy="tile"
    )
    return tile_dir, n_tiles


def _correlation_join(
    daily: DataFrame, min_days: int, threshold: float, links_only: bool
) -> DataFrame:
    """Run an exact similarity join on Pearson correlation using blocked matrix multiplication.

    Each pair overlaps on different days, and one outlier on a day the other symbol lacks changes the result, so
    per-symbol signatures cannot safely prune pairs. Symbols are instead hashed into tiles of bounded size, which
    are shuffled and written once. Each task reads and multiplies pairs of tiles and emits only the matches.
    """
    spark = daily.sparkSession
    tile_dir, _ = _write_tiles(_build_return_histories(daily, min_days))
    fs = FileSystem(spark, tile_dir)
    tile_ids = [name.removeprefix("tile=") for name in fs.entries(tile_dir)]
    n_pairs = len(tile_ids) * (len(tile_ids) + 1) // 2
    tile_array = lit(tile_ids).cast("array<string>")
    high = floor((sqrt(8 * col("id") + 1) - 1) / 2)
    low = col("id") - (high * (high + 1) / 2).cast("long")
    tile_pairs = spark.range(n_pairs, numPartitions=min(max(n_pairs, 1), MAX_TASKS))
    tile_pairs = tile_pairs.select(
        array_distinct(array(tile_array[low], tile_array[high])).alias("tiles")
    )
    match_tiles = partial(
        match_stored_tiles, fs.uri(tile_dir), min_days, threshold, links_only
    )
    return tile_pairs.mapInArrow(
        match_tiles, _PAIRS_SCHEMA if links_only else _CORRELATIONS_SCHEMA
    )


def _candidate_pairs(
    histories: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Return pairs whose sketches for some window share an LSH band and are close in Hamming distance.

    Skewed buckets are split into tiles. A pair is emitted once for every bucket in which it is found.
    """
    p_flip = math.acos(threshold) / math.pi
    key_bits = max(2, (histories.count() // BUCKET_SYMBOLS).bit_length())
    band_bits = min(key_bits, MAX_SHUFFLED_BITS)
    split_bits = key_bits - band_bits
    p_separated = 1 - (1 - p_flip) ** split_bits
    n_splits = math.ceil(math.log(1 - SPLIT_RECALL, p_separated)) if p_separated else 1
    p_collision = (1 - p_flip) ** band_bits * (1 - p_separated**n_splits)
    n_bands = math.ceil(-math.log(1 - recall) / (SHARED_WINDOWS * p_collision))
    sketches_per_tile = min(MAX_TILE_SYMBOLS << split_bits, MAX_TILE_SKETCHES)
    max_hamming_distance = math.ceil(
        SKETCH_BITS * p_flip + 3 * math.sqrt(SKETCH_BITS * p_flip * (1 - p_flip))
    )

    sketch_schema = "symbol string, window long, sketch array<long>, bands array<long>"
    sketches = materialize(
        histories.mapInArrow(partial(sketch_windows, n_bands, band_bits), sketch_schema)
    )
    entries = sketches.select(
        "symbol", "sketch", "window", posexplode("bands").alias("band", "key")
    )
    bucket_keys = ["window", "band", "key"]
    tile_counts = entries.groupBy(bucket_keys).agg(
        ceil(count("*") / sketches_per_tile).alias("n_tiles")
    )
    return (
        join_side_table(
            entries, tile_counts.where(col("n_tiles") > 1), bucket_keys, "left"
        )
        .fillna({"n_tiles": 1})
        .withColumn("tile", pmod(xxhash64("symbol"), "n_tiles"))
        .withColumn("partner", explode(sequence(lit(0), col("n_tiles") - 1)))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .groupBy(*bucket_keys, "low", "high")
        .applyInArrow(
            make_sketch_matcher(max_hamming_distance, n_splits, split_bits),
            _PAIRS_SCHEMA,
        )
    )


def approx_correlated_symbols(
    daily: DataFrame, min_days: int = 120, threshold: float = 0.8, recall: float = 0.99
) -> DataFrame:
    """Approximate ``correlated_symbols`` with locality-sensitive hashing (LSH), verifying each result exactly.

    Histories are sketched per window, so a pair is found from its overlapping months regardless of either
    symbol's returns in other months. The hashing is tuned to find a pair exactly at the threshold with
    probability ``recall``, and is seeded, so results are deterministic.

    Candidates are shuffled as symbol pairs only. The verifying task reads both histories from the stored tiles.
    """
    histories = _build_return_histories(daily, min_days)
    tile_dir, n_tiles = _write_tiles(histories)
    verified = (
        _candidate_pairs(histories, threshold, recall)
        .withColumns(
            {f"tile_{side}": _tile_id(f"symbol_{side}", n_tiles) for side in "ab"}
        )
        .withColumn(
            "tiles", least("tile_a", "tile_b") * n_tiles + greatest("tile_a", "tile_b")
        )
        .repartition("tiles")
        .distinct()
        .sortWithinPartitions("tiles", "tile_a")
        .mapInArrow(
            partial(
                verify_pairs, FileSystem(daily.sparkSession, tile_dir).uri(tile_dir)
            ),
            _CORRELATIONS_SCHEMA,
        )
    )
    correlation = col("correlation")
    is_match = (
        (col("n_days") >= min_days) & (correlation >= threshold) & ~isnan(correlation)
    )
    return verified.where(is_match).withColumn("correlation", clip(correlation, 1.0))


def correlated_symbols(
    daily: DataFrame, min_days: int = 120, threshold: float = 0.8
) -> DataFrame:
    """Return pairs whose daily returns correlate at ``threshold`` or above over at least ``min_days`` common days."""
    return _correlation_join(daily, min_days, threshold, links_only=False)


def group_correlated_symbols(
    daily: DataFrame, min_days: int = 120, threshold: float = 0.8
) -> DataFrame:
    """Group symbols into connected components of ``correlated_symbols``, each identified by its smallest symbol."""
    edges = _correlation_join(daily, min_days, threshold, links_only=True)
    components = connected_components(edges, "symbol_a", "symbol_b").toDF(
        "symbol", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    symbols = (
        daily.where(all_not_null(*BAR_KEY) & all_positive("close"))
        .select("symbol")
        .distinct()
    )
    grouped = symbols.join(components, "symbol", "left").withColumn(
        "group_id", coalesce("group_id", "symbol")
    )
    with_sizes = join_side_table(grouped, group_sizes, ["group_id"], "left")
    return with_sizes.select(
        "symbol", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )


def recent_chart_vectors(daily: DataFrame, length: int) -> DataFrame:
    """Return (symbol, vector) with the z-scores of the last ``length`` closes, skipping short or flat histories."""
    recency_rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("trade_date"))
    )
    standardized = transform(
        "closes", lambda close: (close - col("mean")) / col("spread")
    )
    return (
        daily_series(daily)
        .frame()
        .withColumn("age", recency_rank)
        .where(col("age") <= length)
        .groupBy("symbol")
        .agg(
            sort_array(collect_list(struct("trade_date", "close")))["close"].alias(
                "closes"
            ),
            avg("close").alias("mean"),
            stddev_pop("close").alias("spread"),
        )
        .where((size("closes") == length) & (col("spread") > 0))
        .select("symbol", standardized.alias("vector"))
    )


def _shard_skewed_cells(cell_rows: DataFrame) -> DataFrame:
    """Shard skewed cells to bound the rows per task while pairing each query with each cell member exactly once."""
    is_member = col("is_member")

    def shard_count(condition: Column) -> Column:
        return greatest(ceil(count_if(condition) / MAX_SHARD_ROWS), lit(1))

    def assign_shards(is_sharded: Column, count_col: str) -> Column:
        hashed_shard = array(pmod(xxhash64("symbol"), col(count_col)))
        return explode(
            when(is_sharded, hashed_shard).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    shard_counts = cell_rows.groupBy("cell").agg(
        shard_count(is_member).alias("member_shards"),
        shard_count(~is_member).alias("seeker_shards"),
    )
    return (
        cell_rows.join(broadcast(shard_counts), "cell")
        .withColumn("member_shard", assign_shards(is_member, "member_shards"))
        .withColumn("seeker_shard", assign_shards(~is_member, "seeker_shards"))
    )


def approx_nearest_neighbors(vectors: DataFrame, places: int) -> DataFrame:
    """Return the ``places`` approximate nearest neighbors of each (symbol, vector), with exact distances.

    Random pivots partition the space into Voronoi cells, which are smaller where the data is dense. Each symbol
    probes only the cells of its nearest pivots, so cost grows as n ** 1.5 rather than n ** 2. Among duplicate
    vectors only the first few by symbol can rank as neighbors, so only those are indexed as cell members.
    """
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("symbol"))
    n_probes = max(PROBED_CELLS, places + 1)
    vectors = materialize(vectors)
    n_pivots = min(max(math.isqrt(vectors.count() * n_probes), n_probes), MAX_PIVOTS)
    distinct_vectors = vectors.withColumn("twin_rank", duplicate_rank).where(
        col("twin_rank") == 1
    )
    pivots = top_n_rows(distinct_vectors, n_pivots, xxhash64("symbol")).toArrow()

    cell_fields = [
        StructField("home", IntegerType()),
        StructField("cells", ArrayType(IntegerType())),
    ]
    assigned = materialize(
        vectors.mapInArrow(
            partial(assign_cells, pivots, n_probes),
            StructType([*vectors.schema, *cell_fields]),
        )
    )
    queries = assigned.withColumn("cell", explode("cells")).withColumn(
        "is_member", lit(False)
    )
    members = assigned.withColumns(
        {"cell": col("home"), "is_member": lit(True), "twin_rank": duplicate_rank}
    )
    cell_rows = queries.unionByName(
        members.where(col("twin_rank") <= places + 1).drop("twin_rank")
    )
    neighbor_rank = row_number().over(
        Window.partitionBy("symbol").orderBy("distance", "neighbor")
    )
    return (
        _shard_skewed_cells(cell_rows.drop("home", "cells"))
        .groupBy("cell", "member_shard", "seeker_shard")
        .applyInArrow(
            make_cell_searcher(places + 1),
            "symbol string, neighbor string, distance double",
        )
        .where(col("symbol") != col("neighbor"))
        .select("symbol", neighbor_rank.alias("place"), "neighbor", "distance")
        .where(col("place") <= places)
    )


def find_similar_charts(
    daily: DataFrame, places: int = 5, length: int = 60
) -> DataFrame:
    """For each symbol, find the other symbols whose recent price charts are most similar in shape."""
    return approx_nearest_neighbors(recent_chart_vectors(daily, length), places)
