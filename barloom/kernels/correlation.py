"""Pearson correlation over overlapping days, for all symbol pairs across two tiles or for given pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector

from barloom.kernels.files import resolve_filesystem
from barloom.kernels.vectors import pivot_by_day, chunk_slices, distinct_days

# Below this ratio of variance to mean square, the one-pass formula loses too much precision to cancellation.
CANCELLATION_THRESHOLD = 1e-4

# Temporary array elements that the two-pass formula needs per pair per day.
CELLS_PER_DAY = 8

# Tiles are multiplied in blocks of this many symbols per side, so intermediate matrices do not grow with tile size.
BLOCK_SYMBOLS = 256


class _ReturnsBlock(NamedTuple):
    """A block of return series: symbol ranks, median-centred returns, a zero-filled copy and a non-NaN mask."""

    ranks: np.ndarray
    returns: np.ndarray
    filled: np.ndarray
    present: np.ndarray


def _two_pass_correlation(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping day count and correlation per row. The correlation is NaN if a series is constant."""
    is_common = ~np.isnan(x + y)
    n_days = is_common.sum(axis=1)
    first_common_idx = is_common.argmax(axis=1, keepdims=True)

    def demean(values: np.ndarray) -> np.ndarray:
        shifted = np.where(
            is_common, values - np.take_along_axis(values, first_common_idx, axis=1), 0
        )
        return (shifted - (shifted.sum(axis=1) / n_days)[:, None]) * is_common

    with np.errstate(divide="ignore", invalid="ignore"):
        x, y = demean(x), demean(y)
        return n_days, (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )


def _blocks(
    tile: pa.Table, symbols: pa.Array, days: np.ndarray
) -> Iterator[_ReturnsBlock]:
    """Split a tile into blocks ordered by rank, the index of each series in the sorted ``symbols``."""
    ranks = pc.index_in(tile["symbol"], symbols).to_numpy()
    for row_indices in np.split(
        np.argsort(ranks), range(BLOCK_SYMBOLS, len(ranks), BLOCK_SYMBOLS)
    ):
        returns = pivot_by_day(tile.take(row_indices), days)
        returns -= np.nanmedian(returns, axis=1, keepdims=True)
        yield _ReturnsBlock(
            ranks[row_indices],
            returns,
            np.nan_to_num(returns),
            (~np.isnan(returns)).astype(float),
        )


def _find_correlated_pairs(
    left: _ReturnsBlock, right: _ReturnsBlock, min_days: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return (lower rank, higher rank, day count, correlation) for pairs meeting ``min_days`` and ``threshold``.

    Missing days are zero-filled, so each sum over a pair's overlapping days is one entry of a matrix product.
    """
    x = left.filled
    mask_x = left.present
    y = right.filled.T
    mask_y = right.present.T
    n = mask_x @ mask_y
    sum_x = x @ mask_y
    sum_y = mask_x @ y
    square_x = n * ((x * x) @ mask_y)
    square_y = n * (mask_x @ (y * y))
    var_x = square_x - sum_x**2
    var_y = square_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (n * (x @ y) - sum_x * sum_y) / np.sqrt(var_x * var_y)
    is_candidate = np.triu(n >= min_days, 1) if left is right else n >= min_days
    is_unstable = (var_x < CANCELLATION_THRESHOLD * square_x) | (
        var_y < CANCELLATION_THRESHOLD * square_y
    )
    unstable_pairs = np.argwhere(is_unstable & is_candidate)
    for i, j in (
        unstable_pairs[chunk].T
        for chunk in chunk_slices(len(unstable_pairs), CELLS_PER_DAY * x.shape[1])
    ):
        correlation[i, j] = _two_pass_correlation(left.returns[i], right.returns[j])[1]
    i, j = np.nonzero(is_candidate & (correlation >= threshold))
    a, b = np.sort([left.ranks[i], right.ranks[j]], axis=0)
    return a, b, n[i, j].astype(np.int64), np.minimum(correlation[i, j], 1.0)


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges (a, b) into the union-find ``roots``, mapping each node to the smallest node in its component."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _match_tiles(
    tiles: list[pa.Table], min_days: int, threshold: float, links_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield correlated pairs block by block, since two tiles can produce millions of matches."""
    symbols = pa.concat_tables(tiles)["symbol"].combine_chunks().sort()
    days = np.unique(np.concatenate([distinct_days(tile) for tile in tiles]))
    right_blocks = list(_blocks(tiles[-1], symbols, days))
    if len(tiles) == 1:
        block_pairs = combinations_with_replacement(right_blocks, 2)
    else:
        block_pairs = (
            (left, right)
            for left in _blocks(tiles[0], symbols, days)
            for right in right_blocks
        )

    def build_pair_batch(
        a: np.ndarray, b: np.ndarray, **extra_cols: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"symbol_a": symbols.take(a), "symbol_b": symbols.take(b), **extra_cols}
        )

    roots = np.arange(len(symbols))
    for left, right in block_pairs:
        a, b, n_days, correlation = _find_correlated_pairs(
            left, right, min_days, threshold
        )
        if links_only:
            roots = _merge_components(roots, a, b)
        elif len(a):
            yield build_pair_batch(a, b, n_days=n_days, correlation=correlation)
    if links_only:
        non_root_nodes = np.flatnonzero(roots != np.arange(len(symbols)))
        yield build_pair_batch(roots[non_root_nodes], non_root_nodes)


def _read_tile(folder_uri: str, number: int | str) -> pa.Table:
    """Read a tile in small batches on a single thread, since each Arrow thread would retain the memory it used."""
    filesystem, root = resolve_filesystem(folder_uri)
    batches = []
    for info in filesystem.get_file_info(FileSelector(f"{root}/tile={number}")):
        if info.extension == "parquet":
            with pq.ParquetFile(
                info.path, filesystem=filesystem, pre_buffer=False
            ) as file:
                batches += file.iter_batches(BLOCK_SYMBOLS, use_threads=False)
    return pa.Table.from_batches(batches).combine_chunks()


def match_stored_tiles(
    folder_uri: str,
    min_days: int,
    threshold: float,
    links_only: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each row, read its one or two ``tiles`` of (symbol, days, values) and yield their correlated pairs.

    With ``links_only``, yield only enough edges to preserve the connected components: at most one per symbol.
    """
    for batch in batches:
        for tile_ids in batch["tiles"].to_pylist():
            tiles = [_read_tile(folder_uri, tile_id) for tile_id in tile_ids]
            yield from _match_tiles(tiles, min_days, threshold, links_only)
            tiles.clear()
            pa.default_memory_pool().release_unused()


def verify_pairs(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the overlapping day count and correlation of each (symbol_a, tile_a, symbol_b, tile_b) row.

    Only the last two tiles read from storage are cached, so input rows should be grouped by tile pair.
    """
    read_cached_tile = lru_cache(2)(partial(_read_tile, folder_uri))
    for batch in batches:
        tile_ids = np.stack([batch[f"tile_{side}"].to_numpy() for side in "ab"], axis=1)
        group_starts = np.flatnonzero(
            np.diff(tile_ids, axis=0, prepend=-1).any(axis=1)
        ).tolist()
        for start, stop in zip(group_starts, [*group_starts[1:], batch.num_rows]):
            tiles = [read_cached_tile(tile_id) for tile_id in tile_ids[start].tolist()]
            row_indices = [
                pc.index_in(batch[f"symbol_{side}"][start:stop], tile["symbol"])
                for side, tile in zip("ab", tiles)
            ]
            days = np.union1d(*map(distinct_days, tiles))
            for chunk in chunk_slices(stop - start, CELLS_PER_DAY * len(days)):
                sides = [
                    tile.take(indices[chunk])
                    for tile, indices in zip(tiles, row_indices)
                ]
                columns = [
                    *(side["symbol"] for side in sides),
                    *_two_pass_correlation(
                        *(pivot_by_day(side, days) for side in sides)
                    ),
                ]
                yield from pa.table(
                    columns, ["symbol_a", "symbol_b", "n_days", "correlation"]
                ).to_batches()
