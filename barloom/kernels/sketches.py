"""SimHash sketches of return series (Charikar, 2002). Hamming distance estimates the angle between two series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barloom.kernels.vectors import (
    MAX_CELLS,
    pivot_by_day,
    chunk_slices,
    distinct_days,
    to_matrix,
)

SKETCH_BITS = 512

# Windows span two strides and overlap by half, so that every day lies well inside one of them.
STRIDE_DAYS = 45
MIN_WINDOW_RETURNS = 20

# Cells budgeted per pair comparison, so that each chunk of pairs fits in the CPU cache.
CELLS_PER_PAIR = 32


def sketch_windows(
    n_bands: int, band_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the ``sketch`` and LSH band keys (``bands``) for each window of each (symbol, days, values) row."""
    bands = np.random.default_rng(0).integers(SKETCH_BITS, size=(n_bands, band_bits))
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch.num_rows, SKETCH_BITS + bands.size)
    ):
        days = distinct_days(rows)
        returns = pivot_by_day(rows, days)
        strides = days // STRIDE_DAYS
        for window in np.union1d(strides, strides - 1).tolist():
            in_window = (strides == window) | (strides == window + 1)
            eligible_rows = np.flatnonzero(
                (~np.isnan(returns[:, in_window])).sum(axis=1) >= MIN_WINDOW_RETURNS
            )
            window_returns = returns[eligible_rows][:, in_window]
            centred = np.nan_to_num(
                window_returns - np.nanmean(window_returns, axis=1, keepdims=True)
            )
            has_variance = centred.any(axis=1)
            hyperplanes = np.random.default_rng(window % 2**32).standard_normal(
                (2 * STRIDE_DAYS, SKETCH_BITS)
            )
            bits = (
                centred[has_variance]
                @ hyperplanes[days[in_window] - window * STRIDE_DAYS]
                > 0
            )
            sketches, keys = np.packbits(bits, axis=1).view(np.int64), bits[
                :, bands
            ] @ (1 << np.arange(band_bits))
            list_columns = (
                pa.array(list(values), pa.list_(pa.int64()))
                for values in (sketches, keys)
            )
            columns = [
                rows["symbol"].take(eligible_rows[has_variance]),
                np.full(len(bits), window),
                *list_columns,
            ]
            yield pa.record_batch(columns, ["symbol", "window", "sketch", "bands"])


def _find_pairs_within_distance(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield (left row, right row) pairs with a Hamming distance of at most ``max_distance``.

    If both sides are the same array, each pair is emitted once.
    """
    left_words, right_words = (
        np.ascontiguousarray(words[side].T) for side in (left, right)
    )
    for chunk in chunk_slices(len(left), CELLS_PER_PAIR * len(right)):
        right_offset = chunk.start if left is right else 0
        distances = np.zeros(
            (chunk.stop - chunk.start, len(right) - right_offset), np.uint16
        )
        for left_word, right_word in zip(
            left_words[:, chunk, None], right_words[:, right_offset:]
        ):
            distances += np.bitwise_count(left_word ^ right_word)
        i, j = np.divmod(np.flatnonzero(distances <= max_distance), distances.shape[1])
        if left is right:
            i, j = i[i < j], j[i < j]
        if len(i):
            yield np.stack([left[chunk][i], right[right_offset + j]])


def _group_rows_by_key(rows: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    rows = rows[np.argsort(keys[rows])]
    unique_keys, starts = np.unique(keys[rows], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(rows, starts[1:])))


def make_sketch_matcher(max_distance: int, n_splits: int, split_bits: int):
    """Build a grouped-map function that finds symbol pairs within Hamming distance ``max_distance``.

    It takes the (tile, symbol, sketch) rows of one or two tiles, keyed by (window, band, bucket, tile, tile).
    The rows are split into sub-buckets ``n_splits`` times, each time by ``split_bits`` additional sketch bits.
    To avoid duplicates, a pair is emitted only for the first split in which it shares a sub-bucket.
    """

    def match_sketches(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        _, band, _, *tiles = (field.as_py() for field in key)
        rows = pa.Table.from_batches(batches).sort_by("symbol")
        symbols = rows["symbol"].combine_chunks()
        words = to_matrix(rows["sketch"])
        sides = [np.flatnonzero(rows["tile"].to_numpy() == tile) for tile in set(tiles)]
        splits = np.random.default_rng([1, band]).integers(
            SKETCH_BITS, size=(n_splits, split_bits)
        )
        keys = np.stack(
            [
                (words[:, bits // 64] >> bits % 64 & 1) @ (1 << np.arange(split_bits))
                for bits in splits
            ]
        )

        def to_symbol_pairs(index_pairs: list[np.ndarray]) -> pa.RecordBatch:
            a, b = np.sort(np.hstack(index_pairs), axis=0)
            return pa.record_batch(
                {"symbol_a": symbols.take(a), "symbol_b": symbols.take(b)}
            )

        matches, n_cells = [], 0
        for split in range(n_splits):
            buckets = [_group_rows_by_key(side, keys[split]) for side in sides]
            for bucket_key in buckets[0].keys() & buckets[-1].keys():
                for pairs in _find_pairs_within_distance(
                    words.view(np.uint64),
                    buckets[0][bucket_key],
                    buckets[-1][bucket_key],
                    max_distance,
                ):
                    matches.append(
                        pairs[
                            :,
                            (keys[:split, pairs[0]] != keys[:split, pairs[1]]).all(
                                axis=0
                            ),
                        ]
                    )
                    if (n_cells := n_cells + pairs.size) >= MAX_CELLS:
                        yield to_symbol_pairs(matches)
                        matches, n_cells = [], 0
        if matches:
            yield to_symbol_pairs(matches)

    return match_sketches
