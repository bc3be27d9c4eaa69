"""Burrows-Wheeler transforms (BWT) of string collections, merged by interleave refinement.

The merge follows Holt and McMillan (2014). As in Egidi and Manzini (2017), it also computes the longest common
prefix (LCP) array and skips rows whose positions are already final.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from barloom.llm.kernels.arrays import bounded_slices, sizes_to_offsets, run_starts

# Byte values are incremented by one to reserve an end marker that sorts first. End markers never match
# each other: ties are broken by string order.
END_MARKER = 0

# At this size three ranks and a position fit into one 64-bit sort key.
SHARD_SYMBOLS = 60_000


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """A BWT and suffix array: each sorted suffix's preceding symbol and position in the text with end markers."""

    symbols: np.ndarray
    positions: np.ndarray


def append_end_markers(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as symbols with an end marker after each string, along with the updated offsets."""
    return np.insert(
        data.astype(np.uint16) + 1, offsets[1:], END_MARKER
    ), offsets + np.arange(len(offsets))


def transform(text: np.ndarray) -> BurrowsWheelerTransform:
    """Build the BWT of one shard (under two million symbols), sorting suffixes by generalized prefix doubling."""
    n, is_end = len(text), text == END_MARKER
    bits = (n + 256).bit_length()
    ranks_per_key = 64 // bits - 1
    if ranks_per_key < 2:
        raise ValueError(f"a shard of {n} symbols is too large")
    ranks = np.where(is_end, np.cumsum(is_end), text + is_end.sum()).astype(np.uint64)
    index = np.arange(n, dtype=np.uint64)
    prefix_length = 1
    while True:
        keys = index.copy()
        for slot in range(ranks_per_key):
            shifted_ranks = ranks[slot * prefix_length :]
            keys[: len(shifted_ranks)] |= shifted_ranks << bits * (ranks_per_key - slot)
        keys.sort()
        order = (keys & (1 << bits) - 1).view(np.int64)
        is_new_rank = run_starts(keys >> bits)
        if is_new_rank.all():
            return BurrowsWheelerTransform(text[order - 1], order)
        ranks[order] = np.cumsum(is_new_rank)
        prefix_length *= ranks_per_key


def _lf_mapping(symbols: np.ndarray) -> np.ndarray:
    """Map each row to the row of the suffix one symbol longer. A full string maps to an end marker's row."""
    rows = np.empty(len(symbols), np.int64)
    rows[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    return rows


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Return the BWT of the concatenated shard texts and each row's LCP length with the previous row.

    Suffix order and LCP lengths are computed up to ``depth`` symbols, without comparing suffixes or reading the
    text. The interleave maps each merged row to a shard row. If it is correct for the first h symbols, a stable
    sort by preceding symbol makes it correct for h + 1. The iteration in which two adjacent rows first come
    from different intervals gives their LCP length.
    """
    shard_offsets = sizes_to_offsets([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    lf_map = np.concatenate(
        [
            _lf_mapping(shard.symbols) + offset
            for shard, offset in zip(shards, shard_offsets)
        ]
    )

    order = np.argsort(symbols, kind="stable")
    interleave = lf_map[order]
    first_symbols = symbols[order]
    is_interval_start = run_starts(first_symbols) | (first_symbols == END_MARKER)
    lcp = (~is_interval_start).astype(np.int32)
    merged_rows = np.arange(len(symbols))
    shard_rows = interleave
    is_active = np.ones(len(symbols), bool)
    for prefix_length in range(2, depth + 1):
        is_singleton = is_interval_start & np.append(is_interval_start[1:], True)
        if is_singleton.all():
            break
        is_active[shard_rows[is_singleton]] = False
        interval_ids = np.cumsum(is_interval_start, dtype=np.int32)
        target_rows = lf_map[shard_rows]
        source_idx = np.flatnonzero(is_active[target_rows])
        order = source_idx[np.argsort(symbols[shard_rows[source_idx]], kind="stable")]
        active_idx = np.flatnonzero(~is_singleton)
        merged_rows = merged_rows[active_idx]
        shard_rows = target_rows[order]
        is_interval_start = is_interval_start[active_idx] | run_starts(
            interval_ids[order]
        )
        interleave[merged_rows] = shard_rows
        lcp[merged_rows[~is_interval_start]] = prefix_length
    positions = np.concatenate(
        [shard.positions + offset for shard, offset in zip(shards, shard_offsets)]
    )
    return BurrowsWheelerTransform(symbols[interleave], positions[interleave]), lcp


def smallest_owners(
    data: np.ndarray,
    offsets: np.ndarray,
    owners: np.ndarray,
    window_size: int,
    shard_symbols: int = SHARD_SYMBOLS,
) -> np.ndarray:
    """For each position, return the minimum owner of the strings containing the ``window_size`` bytes starting there.

    Positions with fewer than ``window_size`` bytes remaining keep the owner of their own string.
    """
    text, bounds = append_end_markers(data, offsets)
    sizes = np.diff(bounds)
    shards = bounded_slices(sizes, shard_symbols)
    merged, lcp = merge(
        [transform(text[bounds[shard.start] : bounds[shard.stop]]) for shard in shards],
        window_size,
    )
    is_interval_start = lcp < window_size
    result = np.repeat(owners, sizes)
    min_owners = np.minimum.reduceat(
        result[merged.positions], np.flatnonzero(is_interval_start)
    )
    result[merged.positions] = min_owners[np.cumsum(is_interval_start) - 1]
    return result[text != END_MARKER]
