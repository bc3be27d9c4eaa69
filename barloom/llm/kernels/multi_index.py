"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

from barloom.llm.kernels.arrays import (
    bounded_slices,
    sizes_to_offsets,
    run_starts,
    ragged_indices,
)

MAX_SEGMENT_BITS = 20
CANDIDATES_AT_ONCE = 1 << 18


def as_words(codes: np.ndarray) -> np.ndarray:
    """Convert rows of bytes to rows of zero-padded 64-bit words."""
    return np.pad(codes, [(0, 0), (0, 8 - codes.shape[1] % 8 & 7)]).view("<u8")


def _extract_segment(words: np.ndarray, first_bit: int, n_bits: int) -> np.ndarray:
    word_idx, shift = divmod(first_bit, 64)
    value = words[:, word_idx] >> shift
    if shift + n_bits > 64:
        value |= words[:, word_idx + 1] << 64 - shift
    return (value & (1 << n_bits) - 1).view(np.int64)


def _positions_in_runs(groups: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its run of equal values."""
    index = np.arange(len(groups))
    return index - np.maximum.accumulate(np.where(run_starts(groups), index, 0))


class _SegmentTable:
    """A lookup table that buckets row indices by the value of one code segment."""

    def __init__(self, words: np.ndarray, first_bit: int, n_bits: int) -> None:
        self._bits = first_bit, n_bits
        keys = _extract_segment(words, *self._bits)
        self._rows = np.argsort(keys)
        self._sizes = np.bincount(keys, minlength=1 << n_bits)
        self._starts = sizes_to_offsets(self._sizes)

    def probe(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, row) index pairs whose segments differ in exactly ``radius`` bits."""
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(self._sizes))) == radius
        )
        for query_batch in bounded_slices(
            np.full(len(queries), len(flip_masks)), CANDIDATES_AT_ONCE
        ):
            buckets = (
                _extract_segment(queries[query_batch], *self._bits)[:, None]
                ^ flip_masks
            ).ravel()
            for bucket_batch in bounded_slices(
                self._sizes[buckets], CANDIDATES_AT_ONCE
            ):
                probe_idx, offset_in_bucket = ragged_indices(
                    self._sizes[buckets[bucket_batch]]
                )
                rows = self._rows[
                    self._starts[buckets[bucket_batch]][probe_idx] + offset_in_bucket
                ]
                yield query_batch.start + (bucket_batch.start + probe_idx) // len(
                    flip_masks
                ), rows


class MultiIndex:
    """Finds the ``k`` nearest binary codes (rows of bytes) by Hamming distance, breaking ties by lowest row index.

    Only the first ``k`` occurrences of each code are indexed, since later duplicates can never be returned.
    """

    def __init__(self, codes: np.ndarray, k: int) -> None:
        words = as_words(codes)
        self._k = k
        self._n_bits = 8 * codes.shape[1]
        order = np.lexsort(words.T)
        group_ids = np.cumsum(
            np.append(False, np.diff(words[order], axis=0).any(axis=1))
        )
        self._rows = order[_positions_in_runs(group_ids) < k]
        self._words = words[self._rows]
        segment_bits = min(max(len(self._rows).bit_length() - 1, 1), MAX_SEGMENT_BITS)
        segments = np.array_split(
            np.arange(self._n_bits), -(-self._n_bits // segment_bits)
        )
        self._tables = [
            _SegmentTable(self._words, int(bits[0]), len(bits)) for bits in segments
        ]

    def search(self, codes: np.ndarray) -> np.ndarray:
        """Return a (3, n) array with the query index, distance and row index of each neighbour.

        Step s probes table s mod m at radius s div m. Any code not yet seen differs by more than the probed
        radius in all m segments, and hence by more than s bits in total. A query is therefore complete, including
        ties, once its kth verified distance is at most s.
        """
        queries = as_words(codes)
        best = np.empty((3, 0), np.int64)
        kth_distance = np.full(len(queries), self._n_bits)
        for step in count():
            active_idx = np.flatnonzero(kth_distance >= step)
            if not len(active_idx):
                return best
            radius, table_idx = divmod(step, len(self._tables))
            active_queries = queries[active_idx]
            max_distance = kth_distance[active_idx]
            for query_idx, row_idx in self._tables[table_idx].probe(
                active_queries, radius
            ):
                diff_bits = active_queries.take(query_idx, axis=0) ^ self._words.take(
                    row_idx, axis=0
                )
                distance = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
                if len(matches := np.flatnonzero(distance <= max_distance[query_idx])):
                    found = np.stack(
                        [
                            active_idx[query_idx[matches]],
                            distance[matches],
                            self._rows[row_idx[matches]],
                        ]
                    )
                    best = self._admit(best, found, kth_distance)

    def _admit(
        self, best: np.ndarray, found: np.ndarray, kth_distance: np.ndarray
    ) -> np.ndarray:
        """Merge verified neighbours, sorted by query, into the current top k and update ``kth_distance`` in place."""
        low, high = best[0].searchsorted([found[0, 0], found[0, -1] + 1])
        merged = np.hstack([best[:, low:high], found])
        merged = merged[:, np.lexsort(merged[::-1])]
        merged = merged[:, run_starts(merged[0]) | run_starts(merged[2])]
        ranks = _positions_in_runs(merged[0])
        query_idx, distance, _ = merged[:, ranks == self._k - 1]
        kth_distance[query_idx] = distance
        return np.hstack([best[:, :low], merged[:, ranks < self._k], best[:, high:]])
