"""SimHash fingerprints and exact Hamming distance comparison between two tiles of fingerprints."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from barloom.llm.kernels.arrays import (
    sizes_to_offsets,
    overlapping_slices,
    text_slices,
    ragged_indices,
)
from barloom.llm.kernels.words import WHITE_SPACE, build_translation_table, split_words

SEED = 42
COMPARISON_BATCH_SIZE = 1 << 16
MAX_LANE_MASKS = 64
_WORD_BYTES = build_translation_table(WHITE_SPACE, lower=True)


def _xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    for batch in overlapping_slices(len(starts), 1):
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes[batch] = [xxh64_intdigest(data[start:end], SEED) for start, end in spans]
    return hashes


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes."""
    simhashes = np.zeros(len(texts), np.int64)
    for batch in text_slices(texts):
        words = split_words(texts[batch], _WORD_BYTES)
        non_empty_idx = np.flatnonzero(words.counts)
        widths = np.minimum(words.counts[non_empty_idx], shingle_words)
        n_shingles = words.counts[non_empty_idx] - widths + 1
        text_idx, shingle_idx = ragged_indices(n_shingles)
        first_word = words.first[non_empty_idx][text_idx] + shingle_idx
        hashes = _xxh64(
            words.data.tobytes(),
            words.bounds[first_word],
            words.bounds[first_word + widths[text_idx]] - 1,
        )
        starts = sizes_to_offsets(n_shingles)[:-1]
        signed_hashes = hashes.view(np.int64)
        for bit in range(64):
            is_set = 2 * np.add.reduceat(signed_hashes >> bit & 1, starts) > n_shingles
            simhashes[batch][non_empty_idx] |= is_set.astype(np.int64) << bit
    return simhashes


def lane_masks(radius: int, n_buckets: int) -> list[int]:
    """Return signed 64-bit masks such that any two fingerprints within ``radius`` match under at least one.

    Each mask keeps enough bits to distinguish ``n_buckets`` buckets, unless that would need more than
    ``MAX_LANE_MASKS`` masks. In that case buckets are larger, which adds comparisons but misses no matches.
    """
    bands_per_mask = 1
    while (
        1 << 64 // (radius + bands_per_mask) * bands_per_mask < n_buckets
        and comb(radius + bands_per_mask + 1, radius) <= MAX_LANE_MASKS
    ):
        bands_per_mask += 1
    bands = [
        sum(1 << int(bit) for bit in bits)
        for bits in np.array_split(np.arange(64), radius + bands_per_mask)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(bands, bands_per_mask)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each (left, right) pair, compressing paths so every node points to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def spanning_links(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two tiles of unsigned fingerprints pairwise and return the edges of a spanning forest.

    Endpoints index the concatenation of ``left`` and ``right``. The edges give the same connected components as
    all pairs within ``radius``, with fewer edges than fingerprints.
    """
    roots = np.arange(len(left) + len(right))
    batch_size = max(COMPARISON_BATCH_SIZE // len(right), 1)
    for start in range(0, len(left), batch_size):
        is_match = (
            np.bitwise_count(left[start : start + batch_size, None] ^ right) <= radius
        )
        rows, columns = np.divmod(np.flatnonzero(is_match), len(right))
        roots = _union_sets(roots, start + rows, len(left) + columns)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return non_roots, roots[non_roots]
