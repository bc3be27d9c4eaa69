"""Vectorized word splitting and constant-time hashing of word ranges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barloom.llm.kernels.arrays import flatten_bytes, overlapping_slices

SPACE = 0x20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def build_translation_table(separators: Iterable[int], lower: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    separators = set(separators)
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower else table


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in a flat buffer.

    ``data`` holds each word followed by one space, and ``bounds`` holds their offsets. Text i spans words
    ``first[i]`` to ``first[i + 1]`` (exclusive). ``origins`` holds each word's byte offset in its original text.
    """

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Apply the translation ``table`` and split each text on spaces. Null texts produce no words."""
    raw_bytes, offsets = flatten_bytes(texts)
    translated = np.frombuffer(
        np.insert(raw_bytes, offsets, SPACE).tobytes().translate(table), np.uint8
    )
    offsets = offsets + np.arange(len(offsets))
    is_word_byte = translated != SPACE
    word_starts = np.flatnonzero(is_word_byte[1:] & ~is_word_byte[:-1])
    data = translated[1:][is_word_byte[1:] | is_word_byte[:-1]]
    first_word_idx = np.searchsorted(word_starts, offsets)
    bounds = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    return Words(
        data,
        bounds,
        first_word_idx,
        word_starts - np.repeat(offsets[:-1], np.diff(first_word_idx)),
    )


class NGramHasher:
    """Computes 64-bit polynomial hashes over ranges of units, such as words. Unit i spans ``bounds[i:i + 2]``.

    Hashes depend only on the bytes, not their position. Without ``bounds``, every byte is a unit.
    """

    def __init__(
        self, data: np.ndarray, bounds: np.ndarray | slice = slice(None)
    ) -> None:
        terms = np.full(len(data) + 1, _BASE, np.uint64).cumprod()
        terms[1:] *= data
        self._sums = terms.cumsum()[bounds]
        self._scales = np.full(len(data) + 1, _INVERSE_BASE, np.uint64).cumprod()[
            bounds
        ]

    def between(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hash each range of units from ``start`` to ``end`` (exclusive)."""
        hashes = (self._sums[end] - self._sums[start]) * self._scales[start]
        hashes ^= hashes >> 32
        hashes *= _BASE
        return hashes

    def grams(self, n: int) -> np.ndarray:
        """Hash every window of ``n`` consecutive units."""
        return self.between(slice(None, -n), slice(n, None))


def iter_ngram_hashes(
    data: np.ndarray, bounds: np.ndarray, sizes: Iterable[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Hash all n-grams of each size in bounded chunks, yielding (n, first unit index, hashes)."""
    cached_chunk, hasher = None, None
    for n in sizes:
        for chunk in overlapping_slices(len(bounds) - 1, n):
            if chunk != cached_chunk:
                offsets = bounds[chunk.start : chunk.stop + 1]
                cached_chunk = chunk
                hasher = NGramHasher(
                    data[offsets[0] : offsets[-1]], offsets - offsets[0]
                )
            yield n, chunk.start, hasher.grams(n)
