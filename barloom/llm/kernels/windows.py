"""Build a hash index of a benchmark's word windows (n-grams) and scan texts for matches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barloom.llm.kernels.arrays import flatten_bytes, text_slices, ragged_indices
from barloom.llm.kernels.words import (
    NGramHasher,
    Words,
    build_translation_table,
    iter_ngram_hashes,
    split_words,
)

# A word is a run of ASCII alphanumeric or non-ASCII characters.
_WORD_BYTES = build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), lower=True
)
_FILTER_BITS = 22


@dataclass(frozen=True)
class WindowSet:
    """Word windows sorted by ``hashes``. Each is a byte range of ``data`` belonging to one benchmark item.

    ``widths`` lists the distinct window lengths in words. ``occupied`` is a prefilter on the leading hash bits
    that rejects most lookups early.
    """

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: list[str]
    widths: list[int]
    occupied: np.ndarray

    def items_holding(self, window: bytes, window_hash: np.uint64) -> set[str]:
        """Return the ids of items containing ``window``, comparing bytes to rule out hash collisions."""
        candidates = range(
            *(self.hashes.searchsorted(window_hash, side) for side in ("left", "right"))
        )
        return {
            self.item_ids[self.items[i]]
            for i in candidates
            if self.data[self.starts[i] : self.ends[i]] == window
        }


def index_windows(item_ids: list[str], texts: pa.Array, window_words: int) -> WindowSet:
    """Index every window of each item. A non-empty item shorter than ``window_words`` forms a single window."""
    words = split_words(texts, _WORD_BYTES)
    widths = np.minimum(words.counts, window_words)
    item_idx, word_offsets = ragged_indices(
        np.where(widths > 0, words.counts - widths + 1, 0)
    )
    starts = words.first[item_idx] + word_offsets
    hashes = NGramHasher(words.data, words.bounds).between(
        starts, starts + widths[item_idx]
    )
    occupied = np.zeros(1 << _FILTER_BITS, bool)
    occupied[hashes >> 64 - _FILTER_BITS] = True
    order = np.argsort(hashes)
    columns = (
        x[order].astype(np.uint32)
        for x in (
            words.bounds[starts],
            words.bounds[starts + widths[item_idx]],
            item_idx,
        )
    )
    distinct_widths = np.unique(widths[item_idx]).tolist()
    return WindowSet(
        words.data.tobytes(),
        hashes[order],
        *columns,
        item_ids,
        distinct_widths,
        occupied,
    )


def _find_occurrences(
    words: Words, windows: WindowSet
) -> Iterator[tuple[int, int, int, set[str]]]:
    """Yield (text index, start word, end word, item ids) for each verified window match."""
    items_by_window = {}
    for width, chunk_start, hashes in iter_ngram_hashes(
        words.data, words.bounds, windows.widths
    ):
        candidates = np.flatnonzero(
            windows.occupied[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
        )
        nearest_hashes = windows.hashes.take(
            windows.hashes.searchsorted(hashes[candidates]), mode="clip"
        )
        starts = chunk_start + candidates[nearest_hashes == hashes[candidates]]
        text_idx = words.first.searchsorted(starts, "right") - 1
        is_within_text = starts + width <= words.first[text_idx + 1]
        for row, start in zip(
            text_idx[is_within_text].tolist(), starts[is_within_text].tolist()
        ):
            window = words.data[
                words.bounds[start] : words.bounds[start + width]
            ].tobytes()
            if window not in items_by_window:
                items_by_window[window] = windows.items_holding(
                    window, hashes[start - chunk_start]
                )
            if items_by_window[window]:
                yield row, start, start + width, items_by_window[window]


def _summarize_matches(
    text: pa.Array,
    words: Words,
    first_word: int,
    matches: list[tuple[int, int, set[str]]],
) -> dict:
    first_idx, end_idx, item_id_sets = zip(*matches)
    first_idx = np.array(first_idx)
    last_idx = np.array(end_idx) - 1
    char_offsets = np.flatnonzero(flatten_bytes(text)[0] & 0xC0 != 0x80)
    end_offsets = (
        words.origins[last_idx]
        + words.bounds[last_idx + 1]
        - words.bounds[last_idx]
        - 1
    )
    return {
        "item_ids": list(set().union(*item_id_sets)),
        "words": list(zip(first_idx - first_word, last_idx + 1 - first_word)),
        "spans": list(
            zip(
                char_offsets.searchsorted(words.origins[first_idx]),
                char_offsets.searchsorted(end_offsets),
            )
        ),
    }


def scan(texts: pa.Array, windows: WindowSet) -> Iterator[dict]:
    """Yield each text's ``n_words``, matched ``item_ids``, and matches as ``words`` ranges and character ``spans``."""
    for batch_slice in text_slices(texts):
        words = split_words(texts[batch_slice], _WORD_BYTES)
        matches_by_row = defaultdict(list)
        for row, *occurrence in _find_occurrences(words, windows):
            matches_by_row[row].append(occurrence)
        for row, n_words in enumerate(words.counts.tolist()):
            result = {"n_words": n_words, "item_ids": [], "words": [], "spans": []}
            if row in matches_by_row:
                result |= _summarize_matches(
                    texts[batch_slice][row : row + 1],
                    words,
                    words.first[row],
                    matches_by_row[row],
                )
            yield result
