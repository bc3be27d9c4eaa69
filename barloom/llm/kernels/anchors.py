"""Minimizer anchors that co-locate identical byte windows without emitting a key for every window.

A window's anchor is the minimum hash of its half-length substrings. Identical windows have the same anchor,
and adjacent windows usually share one, so each text splits into a small number of runs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barloom.llm.kernels.arrays import (
    flatten_bytes,
    run_starts,
    overlapping_slices,
    text_slices,
    ragged_indices,
)
from barloom.llm.kernels.words import NGramHasher


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of windows that share an anchor. Each spans bytes ``start`` to ``end`` of the text in ``row``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray

    @property
    def tag(self) -> np.ndarray:
        return self.anchor.astype(np.uint32).view(np.int32)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _section_runs(
    data: np.ndarray, offsets: np.ndarray, first_row: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Find the anchor runs of the windows in ``data``. Text ``offsets`` may extend past either end of it."""
    ngram_size = (window_size + 1) // 2
    max_run_length = window_size - ngram_size + 1
    anchors = _sliding_minimum(NGramHasher(data).grams(ngram_size), max_run_length)
    is_run_start = run_starts(anchors)
    is_run_start[offsets[(offsets >= 0) & (offsets < len(anchors))]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    stops = np.minimum(
        np.append(starts[1:], len(anchors)), offsets[rows + 1] - window_size + 1
    )
    # Split overlong runs. Only periodic text has the same anchor for longer than one window.
    run_idx, chunk_idx = ragged_indices(
        -(-np.maximum(stops - starts, 0) // max_run_length)
    )
    starts = starts[run_idx] + chunk_idx * max_run_length
    rows = rows[run_idx]
    ends = np.minimum(starts + max_run_length, stops[run_idx]) + window_size - 1
    return (
        rows + first_row,
        starts - offsets[rows],
        ends - offsets[rows],
        anchors[starts],
    )


def anchor_runs(texts: pa.Array, window_size: int) -> AnchorRuns:
    """Assign each window of ``window_size`` bytes to exactly one run. All windows in a run overlap each other."""
    runs = [(*np.empty((3, 0), np.int64), np.empty(0, np.uint64))]
    for batch in text_slices(texts):
        data, offsets = flatten_bytes(texts[batch])
        for section in overlapping_slices(len(data), window_size):
            runs.append(
                _section_runs(
                    data[section], offsets - section.start, batch.start, window_size
                )
            )
    return AnchorRuns(*map(np.concatenate, zip(*runs)))


def compare_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: entries whose key has multiple distinct owners, and the first entry for each key."""
    order = np.argsort(keys)
    is_group_start = run_starts(keys[order])
    group_ids = np.cumsum(is_group_start) - 1
    has_multiple_owners = np.zeros(len(keys), bool)
    has_multiple_owners[group_ids[run_starts(owners[order]) & ~is_group_start]] = True
    is_shared = np.empty(len(keys), bool)
    is_representative = np.zeros(len(keys), bool)
    is_shared[order] = has_multiple_owners[group_ids]
    is_representative[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = True
    return is_shared, is_representative
