"""Linear-space longest common subsequence (LCS): Hirschberg's algorithm with bit-parallel rows (Hyyrö, 2004)."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np

STRIPE_BITS = 4_096
MAX_TRACED_CELLS = 1 << 24


def _rows(
    columns: Sequence[Hashable], items: Sequence[Hashable], carries: list[int]
) -> Iterator[int]:
    """Yield the LCS table row after each item as a bit vector, with 0 where the LCS length increases by one."""
    match_masks: dict = {}
    for bit, item in enumerate(columns):
        match_masks[item] = match_masks.get(item, 0) | 1 << bit
    row = full_mask = (1 << len(columns)) - 1
    for i, item in enumerate(items):
        matched = row & match_masks.get(item, 0)
        total = row + matched + carries[i]
        row, carries[i] = (total | row - matched) & full_mask, total >> len(columns)
        yield row


def _lcs_lengths(columns: Sequence[Hashable], items: Sequence[Hashable]) -> np.ndarray:
    """Compute the LCS length of ``items`` and each prefix of ``columns``, one stripe of columns at a time."""
    carries, increments = [0] * len(items), [0]
    for start in range(0, len(columns), STRIPE_BITS):
        stripe = columns[start : start + STRIPE_BITS]
        for row in _rows(stripe, items, carries):
            last_row = row
        increments += [~last_row >> bit & 1 for bit in range(len(stripe))]
    return np.cumsum(increments)


def _backtrack_lcs(
    source: Sequence[Hashable], other: Sequence[Hashable], max_cells: int
) -> list[int]:
    if not source or not other:
        return []
    if source == other:
        return list(range(len(source)))
    if len(other) == 1:
        return [source.index(other[0])] if other[0] in source else []
    if len(source) * max(len(source), len(other)) > max_cells:
        mid = len(other) // 2
        split = int(
            np.argmax(
                _lcs_lengths(source, other[:mid])
                + _lcs_lengths(source[::-1], other[mid:][::-1])[::-1]
            )
        )
        right_positions = _backtrack_lcs(source[split:], other[mid:], max_cells)
        return _backtrack_lcs(source[:split], other[:mid], max_cells) + [
            split + i for i in right_positions
        ]
    rows = [(1 << len(source)) - 1, *_rows(source, other, [0] * len(other))]
    positions, j = [], len(other)
    for i in reversed(range(len(source))):
        if not rows[j] >> i & 1:
            while not rows[j] >> i & 1:
                j -= 1
            positions.append(i)
    return positions[::-1]


def lcs_positions(
    source: Sequence[Hashable],
    other: Sequence[Hashable],
    max_cells: int = MAX_TRACED_CELLS,
) -> list[int]:
    """Return the positions in ``source`` of one longest common subsequence with ``other``."""
    common = set(source).intersection(other)
    positions = [i for i, item in enumerate(source) if item in common]
    lcs_indices = _backtrack_lcs(
        [source[i] for i in positions],
        [item for item in other if item in common],
        max_cells,
    )
    return [positions[i] for i in lcs_indices]
