"""Dense linear algebra on per-symbol vectors, applied to the tiles and cells within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = pa.Table | pa.RecordBatch

# Maximum number of cells in an intermediate matrix.
MAX_CELLS = 1 << 20


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column of equal-length vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def distinct_days(rows: Rows) -> np.ndarray:
    """Return the sorted distinct values of the ``days`` list column."""
    return np.sort(pc.unique(pc.list_flatten(rows["days"])).to_numpy())


def pivot_by_day(rows: Rows, days: np.ndarray) -> np.ndarray:
    """Pivot the ``days`` and ``values`` list columns to a dense matrix with one column per day.

    The ``days`` argument must be sorted. Missing values are NaN.
    """
    dense = np.full((rows.num_rows, len(days)), np.nan)
    row = np.repeat(
        np.arange(rows.num_rows), pc.list_value_length(rows["days"]).to_numpy()
    )
    column = np.searchsorted(days, pc.list_flatten(rows["days"]).to_numpy())
    dense[row, column] = pc.list_flatten(rows["values"]).to_numpy()
    return dense


def chunk_slices(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    step = max(1, MAX_CELLS // max(1, cells_per_row))
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


def nearest_indices(left: np.ndarray, right: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` nearest right rows for each left row, nearest first."""
    neighbors = []
    for chunk in chunk_slices(len(left), len(right)):
        distances = squared_distances(left[chunk], right)
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        neighbors.append(
            np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
            )
        )
    return np.concatenate(neighbors)


def partition_sum(
    term: Callable[[Rows], np.ndarray], batches: Iterator[Rows]
) -> Iterator[pa.RecordBatch]:
    """Sum ``term(batch)`` over a partition and emit the result as (cell, value) rows."""
    total = sum(term(batch) for batch in batches if batch.num_rows)
    if np.ndim(total):
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})


def gram_product(days: np.ndarray, basis: np.ndarray, rows: Rows) -> np.ndarray:
    """Compute these symbols' contribution to ``Z Z' basis``, where Z has one column per symbol and 0 on missing days."""
    blocks = (
        np.nan_to_num(pivot_by_day(rows[chunk], days))
        for chunk in chunk_slices(rows.num_rows, len(days))
    )
    return sum(block.T @ (block @ basis) for block in blocks)
