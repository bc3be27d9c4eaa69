"""Cell assignment and per-cell search kernels for inverted-file (IVF) nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.kernels.vectors import to_matrix, nearest_indices


def assign_cells(
    pivots: pa.Table, probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append to each (symbol, vector) row its assigned cell (``home``) and the nearest ``cells`` to probe.

    A pivot is always assigned to its own cell, even when distances tie, so no cell is empty.
    """
    probes = min(probes, pivots.num_rows)
    for batch in filter(len, batches):
        probe_cells = nearest_indices(
            to_matrix(batch["vector"]), to_matrix(pivots["vector"]), probes
        ).astype(np.int32)
        assigned_cell = pc.coalesce(
            pc.index_in(batch["symbol"], pivots["symbol"]), pa.array(probe_cells[:, 0])
        )
        offsets = np.arange(0, probe_cells.size + 1, probes, dtype=np.int32)
        yield batch.append_column("home", assigned_cell).append_column(
            "cells", pa.ListArray.from_arrays(offsets, probe_cells.ravel())
        )


def make_cell_searcher(k: int):
    """Return a function that finds each query's ``k`` nearest members in a cell's (symbol, vector, is_member) rows."""

    def search_cell(rows):
        members = rows.filter(rows["is_member"])
        queries = rows.filter(pc.invert(rows["is_member"]))
        query_idx = member_idx = np.empty(0, dtype=int)
        distance = np.empty(0)
        if members.num_rows and queries.num_rows:
            query_vectors = to_matrix(queries["vector"])
            member_vectors = to_matrix(members["vector"])
            neighbors = nearest_indices(
                query_vectors, member_vectors, min(k, len(member_vectors))
            )
            query_idx = np.repeat(np.arange(len(query_vectors)), neighbors.shape[1])
            member_idx = neighbors.ravel()
            distance = np.linalg.norm(
                query_vectors[query_idx] - member_vectors[member_idx], axis=1
            )
        return pa.table(
            {
                "symbol": queries["symbol"].take(query_idx),
                "neighbor": members["symbol"].take(member_idx),
                "distance": distance,
            }
        )

    return search_cell
