"""Filter trades to enforce a limit on concurrent open positions."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa


def admit_trades(
    max_positions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep trades that enter while fewer than ``max_positions`` positions are open.

    Trades must be sorted by entry time. A position counts as closed at its exit time.
    """
    exit_heap: list[int] = []
    for batch in batches:
        is_admitted = []
        for entry_time, exit_time in zip(
            *(
                batch[name].cast(pa.int64()).to_pylist()
                for name in ("entry_bob", "exit_bob")
            )
        ):
            while exit_heap and exit_heap[0] <= entry_time:
                heapq.heappop(exit_heap)
            is_admitted.append(len(exit_heap) < max_positions)
            if is_admitted[-1]:
                heapq.heappush(exit_heap, exit_time)
        yield batch.filter(pa.array(is_admitted, pa.bool_()))
