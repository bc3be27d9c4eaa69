"""Deduplicate rows within each Arrow batch, for streaming plans that have no partial aggregation."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()
