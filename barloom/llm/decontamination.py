"""Detect and remove benchmark contamination in training documents, without shuffling the documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from barloom.llm.kernels.windows import WindowSet, index_windows, scan
from barloom.llm.prefix_sums import prefix_sums
from barloom.llm.rows import rewrite_text, unpack_row
from barloom.llm.spans import covered_length, merge_spans, replace_runs
from barloom.session import materialize

# The broadcast index is about five times the size of the benchmark text it covers.
MAX_BROADCAST_TEXT_BYTES = 16 << 20

_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "words": _RANGES_TYPE,
        "spans": _RANGES_TYPE,
    }
)


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Collect benchmark items to the driver one chunk at a time, each at most ``max_bytes`` plus one item."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.where(col("text").isNotNull()).select(
        item_id.alias("item_id"), "text"
    )
    item_bytes = octet_length("item_id") + octet_length("text") + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        yield items.toArrow()
        return
    items_with_offsets = materialize(prefix_sums(items, ["item_id"], item_bytes))
    for start in range(0, total_bytes, max_bytes):
        yield items_with_offsets.where(
            col("before").between(start, start + max_bytes - 1)
        ).select("row.*").toArrow()


def _find_hits(text: Column, index: Broadcast) -> Column:
    @arrow_udf(from_arrow_type(_HITS_TYPE))
    def benchmark_hits(texts: pa.Array) -> pa.Array:
        return pa.array(scan(texts, WindowSet(**index.value)), _HITS_TYPE)

    return benchmark_hits(text)


def _scan_corpus(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``hits`` across all benchmark chunks."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    scanned, index = None, None
    for items in _iter_benchmark_chunks(benchmark, max_bytes):
        if scanned is not None:
            scanned = materialize(scanned)
            index.destroy()
        windows = index_windows(
            items["item_id"].to_pylist(), items["text"].combine_chunks(), window_words
        )
        index = docs.sparkSession.sparkContext.broadcast(vars(windows))
        if scanned is None:
            scanned = docs.select(
                struct("*").alias("row"), _find_hits(col("text"), index).alias("hits")
            )
        else:
            merged_fields = (
                concat(f"hits.{name}", f"more.{name}").alias(name)
                for name in ("item_ids", "words", "spans")
            )
            scanned = scanned.withColumn("more", _find_hits(col("row.text"), index))
            scanned = scanned.select(
                "row", struct("hits.n_words", *merged_fields).alias("hits")
            )
    return scanned


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Flag n-grams of ``window_words`` words in ``text`` that also occur in a ``benchmark`` (item_id, text) item.

    Text is tokenized on non-alphanumeric ASCII characters, with A-Z lowercased. An item shorter than
    ``window_words`` counts as one window. Adds ``n_words``, ``n_hit`` (the number of words covered by a match),
    ``item_ids`` (distinct, as sorted strings) and ``hit_spans`` (merged code point ranges). A benchmark larger
    than ``max_broadcast_bytes`` is broadcast in chunks, at the cost of one pass over the documents per chunk.

    Null and empty texts in either input have no words, and long texts are not truncated. A null item id is treated
    as the empty string, and items that share an id count as one. Duplicate documents get identical results, an
    empty benchmark matches nothing and an empty corpus returns no rows. The added columns overwrite input columns
    of the same name.
    """
    added_columns = {
        "n_words": col("hits.n_words"),
        "n_hit": covered_length(merge_spans(col("hits.words"))),
        "item_ids": sort_array(array_distinct("hits.item_ids")),
        "hit_spans": merge_spans(col("hits.spans")),
    }
    return unpack_row(
        _scan_corpus(docs, benchmark, window_words, max_broadcast_bytes), added_columns
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
    length_column: str | None = None,
) -> DataFrame:
    """Remove the ``"documents"`` that ``find_contamination`` flags, or only the matched ``"spans"`` of their text.

    The schema and all rows without a hit are unchanged. When a span is removed, ``length_column`` is set to the
    new text length. Only the original text is scanned, so new matches formed by removing a span are not detected.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    scanned = _scan_corpus(docs, benchmark, window_words, max_broadcast_bytes)
    if remove == "documents":
        return scanned.where(size("hits.spans") == 0).select("row.*")
    return rewrite_text(
        scanned,
        replace_runs(col("row.text"), merge_spans(col("hits.spans")), ""),
        length_column,
    )
