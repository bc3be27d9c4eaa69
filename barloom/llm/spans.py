"""Built-in expressions over spans: arrays of zero-based, end-exclusive (start, end) offsets.

Appending to an array copies it, and indexing into a string scans it. Long arrays are therefore processed in
blocks to avoid quadratic time on texts with many spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    concat,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

BLOCK_ITEMS = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does not reuse subexpressions in array functions."""
    return transform(array(value), lambda bound: func(bound))[0]


def array_sum(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _blocks(items: Column) -> Column:
    def split_into_blocks(bound: Column) -> Column:
        starts = sequence(lit(1), greatest(size(bound), lit(1)), lit(BLOCK_ITEMS))
        return transform(starts, lambda start: F.slice(bound, start, BLOCK_ITEMS))

    return bind(items, split_into_blocks)


def _cumulative_sums(values: Column) -> Column:
    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda sums, x: array_append(sums, element_at(sums, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        return bind(
            scan(
                transform(blocks, lambda block: array_sum(block)), lit(0).cast("long")
            ),
            lambda offsets: transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, BLOCK_ITEMS),
            ),
        )

    return flatten(bind(_blocks(values), scan_blocks))


def find_matches(text: Column, pattern: str) -> Column:
    """Return (start, end, value) of each leftmost non-overlapping match. The pattern must not match an empty string."""

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = _cumulative_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        matches = zip_with(
            values,
            ends,
            lambda value, end: span(end - length(value), end).withField("value", value),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _find_gaps(starts: Column, ends: Column, lower: Column, upper: Column) -> Column:
    """Return the gaps from ``lower`` to the first start, each end to the next start, and the last end to ``upper``."""
    return zip_with(concat(array(lower), ends), concat(starts, array(upper)), span)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans.

    With starts and ends sorted independently, a gap occurs exactly where an end precedes the next start.
    """

    def merge(bound: Column) -> Column:
        starts = sort_array(bound["start"])
        ends = sort_array(bound["end"])
        lower = array_min(bound["start"])
        upper = array_max(bound["end"])
        gaps = F.filter(
            _find_gaps(starts, ends, lower, upper),
            lambda gap: gap["start"] < gap["end"],
        )
        merged = bind(
            gaps,
            lambda bound_gaps: _find_gaps(
                bound_gaps["start"], bound_gaps["end"], lower, upper
            ),
        )
        return when(size(bound) > 0, merged).otherwise(array())

    return bind(spans, merge)


def covered_length(spans: Column) -> Column:
    """Return the total length of ``spans``, which must not overlap."""
    return array_sum(transform(spans, lambda x: x["end"] - x["start"]))


def replace_runs(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each of the sorted, disjoint ``spans`` in ``text``. Offsets are in bytes for binary input."""

    def slice_text(source: Column, start: Column, end: Column) -> Column:
        return substring(source, (start + 1).cast("int"), (end - start).cast("int"))

    def extract_segments(block: Column) -> Column:
        offset = block[0]["start"]
        return bind(
            slice_text(text, offset, element_at(block, -1)["end"]),
            lambda chunk: transform(
                block,
                lambda x: slice_text(chunk, x["start"] - offset, x["end"] - offset),
            ),
        )

    gaps = bind(
        spans,
        lambda bound: _find_gaps(bound["start"], bound["end"], lit(0), length(text)),
    )
    joined = array_join(
        flatten(transform(_blocks(gaps), extract_segments)).cast("array<string>"),
        replacement,
    )
    return when(text.isNotNull(), joined)
