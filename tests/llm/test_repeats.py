"""Tests for BWT merging and substring deduplication against brute-force references."""

from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.kernels import bwt
from barloom.llm.kernels.anchors import anchor_runs
from barloom.llm.kernels.arrays import flatten_bytes
from barloom.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    to_multiset,
    spans_to_tuples,
    generate_text,
    records,
    find_contiguous_runs,
    table,
    with_colliding_columns,
)

BYTE_STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=14).map(bytes)


def brute_force_remove_repeats(rows, window_length):
    """Yield (doc_id, original bytes, removed spans, remaining bytes) for each row."""
    docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: -doc[1]):
        min_rank_by_window.update(
            (data[i : i + window_length], rank)
            for i in range(len(data) - window_length + 1)
        )
    for doc_id, rank, data in docs:
        starts = [
            i
            for i in range(len(data) - window_length + 1)
            if min_rank_by_window[data[i : i + window_length]] < rank
        ]
        removed_offsets = {
            i
            for start, end in find_contiguous_runs(starts)
            for i in range(start, end - 1 + window_length)
        }
        yield doc_id, data, tuple(find_contiguous_runs(removed_offsets)), bytes(
            byte for i, byte in enumerate(data) if i not in removed_offsets
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 16),
)
def test_bwt_merge_matches_naive_suffix_sort(shards, depth):
    texts = [
        bwt.append_end_markers(*flatten_bytes(pa.array(strings, pa.binary())))[0]
        for strings in shards
    ]
    merged, lcp = bwt.merge([bwt.transform(text) for text in texts], depth)
    strings = sum(shards, [])
    suffixes = [
        string[i:][:depth] for string in strings for i in range(len(string) + 1)
    ]
    preceding_symbols = [
        symbol
        for string in strings
        for symbol in (bwt.END_MARKER, *(byte + 1 for byte in string))
    ]
    merged_suffixes = [suffixes[position] for position in merged.positions]
    assert sorted(merged.positions) == list(
        range(len(suffixes))
    ) and merged_suffixes == sorted(suffixes)
    assert merged.symbols.tolist() == [
        preceding_symbols[position] for position in merged.positions
    ]
    assert lcp.tolist() == [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(merged_suffixes, merged_suffixes[1:])
        ),
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab", max_size=40), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(texts, length):
    runs = anchor_runs(pa.array(texts, pa.string()), length)
    windows = [
        (row, i, anchor)
        for row, start, end, anchor in zip(runs.row, runs.start, runs.end, runs.anchor)
        for i in range(start, end - length + 1)
    ]
    expected = [
        (row, i)
        for row, text in enumerate(texts)
        for i in range(len(text or "") - length + 1)
    ]
    assert [(row, i) for row, i, _ in windows] == expected
    window_anchor_pairs = {
        (texts[row][i : i + length], anchor) for row, i, anchor in windows
    }
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))


@pytest.mark.parametrize(
    ("length", "group_bytes"), [(50, 1 << 20), (12, 48)], ids=["usual", "hot anchors"]
)
def test_removes_exactly_the_bytes_duplicated_from_earlier_documents(
    spark, length, group_bytes
):
    passage = generate_text(1, 60)
    boundary_text = "".join(f"{number:02d}" for number in range(25))
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 9)} {passage} {generate_text(-seed - 500, 9)}"
            for seed in range(10, 50)
        ),
        *(
            boundary_text,
            f"<{boundary_text}>",
            f"[{boundary_text[:49]}]",
            boundary_text[:25],
            boundary_text[25:],
            "a" * 70,
            f"é{boundary_text}é",
            f"è{boundary_text}è",
        ),
        generate_text(3, 30) * 3,
        *[generate_text(6, 20), f"copied {passage}", "short"] * 10,
        long_text,
        f"{long_text[-200:]} {long_text[:200]}",
    ]
    rows = [
        *enumerate(texts, -5),
        (None, passage),
        (None, generate_text(4, 30)),
        (None, generate_text(4, 30)),
    ]
    rows += [
        (900, generate_text(5, 30)),
        (900, generate_text(5, 30)),
        (900, passage),
        (2**40, generate_text(5, 30)),
    ]
    result_rows = records(
        remove_repeats(
            with_colliding_columns(table(spark, reversed(rows))), length, group_bytes
        )
    )
    assert to_multiset(
        (
            row["doc_id"],
            (row["text"] or "").encode(),
            tuple(spans_to_tuples(row["removed"])),
            row["kept"],
        )
        for row in result_rows
    ) == to_multiset(brute_force_remove_repeats(rows, length))
    assert_input_columns_preserved(result_rows, ["removed", "kept"])


def test_deduplicates_large_group_without_broadcast(spark, at_scale):
    text = generate_text(1, 20)
    result_df = remove_repeats(table(spark, enumerate([text] * 40 + ["short"])))
    assert to_multiset(result_df.select("kept")) == {
        (text.encode(),): 1,
        (b"",): 39,
        (b"short",): 1,
    }


def test_empty_table_has_no_repeats(spark):
    assert remove_repeats(table(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    assert to_multiset(queries.repeated_passages(spark, small_tables)) == to_multiset(
        (
            doc_id,
            len(data),
            len(data) - len(remaining_bytes),
            len(removed_spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, data, removed_spans, remaining_bytes in brute_force_remove_repeats(
            rows, 50
        )
    )
