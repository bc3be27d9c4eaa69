"""Tests that benchmark contamination is detected at any position, with no false positives."""

import re
from dataclasses import replace

import pyarrow as pa
import pytest

from barloom.llm import queries, queries_sql
from barloom.llm.decontamination import decontaminate, find_contamination
from barloom.llm.kernels.windows import index_windows, scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    to_multiset,
    generate_text,
    records,
    table,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows, run_sql

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(len(item_words), 10)
        ngrams = {
            item_words[i : i + width] for i in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("max_bytes", [1 << 20, 150], ids=["one broadcast", "in parts"])
def test_contamination_matches_brute_force(spark, max_bytes):
    item_words = generate_text(1, 25).split()
    items = [
        (9, " ".join(item_words)),
        (10, " ".join(item_words[5:17])),
        (2, "two, words"),
        (None, "one"),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "_\n".join(item_words[3:13]).replace("a", "A"),
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        " ".join([*item_words[:12], "break", *item_words[5:]]),
        f"{generate_text(2, 30_000)} {' '.join(item_words)}",
    ]
    rows = [*enumerate(texts), (None, texts[8]), (None, texts[8])]
    docs = with_colliding_columns(table(spark, rows))
    actual = records(
        find_contamination(
            docs, table(spark, items + items[:1], ITEM_SCHEMA), 10, max_bytes
        )
    )
    assert to_multiset((row["doc_id"], row["text"]) for row in actual) == to_multiset(
        rows
    )
    for row in actual:
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
        ) == brute_force_contamination(row["text"], items)
    assert_input_columns_preserved(actual, ["n_words"])


def test_hash_collision_is_not_a_match():
    window_index = index_windows(["1"], pa.array(["a b c"]), 3)
    colliding_index = replace(window_index, data=b"x y z ")
    assert [
        next(scan(pa.array(["a b c"]), index))["item_ids"]
        for index in (window_index, colliding_index)
    ] == [["1"], []]


def test_removes_contaminated_spans_or_documents(spark):
    docs = table(spark, enumerate([None, "clean é", "😀 (Ü b, C d) é ü b"]))
    benchmark = table(spark, [(1, "Ü b c d")], ITEM_SCHEMA)
    assert to_multiset(decontaminate(docs, benchmark, "documents", 3)) == to_multiset(
        [(0, None), (1, "clean é")]
    )
    assert to_multiset(decontaminate(docs, benchmark, "spans", 3)) == to_multiset(
        enumerate([None, "clean é", "😀 () é ü b"])
    )


def test_length_column_is_updated_only_for_modified_texts(spark):
    rows = [
        (0, None, None),
        (1, "clean é", 99),
        (2, "😀 b c d é", 9),
        (3, "b c d", None),
    ]
    docs = with_colliding_columns(
        table(spark, rows, "doc_id long, text string, n_chars long")
    )
    actual = records(
        decontaminate(
            docs,
            table(spark, [(1, "b c d")], ITEM_SCHEMA),
            "spans",
            3,
            length_column="n_chars",
        )
    )
    expected = [(None, None), ("clean é", 99), ("😀  é", 4), ("", 0)]
    assert to_multiset((row["text"], row["n_chars"]) for row in actual) == to_multiset(
        expected
    )
    assert_input_columns_preserved(actual)


def test_empty_tables(spark):
    assert (
        decontaminate(
            table(spark, [(1, "text")]), table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert find_contamination(
        table(spark, []), table(spark, [(1, "text")], ITEM_SCHEMA)
    ).isEmpty()


def test_benchmark_overlap_matches_sql_without_shuffle(spark, small_tables, capsys):
    overlap = queries.benchmark_overlap(spark, small_tables)
    assert_same_rows(overlap, run_sql(queries_sql.BENCHMARK_OVERLAP, small_tables))
    overlap.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("benchmark_hits(") == 1
