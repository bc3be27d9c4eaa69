"""Tests for multi-index Hamming search against a brute-force k-NN reference."""

import random

import numpy as np
import pytest

from barloom.llm import queries
from barloom.llm.hamming_search import nearest_codes, binary_quantize
from barloom.llm.kernels import multi_index
from tests.llm.corpora import to_multiset, table, with_colliding_columns

CODE_SCHEMA = "id long, code binary"


def brute_force_knn(query_rows, rows, k):
    for query_id, query in query_rows:
        candidates = [
            (int.from_bytes(code) ^ int.from_bytes(query), row_id)
            for row_id, code in rows
            if len(code) == len(query)
        ]
        nearest = sorted(
            (diff_bits.bit_count(), row_id) for diff_bits, row_id in candidates
        )[:k]
        yield from (
            (query_id, rank, row_id, distance)
            for rank, (distance, row_id) in enumerate(nearest, 1)
        )


@pytest.mark.parametrize(
    ("n_rows", "n_bytes", "k"),
    [(1, 1, 3), (7, 2, 10), (900, 8, 10), (300, 17, 4), (400, 1, 5)],
)
def test_index_is_exact_for_any_size_and_code_length(monkeypatch, n_rows, n_bytes, k):
    monkeypatch.setattr(multi_index, "CANDIDATES_AT_ONCE", 500)
    rng = np.random.default_rng(n_rows)
    codes = rng.integers(256, size=(n_rows, n_bytes), dtype=np.uint8)
    codes[::3] = codes[0]
    query_codes = np.vstack([codes[:10], ~codes[:10]])
    actual = multi_index.MultiIndex(codes, k).search(query_codes).T.tolist()
    expected = brute_force_knn(
        enumerate(map(bytes, query_codes)), list(enumerate(map(bytes, codes))), k
    )
    assert actual == [
        [query_id, distance, row_id] for query_id, _, row_id, distance in expected
    ]


def test_sharded_and_blocked_search_finds_all_neighbours(spark):
    rng = random.Random(1)
    valid_rows = [
        (n, b"same" if n % 3 == 0 else rng.randbytes(4)) for n in range(150)
    ] + [(200, b"x"), (201, b"y")]
    rows = [*valid_rows, *valid_rows[:9], (None, b"same"), (300, None), (301, b"")]
    query_rows = [
        *valid_rows[::10],
        valid_rows[0],
        (None, b"same"),
        (300, None),
        (400, b"no such length"),
    ]
    actual = nearest_codes(
        *(
            with_colliding_columns(table(spark, side, CODE_SCHEMA))
            for side in (query_rows, rows)
        ),
        4,
        40,
        5,
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_knn(valid_rows[::10], valid_rows, 4)
    )


def test_empty_queries_or_corpus_return_no_neighbours(spark):
    empty_df = table(spark, [], CODE_SCHEMA)
    non_empty_df = table(spark, [(1, b"a")], CODE_SCHEMA)
    assert (
        nearest_codes(empty_df, non_empty_df)
        .union(nearest_codes(non_empty_df, empty_df))
        .isEmpty()
    )


def test_binary_quantize_packs_signs_into_bits(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 3.0, 4.0, 5.0],),
        (None,),
        ([],),
    ]
    codes = table(spark, vectors, "vector array<float>").select(
        binary_quantize("vector")
    )
    assert to_multiset(codes) == to_multiset(
        [(bytes([0b10000111, 0b10000000]),), (b"",), (b"",)]
    )


def test_nearest_embeddings_match_brute_force(spark, medium_tables):
    vectors = spark.read.parquet(f"{medium_tables}/embeddings.parquet")[
        "vec_id", "embedding"
    ].collect()
    rows = [
        (vec_id, np.packbits(np.array(vector) > 0).tobytes())
        for vec_id, vector in vectors
    ]
    expected = brute_force_knn([row for row in rows if row[0] % 20 == 0], rows, 10)
    assert to_multiset(queries.nearest_embeddings(spark, medium_tables)) == to_multiset(
        expected
    )
