"""Tests for SimHash grouping against reference fingerprints and brute-force connected components."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from barloom.llm import queries, simhash
from barloom.llm.kernels.fingerprints import (
    MAX_LANE_MASKS,
    compute_simhashes,
    lane_masks,
)
from barloom.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    to_multiset,
    generate_text,
    records,
    table,
    with_colliding_columns,
)


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def connected_components(fingerprints, radius=3):
    """Map each document ID to the smallest ID in its connected component."""
    groups = []
    for doc_id, bits in fingerprints.items():
        adjacent_groups = [
            group
            for group in groups
            if any(
                (bits ^ fingerprints[other_id]).bit_count() <= radius
                for other_id in group
            )
        ]
        groups = [group for group in groups if group not in adjacent_groups] + [
            {doc_id}.union(*adjacent_groups)
        ]
    return {doc_id: min(group) for group in groups for doc_id in group}


@given(st.lists(st.none() | st.text("aAbÉ😀\x00\x1c \t\r\n", max_size=30), max_size=6))
def test_fingerprints_match_reference(texts):
    assert compute_simhashes(pa.array(texts, pa.string()), 3).tolist() == [
        to_signed_int64(fingerprint(text)) for text in texts
    ]


@given(st.sets(st.integers(0, 63), max_size=63), st.integers(0, 40))
def test_fingerprints_within_radius_match_under_at_least_one_mask(
    differing_bits, bucket_bits
):
    masks = lane_masks(len(differing_bits), 1 << bucket_bits)
    assert len(masks) <= MAX_LANE_MASKS
    assert any(mask & sum(1 << bit for bit in differing_bits) == 0 for mask in masks)


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(1, 4), (10**9, 4), (10**11, 10), (10**13, 20)]
)
def test_bucket_size_stays_bounded_as_corpus_grows(n_fingerprints, n_masks):
    n_buckets = n_fingerprints // simhash.BUCKET_ROWS + 1
    masks = lane_masks(3, n_buckets)
    assert len(masks) == n_masks
    assert all(1 << (mask % 2**64).bit_count() >= n_buckets for mask in masks)


@pytest.mark.parametrize(
    ("radius", "lane_rows", "tile_rows", "is_huge"),
    [(3, 50, 4, False), (3, 50, 4, True), (0, 1_000, 1_000, False)],
)
def test_grouping_preserves_edges_across_buckets_and_tiles(
    spark, monkeypatch, radius, lane_rows, tile_rows, is_huge
):
    if is_huge:
        monkeypatch.setattr(
            simhash, "lane_masks", lambda radius, _: lane_masks(radius, 1 << 22)
        )
    rng, values = random.Random(1), [0, 7, 2**64 - 1, 2**63 - 1]
    for _ in range(30):
        values.append(rng.getrandbits(64))
        for _ in range(6):
            values.append(
                values[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
            )
    values += [values[9] ^ 1 << bit for bit in range(64)] + [values[20]] * 130
    fingerprints = dict(enumerate(rng.sample(values, len(values))))
    fingerprints_df = table(
        spark,
        ((doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()),
        "doc_id long, fingerprint long",
    )
    grouped_df = group_fingerprints(fingerprints_df, radius, lane_rows, tile_rows)
    assert to_multiset(grouped_df.select("doc_id", "root.first_id")) == to_multiset(
        connected_components(fingerprints, radius).items()
    )


def test_groups_large_component_without_broadcast(spark, at_scale):
    values = [0] * 30 + [1 << bit for bit in range(40)] + [-1]
    grouped_df = group_fingerprints(
        table(spark, enumerate(values), "doc_id long, fingerprint long"), tile_rows=8
    )
    assert to_multiset(grouped_df.select("root.first_id")) == {(0,): 70, (70,): 1}


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    long_text = generate_text(1, 30_000)
    unique_text = generate_text(2, 40)
    duplicate_text = generate_text(3, 40)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (21, long_text),
        (20, long_text.upper().lower() + " more"),
        (None, long_text),
    ]
    rows += [
        (None, unique_text),
        (30, duplicate_text),
        (30, duplicate_text),
        (31, duplicate_text),
        (31, "shares only its id"),
    ]
    deduplicated_rows = records(
        drop_near_duplicates(with_colliding_columns(table(spark, rows)))
    )
    expected = [
        rows[0],
        *rows[3:8],
        rows[9],
        (None, unique_text),
        (30, duplicate_text),
        rows[-1],
    ]
    assert to_multiset(
        (row["doc_id"], row["text"]) for row in deduplicated_rows
    ) == to_multiset(expected)
    assert_input_columns_preserved(deduplicated_rows)


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).isEmpty()


def test_simhash_groups_query_matches_brute_force(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in connected_components(fingerprints).items()
    ]
    assert to_multiset(queries.simhash_groups(spark, small_tables)) == to_multiset(
        expected
    )
