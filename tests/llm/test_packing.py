"""Tests that packed sequences contain every token exactly once, in the order of a simulated weighted round-robin."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from barloom.llm import queries
from barloom.llm.corpus import default_tokenizer_file
from barloom.llm.kernels import tokens
from barloom.llm.kernels.round_robin import UNITS_PER_TOKEN, WeightedRoundRobin
from barloom.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    records,
    table,
    with_colliding_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
TOKENIZER_EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*"aÉßяΣİ1's.,=< \n\x1c\x85\u0301\u0338", "<|endoftext|>"])
).map("".join)
QUEUES = st.tuples(
    st.lists(st.integers(1, 15), min_size=1, max_size=4), st.integers(1, 30)
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    assert tokens.can_encode_by_word(tokenizer.to_str())
    return tokens.Encoder(tokenizer.to_str(), True, 1, "<u2")


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_full_and_gapless(pieces, window):
    position = 0
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert divmod(position, window) == (piece["sequence_id"], piece["offset"])
        assert 0 < piece["length"] <= window - piece["offset"]
        position += piece["length"]


def source_mix_per_sequence(pieces):
    by_sequence = defaultdict(Counter)
    for piece in pieces:
        by_sequence[piece["sequence_id"]][piece["source"]] += piece["length"]
    return [by_sequence[sequence_id] for sequence_id in range(len(by_sequence))]


@settings(deadline=None)
@given(st.lists(st.text() | TOKENIZER_EDGE_CASE_TEXTS, min_size=1))
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "MAX_REMEMBERED_WORDS", 20)
        encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == [
        encode_with_eos(tokenizer, text) for text in texts
    ]


def test_encoding_matches_tokenizer_for_low_code_points_in_any_word_position(
    tokenizer, encoder
):
    texts = [
        f"{c} {c}a A{c} a{c}{c}z {c}. {c}'s é{c}!? {c}\u0301,"
        for c in map(chr, range(0x900))
    ]
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == [
        encode_with_eos(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize(
    "change", ["added word", "short runs", "decomposed accents", "no normalizer"]
)
def test_alphabetic_word_encoding_matches_custom_tokenizer(change):
    custom_tokenizer = Tokenizer.from_file(default_tokenizer_file())
    if change == "added word":
        custom_tokenizer.add_tokens(["zzqu"])
    elif change == "short runs":
        custom_tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex(r"\p{L}{1,5}|\S"), "removed", invert=True
        )
    else:
        custom_tokenizer.normalizer = (
            normalizers.NFD() if change == "decomposed accents" else None
        )
    texts = [
        "aZZQUb buzzquiz",
        "Übergrößenträger, café. Été",
        "internationalization's",
        ".",
    ]
    encoded = (
        tokens.Encoder(custom_tokenizer.to_str(), True, 1, "<u2")
        .encode(pa.array(texts))
        .to_pylist()
    )
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == [
        encode_with_eos(custom_tokenizer, text) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(QUEUES, min_size=1, max_size=4), st.integers(1, 12))
def test_token_positions_match_simulated_round_robin(queues, round_tokens):
    scheduler = WeightedRoundRobin(
        [sum(sizes) for sizes, _ in queues],
        [weight for _, weight in queues],
        round_tokens,
    )
    docs = [
        (queue, sum(sizes[:i]), size)
        for queue, (sizes, _) in enumerate(queues)
        for i, size in enumerate(sizes)
    ]
    pending = [
        [(d, i) for d, doc in enumerate(docs) if doc[0] == q for i in range(doc[2])]
        for q in range(len(queues))
    ]
    deficits, stream = [0] * len(queues), []
    while any(pending):
        for queue, quantum in enumerate(scheduler.quanta):
            n_tokens, deficits[queue] = divmod(
                deficits[queue] + quantum, UNITS_PER_TOKEN
            )
            stream += pending[queue][:n_tokens]
            del pending[queue][:n_tokens]
    pieces = scheduler.place(*np.array(docs).T).cut_at_multiples(5)
    actual = [
        (position + i, (doc, start + i))
        for doc, start, length, position in zip(
            pieces.doc, pieces.start, pieces.length, pieces.position
        )
        for i in range(length)
    ]
    assert sorted(actual) == list(enumerate(stream))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_every_token_of_edge_case_rows_exactly_once(spark, name):
    tokenizer_file = str(Path(os.environ["TOKENIZER_DIR"], name))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 25_000),
        *(generate_text(n, n) for n in range(30)),
    ]
    rows = [
        (n, text, [None, "hot", "hot", f"own {n}"][n % 4])
        for n, text in enumerate(texts)
    ]
    rows += [rows[4], (4, "same id", "hot"), (None, "no id", "")]
    packed = pack_documents(
        with_colliding_columns(table(spark, rows, DOCUMENT_SCHEMA)),
        tokenizer_file,
        window=64,
        max_queues=3,
    )
    pieces = records(packed)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)
    assert_full_and_gapless(pieces, 64)
    assert to_multiset(
        (piece["doc_id"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    ) == to_multiset(
        (doc_id, *token)
        for doc_id, text, _ in rows
        for token in enumerate(encode_with_eos(reference_tokenizer, text))
    )
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed))
    }
    assert all(
        sequences[piece["sequence_id"]].startswith(piece["ids"], 4 * piece["offset"])
        for piece in pieces
    )


def test_sequences_respect_weights_until_a_source_is_exhausted(spark):
    rows = [(n, "a " * 99, source) for n, source in enumerate("abc" * 6)]
    pieces = records(
        pack_documents(
            table(spark, rows, DOCUMENT_SCHEMA),
            default_tokenizer_file(),
            100,
            weights={"b": 0.5},
        )
    )
    assert (
        source_mix_per_sequence(pieces)
        == [{"a": 25, "b": 50, "c": 25}] * 12 + [{"a": 50, "c": 50}] * 6
    )


def test_sequences_preserve_source_mix_with_a_thousand_sources(spark):
    sizes = [100] * 300 + [30] * 300 + [3] * 400
    rows = [
        (2 * n + i, "a " * (size - 1), f"site {n}")
        for n, size in enumerate(sizes)
        for i in range(2)
    ]
    pieces = records(
        pack_documents(table(spark, rows, DOCUMENT_SCHEMA), default_tokenizer_file())
    )
    assert_full_and_gapless(pieces, 2048)
    totals = sum(source_mix_per_sequence(pieces), Counter())
    assert totals == {f"site {n}": 2 * size for n, size in enumerate(sizes)}
    shares = {source: 2048 * n / totals.total() for source, n in totals.items()}
    # A round-robin turn at a sequence boundary may fall in either sequence.
    for mixture in source_mix_per_sequence(pieces)[:-1]:
        assert all(
            abs(mixture[source] - share) <= share + 2
            for source, share in shares.items()
        )
    emitted_tokens = Counter()
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (
            piece["doc_id"] % 2 * piece["doc_tokens"] + piece["start"]
            == emitted_tokens[piece["source"]]
        )
        emitted_tokens[piece["source"]] += piece["length"]


@pytest.mark.parametrize("pad_to, n_pads", [(8, 5), (2, 0)])
def test_pads_short_sequences_without_truncating(spark, tokenizer, pad_to, n_pads):
    pieces = pack_documents(
        table(spark, [(1, "a " * 10, "web")], DOCUMENT_SCHEMA),
        default_tokenizer_file(),
        8,
    )
    sequences = sorted(assemble_sequences(pieces, pad_to, pad_id=40_000).collect())
    ids = encode_with_eos(tokenizer, "a " * 10)
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        ids[:8],
        ids[8:] + [40_000] * n_pads,
    ]
    assert [sum(row.piece_lengths) for row in sequences] == [8, 3]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        table(spark, [], DOCUMENT_SCHEMA), default_tokenizer_file()
    ).isEmpty()


def test_sequences_preserve_corpus_source_mix(spark, small_tables, tokenizer):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    token_ids_by_doc = {
        doc.doc_id: np.array(encode_with_eos(tokenizer, doc.text), "<u4")
        for doc in docs
    }
    pieces = records(queries.packed_pieces(spark, small_tables))
    assert_full_and_gapless(pieces, 2048)
    for piece in pieces:
        token_ids = token_ids_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
    totals = sum(source_mix_per_sequence(pieces), Counter())
    assert totals.total() == sum(map(len, token_ids_by_doc.values()))
    for mixture in source_mix_per_sequence(pieces)[:-1]:
        assert all(
            abs(mixture[source] - 2048 * n / totals.total()) <= len(totals)
            for source, n in totals.items()
        )
