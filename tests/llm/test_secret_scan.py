"""Tests for secret scanning and redaction. All keys, tokens and passwords are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from barloom.llm import queries
from barloom.llm.randomness import (
    MIXED_CASE_ALPHABETS,
    ONE_CASE_ALPHABETS,
    randomness_tests,
    two_sided_tail,
)
from barloom.llm.secret_scan import compute_fdr_thresholds, redact_secrets, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    to_multiset,
    generate_text,
    records,
    table,
    with_colliding_columns,
)

ALPHABETS = ONE_CASE_ALPHABETS | MIXED_CASE_ALPHABETS
PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "usr/local/share/applications/editor",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "a1b2a1b2a1b2a1b2a1b2a1",
    "-" * 40,
    "10000000000000000000000",
]


def key(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_pattern_spans(text):
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        {"start": start, "kind": kind, "end": end}
        for start, _, kind, end in sorted(matches)
    ]


def test_pattern_spans_match_reference_regex_search(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 PassWord : 'hunter22' é api_key=abc12 APIKEY\"=abc123",
        "token=token = abcdefgh",
        "toKen=abcdefgh secret\t=abcdefgh",
        f"AKIA{'Z' * 15} AKIA{'Z' * 16}x{'a' * 23} {'0' * 24}",
        f'token = "{key(1, ALPHABETS["hex"], 40)}"',
        " ü ".join(f"passwd={number:06d}" for number in range(1_500)),
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (None, texts[-2])]
    result_rows = records(scan_secrets(with_colliding_columns(table(spark, rows))))
    assert to_multiset(
        (row["doc_id"], row["text"]) for row in result_rows
    ) == to_multiset(rows)
    for row in result_rows:
        assert [
            span for span in row["secrets"] if span["kind"] != "random"
        ] == find_pattern_spans(row["text"])
    assert_input_columns_preserved(result_rows, ["secrets"])


def test_detects_single_minimum_length_secret_of_each_kind_in_any_context(spark):
    min_length_secrets = [
        "token:a.b.c.",
        "SECRET' =  '======",
        f"AKIA{'Z' * 16}",
        "f" * 24,
    ]
    affixes = ["", " ", "\n", "😀", "x"]
    texts = [
        f"{prefix}{secret[:end]}{suffix}"
        for secret in min_length_secrets
        for end in (None, -1)
        for prefix in affixes
        for suffix in affixes
    ]
    for row in records(scan_secrets(table(spark, enumerate(texts)))):
        assert [
            span for span in row["secrets"] if span["kind"] != "random"
        ] == find_pattern_spans(row["text"])
    single_key_df = table(spark, [(1, f"😀{key(1, ALPHABETS['base62'], 20)}")])
    assert scan_secrets(single_key_df).first().secrets == [(1, "random", 21)]


def test_detects_random_keys_in_every_encoding_without_false_positives(spark):
    keys = [
        key(seed, alphabet, 24 + seed)
        for alphabet in ALPHABETS.values()
        for seed in range(30)
    ]
    docs_df = table(
        spark, enumerate(f"ü {token} ." for token in [*keys, *NON_SECRETS * 5])
    )
    flagged_tokens = {
        row["text"][span["start"] : span["end"]]
        for row in records(scan_secrets(docs_df))
        for span in row["secrets"]
        if span["kind"] == "random"
    }
    assert flagged_tokens <= set(keys) and len(flagged_tokens) >= 0.97 * len(keys)


def test_each_randomness_test_rejects_its_target_pattern_and_few_random_tokens(spark):
    hex_alphabet = ALPHABETS["hex"]
    non_random_tokens = {
        "symbols": key(1, "05af", 64),
        "classes": key(2, "abcdefghijklmnopqrstuvwxyz", 30),
        "runs": "".join(
            low + high
            for low, high in zip(key(3, "01234567", 32), key(4, "89abcdef", 32))
        ),
        "serial": "".join(sorted(hex_alphabet * 4)),
    }
    random_tokens = [
        (name, key(seed, alphabet, 200))
        for name, alphabet in ALPHABETS.items()
        for seed in range(40)
    ]
    tokens_df = table(
        spark, [*non_random_tokens.items(), *random_tokens], "name string, token string"
    )
    result_rows = records(
        tokens_df.select("name", randomness_tests(col("token")).alias("tests"))
    )
    assert all(
        row["tests"][row["name"]] < 1e-5
        for row in result_rows
        if row["name"] in non_random_tokens
    )
    random_token_rows = [row for row in result_rows if row["name"] in ALPHABETS]
    assert (
        Counter(row["tests"]["encoding"] == row["name"] for row in random_token_rows)[
            False
        ]
        <= 2
    )
    assert sum(row["tests"]["p"] < 0.05 for row in random_token_rows) <= 0.1 * len(
        random_tokens
    )


def test_two_sided_normal_tail_matches_erfc(spark):
    z_scores = [0.0, -1.0, 1.96, 4.0]
    p_values = (
        spark.range(1).select(*(two_sided_tail(lit(z)) for z in z_scores)).first()
    )
    assert list(p_values) == pytest.approx(
        [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores], rel=1e-2
    )


def test_fdr_thresholds_depend_on_non_random_fraction_per_token_length(spark):
    keys = [key(seed, ALPHABETS["base62"], 66) for seed in range(50)]
    docs_df = table(spark, enumerate(["x" * 20, *keys]))
    assert set(compute_fdr_thresholds(docs_df, 0.001)) == {"base62:8"}


def test_low_p_value_key_is_still_flagged_when_duplicated(spark):
    keys_df = table(
        spark, enumerate(key(seed, ALPHABETS["base62"], 40) for seed in range(600))
    )
    low_p_row = keys_df.where(
        randomness_tests(col("text"))["p"].between(0.002, 0.007)
    ).first()
    docs_df = keys_df.union(table(spark, [low_p_row] * 5_000))
    assert scan_secrets(docs_df).where(
        col("doc_id") == low_p_row.doc_id
    ).first().secrets == [(0, "random", 40)]


def test_redaction_masks_overlapping_spans_once_and_preserves_other_data(spark):
    assignments = [f"é{number} token={number:06d}" for number in range(600)]
    texts = [
        None,
        "",
        generate_text(1, 50),
        f'é token = "{key(1, ALPHABETS["hex"], 40)}" 😀',
        " ".join(assignments),
    ]
    expected = [
        *texts[:3],
        'é #" 😀',
        " ".join(f"é{number} #" for number in range(600)),
    ]
    docs_df = with_colliding_columns(
        table(spark, enumerate(texts)).withColumn("n_chars", lit(-1))
    )
    redacted_rows = sorted(
        records(redact_secrets(docs_df, "#", length_column="n_chars")),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in redacted_rows] == expected
    assert [row["n_chars"] for row in redacted_rows] == [
        -1,
        -1,
        -1,
        *map(len, expected[3:]),
    ]
    assert_input_columns_preserved(redacted_rows)


def test_empty_table_has_no_secrets(spark):
    assert scan_secrets(table(spark, [])).isEmpty()


def test_secret_spans_query_matches_reference_without_shuffle_or_python_udfs(
    spark, small_tables, capsys
):
    report_df = queries.secret_spans(spark, small_tables)
    report_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
    texts = dict(
        spark.read.parquet(f"{small_tables}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    for row in records(report_df):
        expected = [
            f"{span['kind']}:{span['start']}:{span['end']}"
            for span in find_pattern_spans(texts[row["doc_id"]])
        ]
        assert re.findall(r"(?:assign|access|hex)[:\d]+", row["spans"]) == expected
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected)
