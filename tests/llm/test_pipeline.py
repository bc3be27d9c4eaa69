"""End-to-end tests for the corpus pipeline, with documents targeting each stage. All texts and secrets are synthetic."""

import pytest

import corpus_pipeline
from barloom.llm.staging import stage
from tests.llm.corpora import (
    assert_input_columns_preserved,
    generate_text,
    records,
    table,
    with_colliding_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(900, 30)
CLEAN, JUNK = range(40), range(40, 60)
COPY, NEAR_COPY, LEAK, SECRET, BLANK = range(60, 65)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {n: generate_text(n, 150) for n in CLEAN} | {
        n: generate_text(n, 80).replace(" ", "$$$ ") for n in JUNK
    }
    texts |= {
        0: generate_text(0, 20_000),
        COPY: texts[1],
        NEAR_COPY: f"{generate_text(0, 20_000)} extra",
        BLANK: None,
    }
    texts |= {
        LEAK: f"{generate_text(LEAK, 150)} {BENCHMARK_TEXT}",
        SECRET: f"{generate_text(SECRET, 150)} password=made-up-42",
    }
    docs = [
        (n, text, None, [None, "web"][n % 2], len(text or ""))
        for n, text in texts.items()
    ]
    tables = {
        "documents": with_colliding_columns(
            table(
                spark,
                [*docs, docs[2], (None, generate_text(99, 150), "en", "web", None)],
                DOCUMENT_SCHEMA,
            )
        ),
        "labels": table(
            spark,
            [(n, int(n in CLEAN)) for n in [*CLEAN, *JUNK]],
            "doc_id long, quality int",
        ),
        "benchmark": table(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, folder):
    docs, rows_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), {}
    input_dtypes = docs.dtypes
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, folder), name)
        rows_by_stage[name] = [row for row in records(docs) if row["doc_id"] != BLANK]
        assert name == "packing" or docs.dtypes == input_dtypes

    def get_doc_ids(stage_name):
        return sorted(
            -1 if row["doc_id"] is None else row["doc_id"]
            for row in rows_by_stage[stage_name]
        )

    assert get_doc_ids("quality") == sorted(
        [-1, *CLEAN, 2, COPY, NEAR_COPY, LEAK, SECRET]
    )
    assert get_doc_ids("near_dedup") == [-1, *CLEAN, LEAK, SECRET]
    assert (
        get_doc_ids("decontamination")
        == get_doc_ids("secrets")
        == sorted(set(get_doc_ids("packing")))
        == [-1, *CLEAN, SECRET]
    )
    (redacted,) = [
        row
        for row in rows_by_stage["secrets"]
        if row not in rows_by_stage["decontamination"]
    ]
    assert (redacted["text"], redacted["n_chars"]) == (
        f"{generate_text(SECRET, 150)} [REDACTED]",
        len(redacted["text"]),
    )
    assert_input_columns_preserved(rows_by_stage["secrets"])


def test_empty_corpus_passes_through_all_stages(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
