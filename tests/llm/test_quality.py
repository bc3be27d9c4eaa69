"""Tests for the quality classifier, evaluated on held-out data."""

import pytest
from pyspark.sql.functions import avg

from barloom.llm import queries
from barloom.llm.corpus import read_table
from barloom.llm.kernels.subwords import Settings
from barloom.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    generate_text,
    records,
    table,
    with_colliding_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
FAST_SETTINGS = Settings(bucket_bits=14, min_steps=1_500)


def generate_low_quality_text(seed):
    """Generate either uppercase text with exclamation marks or a single repeated word."""
    return (
        generate_text(seed, 40).upper().replace(" ", "!! ")
        if seed % 4
        else f"{generate_text(seed, 1)} " * 40
    )


@pytest.fixture(scope="module")
def examples(spark):
    docs = [
        (n, generate_text(n, 40) if n % 2 else generate_low_quality_text(n))
        for n in range(80)
    ] + [(None, "x"), (90, None)]
    labels = [(n, n % 2) for n in range(80)] + [
        (None, 1),
        (90, 0),
        (3, None),
        (5, 7),
        (7, 1),
        (999, 0),
    ]
    return with_colliding_columns(table(spark, docs + docs[:3])), table(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples, FAST_SETTINGS)


def test_drops_only_low_quality_documents_from_unseen_data(spark, model):
    texts = [
        *(generate_text(n, 40) for n in range(100, 110)),
        generate_text(1, 50_000),
        *map(generate_low_quality_text, range(200, 210)),
    ]
    filtered_rows = records(
        drop_low_quality(
            with_colliding_columns(table(spark, enumerate(texts))), model, 0.3
        )
    )
    assert sorted(row["doc_id"] for row in filtered_rows) == list(range(11))
    assert_input_columns_preserved(filtered_rows)


def test_score_depends_only_on_full_text(spark, model):
    text_with_bad_suffix = generate_text(1, 2_000) + generate_low_quality_text(1) * 400
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, text_with_bad_suffix]),
        *((None, text) for text in reversed(EDGE_CASE_TEXTS)),
    ]
    scores = {}
    for row in records(
        score_quality(with_colliding_columns(table(spark, rows)), model)
    ):
        assert (
            0 <= row["score"] <= 1
            and scores.setdefault(row["text"], row["score"]) == row["score"]
        )
    assert scores[None] == scores[""] and scores[text_with_bad_suffix] < 0.3


def test_training_does_not_depend_on_partitioning(examples, model):
    docs_df, labels_df = examples
    assert (
        fit_quality_model(docs_df.repartition(5), labels_df, FAST_SETTINGS).embeddings
        == model.embeddings
    ).all()


@pytest.mark.parametrize(
    "bound", [{"max_training_docs": 0}, {"max_training_bytes": -1}]
)
def test_scores_are_neutral_when_limits_exclude_all_training_examples(
    spark, examples, bound
):
    model = fit_quality_model(*examples, FAST_SETTINGS, **bound)
    assert {row["score"] for row in records(score_quality(examples[0], model))} == {0.5}
    assert score_quality(table(spark, []), model).isEmpty()


def test_predicts_held_out_corpus_labels(spark, medium_tables):
    scored_df = queries.quality_scores(spark, medium_tables).where("held_out")
    labeled_df = scored_df.join(read_table(spark, medium_tables, "labels"), "doc_id")
    pass_rate_by_label = dict(
        labeled_df.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert pass_rate_by_label[1] >= 0.98 and pass_rate_by_label[0] <= 0.2
