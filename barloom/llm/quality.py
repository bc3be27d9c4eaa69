"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from barloom.llm.kernels.subwords import Settings, mean_weights, train
from barloom.operators.skew import top_n_rows

MAX_TRAINING_DOCS = 5_000
MAX_TRAINING_BYTES = 24 << 20


@dataclass(frozen=True)
class QualityModel:
    """A classifier that averages hashed n-gram embeddings and applies a softmax output layer."""

    settings: Settings
    embeddings: np.ndarray
    output: np.ndarray
    biases: np.ndarray


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> pa.Table:
    """Sample whole labelled texts within both limits, selecting on ids and sizes to avoid shuffling other texts."""
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    texts = texts.withColumn("draw", xxhash64("doc_id", "text"))
    sizes = texts.select("doc_id", "draw", octet_length("text").alias("size"))
    valid_labels = labels.where(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int")
    )
    sort_cols = ["draw", "doc_id", "quality"]
    candidates = top_n_rows(
        sizes.where(col("size") <= max_bytes).join(valid_labels, "doc_id").distinct(),
        max_docs,
        *sort_cols,
    )
    candidates = candidates.withColumn(
        "bytes", F.sum("size").over(Window.orderBy(*sort_cols))
    )
    sampled_docs = texts.join(
        broadcast(candidates.where(col("bytes") <= max_bytes)), ["doc_id", "draw"]
    )
    sample = sampled_docs.select(*sort_cols, "text").distinct().toArrow()
    return sample.sort_by([(name, "ascending") for name in sort_cols])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: Settings = Settings(),
    max_training_docs: int = MAX_TRAINING_DOCS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Train a classifier on the ``docs`` labelled 0 or 1 in ``labels`` (doc_id, quality).

    Training uses a deterministic random sample of at most ``max_training_docs`` whole texts totalling at most
    ``max_training_bytes``. Null ids and other labels are ignored, rows are deduplicated, and a text with both
    labels is used for both classes. With no training examples, the model scores every text 0.5.
    """
    sample = _sample_training_data(docs, labels, max_training_docs, max_training_bytes)
    return QualityModel(
        settings,
        *train(sample["text"].combine_chunks(), sample["quality"].to_numpy(), settings),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the probability of label 1, predicted from the full ``text`` only.

    Null texts and texts without words are scored from the biases alone. Identical texts get identical scores, and
    empty input returns no rows. An existing ``output_col`` column is replaced.

    Averaging and the output layer are both linear, so each embedding's logit is precomputed. The broadcast holds
    one value per hash bucket, regardless of corpus size.
    """
    logits = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    )
    settings = model.settings
    bias = float(model.biases[1] - model.biases[0])

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        margins = mean_weights(texts, logits.value, settings) + bias
        return pa.array(np.exp(-np.logaddexp(0, -margins)))

    return docs.withColumn(output_col, predict_quality("text"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose quality score is at least ``threshold``, preserving the input columns."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored.where(col("score") >= threshold).select("row.*")
