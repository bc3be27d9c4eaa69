"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the Spark session, the previous stage's output, and the directory containing the side tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from barloom.llm.corpus import (
    QUALITY_THRESHOLD,
    default_tokenizer_file,
    read_table,
    training_labels,
)
from barloom.llm.decontamination import decontaminate
from barloom.llm.packing import pack_documents
from barloom.llm.quality import drop_low_quality, fit_quality_model
from barloom.llm.secret_scan import redact_secrets
from barloom.llm.simhash import drop_near_duplicates
from barloom.llm.staging import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents, then drop low-quality documents."""
    return drop_low_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir)), QUALITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return decontaminate(
        docs,
        read_table(spark, sf_dir, "benchmark"),
        remove="documents",
        window_words=10,
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for modified texts. No documents are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into pieces that fill 2048-token sequences, each with the corpus's source mix."""
    pieces = pack_documents(docs, default_tokenizer_file(), window=2048, end_id=1)
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
