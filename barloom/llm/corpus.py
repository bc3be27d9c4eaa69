"""Input tables for the built-in queries, exported to a directory as one ``<name>.parquet`` per table.

documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality), benchmark (item_id, text),
pages (page_id, url, html), conversations (conv_id, turn, role, text) and embeddings (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

QUALITY_THRESHOLD = 0.3
HOLDOUT_MODULUS = 5
TOKENIZER_NAME = "word_bpe_49k.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the default tokenizer's path, in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def is_held_out() -> Column:
    """Return a predicate that selects the 20% of documents held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the labels of the training split."""
    return read_table(spark, tables_dir, "labels").where(~is_held_out())
