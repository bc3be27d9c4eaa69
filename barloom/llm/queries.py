"""Run each operator over a full table with its standard settings, reporting hashes in place of large outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from barloom.llm.corpus import (
    QUALITY_THRESHOLD,
    default_tokenizer_file,
    is_held_out,
    read_table,
    training_labels,
)
from barloom.llm.decontamination import find_contamination
from barloom.llm.hamming_search import nearest_codes, binary_quantize
from barloom.llm.html_text import extract_main_text
from barloom.llm.packing import pack_documents
from barloom.llm.quality import fit_quality_model, score_quality
from barloom.llm.repeats import remove_repeats
from barloom.llm.secret_scan import scan_secrets
from barloom.llm.sharding import assign_shards, stored_size
from barloom.llm.simhash import near_duplicate_groups
from barloom.llm.spans import covered_length

N_SHARDS = 8
QUERY_ID_MODULUS = 20


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document secret counts by kind, a hash of the pattern-based spans, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda x: x["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("secrets", lambda x: x["kind"] != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its component's smallest id (Hamming radius 3)."""
    groups = near_duplicate_groups(
        read_table(spark, tables_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remainder."""
    return remove_repeats(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        min_bytes=50,
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        covered_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight size-balanced shards of consecutive ids."""
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    sizes = read_table(spark, tables_dir, "documents").select(
        "doc_id", stored_size().alias("size"), checksum
    )
    return assign_shards(sizes, N_SHARDS, col("size")).select(
        *sizes.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score and prediction from a model trained without the held-out labels."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, training_labels(spark, tables_dir))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth id, return the ten nearest sign-quantized embeddings by Hamming distance."""
    vectors = read_table(spark, tables_dir, "embeddings")
    codes = vectors.select(
        col("vec_id").alias("id"), binary_quantize("embedding").alias("code")
    )
    return nearest_codes(codes.where(col("id") % QUERY_ID_MODULUS == 0), codes, k=10)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_table(spark, tables_dir, "benchmark"), window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page, with counts of removed lines by reason."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_shared_lines",
        "n_marked_lines",
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document chunk's position in packed 2048-token sequences that preserve the corpus's source mix."""
    chunks = pack_documents(
        read_table(spark, tables_dir, "documents"),
        default_tokenizer_file(),
        window=2048,
        end_id=1,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
