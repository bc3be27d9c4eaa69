"""Helpers for building and checking small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two WORDS",
    "\x00 nul",
    "ÉTÉ 😀 中文 é no break",
    "a" * 300,
]

# Column names that the operators use internally, plus some that require quoting.
COLLIDING_COLUMN_NAMES = [
    *"row place weight part rank total before size shard slot secrets token score draw quality hits".split(),
    *"fingerprint root identity owner text_hash bytes removed kept n_words key ids queue count".split(),
    "a.b",
    "tick`name",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrstüé", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return (
        Counter(tuple(row.values()) for row in records(rows))
        if isinstance(rows, DataFrame)
        else Counter(rows)
    )


def assert_input_columns_preserved(
    rows: list[dict], overwritten_columns: Iterable[str] = ()
) -> None:
    assert {
        row[name]
        for row in rows
        for name in set(COLLIDING_COLUMN_NAMES) - set(overwritten_columns)
    } == {"mine"}


def spans_to_tuples(spans: list[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in spans]


def find_contiguous_runs(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive positions as half-open (start, end) ranges."""
    positions = set(positions)
    starts = sorted(i for i in positions if i - 1 not in positions)
    return list(zip(starts, sorted(i + 1 for i in positions if i + 1 not in positions)))
