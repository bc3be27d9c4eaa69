"""Pass input columns through an operator in a single struct to avoid name collisions with its internal columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when

MAX_ID = 2**63 - 1


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into columns, appending ``new_columns`` or overwriting fields of the same name."""
    row = col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def rewrite_text(df: DataFrame, text: Column, length_column: str | None) -> DataFrame:
    """Apply ``unpack_row`` with a new ``text``, updating ``length_column`` for rows whose text changed."""
    updates = {"text": col("text")}
    if length_column:
        new_length = when(col("text") != col("row.text"), length("text"))
        updates[length_column] = coalesce(new_length, col("row")[length_column])
    return unpack_row(df.select("row", text.alias("text")), updates)


def id_or_max(name: str = "doc_id") -> Column:
    """Cast an id column to long, replacing nulls with ``MAX_ID`` so that they sort last."""
    return coalesce(col(name).cast("long"), lit(MAX_ID))
