"""Parse the lines of delivered files into *records*: typed bars, or rejected lines with a rejection reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    inline_outer,
    isnull,
    least,
    lit,
    map_from_arrays,
    nullif,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from barloom.functions.csv_text import split_fields, parse_value, strip_carriage_return
from barloom.schema import INTRADAY


def _with_columns_computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns through a generator so that predicate pushdown cannot duplicate their expressions."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline_outer(array(struct(*aliased_columns))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed record using its file's header.

    A record has path, freq, folder_day and line_no, the declared columns, and any other fields in the string
    map ``undeclared``. ``reason`` is null for an accepted bar. For a rejected line it is 'surplus_fields' or
    'bad_value' (with the leftmost unparseable column in ``bad_column``), and ``line`` holds the raw text.
    """
    fields = col("fields")
    header_names = col("names")
    data_lines = lines.where((col("line_no") > 1) & ~col("line").isin("", "\r"))
    parsed = data_lines.withColumn("line", strip_carriage_return(col("line")))
    parsed = _with_columns_computed_once(parsed, {"fields": split_fields(col("line"))})

    positions = {
        name: get("declared", index) for index, name in enumerate(INTRADAY.columns)
    }
    raw_values = {name: get(fields, position) for name, position in positions.items()}
    # Parse one data type per step to keep each generated method small enough for the JVM to compile.
    for data_type in dict.fromkeys(field.dataType for field in INTRADAY.schema):
        columns_of_type = [
            field.name for field in INTRADAY.schema if field.dataType == data_type
        ]
        parsed = _with_columns_computed_once(
            parsed,
            {
                name: parse_value(raw_values[name], data_type)
                for name in columns_of_type
            },
        )

    invalid_positions = [
        when(isnull(name) & (raw_value != ""), positions[name])
        for name, raw_value in raw_values.items()
    ]
    has_extra_fields = size(fields) > size(header_names)
    validated = _with_columns_computed_once(
        parsed,
        {
            "bad_column": when(
                ~has_extra_fields, get(header_names, least(*invalid_positions))
            )
        },
    )
    reason = when(has_extra_fields, "surplus_fields").when(
        col("bad_column").isNotNull(), "bad_value"
    )

    def get_raw_value(name: Column) -> Column:
        return nullif(
            try_element_at(fields, array_position(header_names, name).cast("int")),
            lit(""),
        )

    return validated.select(
        "path",
        "freq",
        "folder_day",
        "line_no",
        *INTRADAY.columns,
        map_from_arrays("undeclared", transform("undeclared", get_raw_value)).alias(
            "undeclared"
        ),
        reason.alias("reason"),
        "bad_column",
        when(reason.isNotNull(), col("line")).alias("line"),
    )


def filter_accepted(records: DataFrame) -> DataFrame:
    return records.where(col("reason").isNull())


def filter_rejected(records: DataFrame, also: Sequence[Column] = ()) -> DataFrame:
    """Return the rejected lines with the quarantine columns, plus any extra columns in ``also``."""
    rejected = records.where(col("reason").isNotNull())
    return rejected.select("path", "line_no", "reason", "bad_column", "line", *also)
