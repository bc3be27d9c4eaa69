"""Split CSV lines into fields and parse them into typed values.

Spark's CSV reader binds a schema by position and applies one schema to all files, so a file with two
columns swapped would silently load wrong prices. These expressions allow each line to be parsed against
its own file's header, and identify which value failed to parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType, TimestampType

from barloom.functions.market_time import DATE_PATTERN

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Required format for each type. A cast alone would also accept padding, "NaN", "1d" or a time without an offset.
VALUE_PATTERNS = {
    DoubleType(): r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    IntegerType(): r"[+-]?[0-9]++",
    TimestampType(): DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}",
}

_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF text on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def extract_header(content: Column) -> Column:
    """Return a file's header line without the byte-order mark or line ending."""
    line = strip_carriage_return(substring_index(content, "\n", 1))
    return regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. The slower regex path is only used for lines that contain a quote."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(line, ",")
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if it is empty or malformed."""
    if data_type not in VALUE_PATTERNS:
        return nullif(text, lit(""))
    return when(
        text.rlike(rf"\A{VALUE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
