"""Helpers for column names, predicates and bitmaps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, pmod, shiftright


def as_column_names(names: str | Sequence[str]) -> tuple[str, ...]:
    """Normalize one or more column names to a tuple."""
    return (names,) if isinstance(names, str) else tuple(names)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name. Names from CSV headers may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_not_null(*names: str) -> Column:
    """True if none of the columns is null."""
    return reduce(and_, (col(name).isNotNull() for name in names))


def all_positive(*names: str) -> Column:
    """True if all the columns are finite and positive. NaN is excluded because Spark orders it above infinity."""
    return reduce(
        and_, ((col(name) > 0) & (col(name) < float("inf")) for name in names)
    )


def bitmap_word_index(position: Column | str) -> Column:
    """Return the index of the 64-bit word that contains a bitmap position."""
    return shiftright(position, 6)


def bitmap_bit_mask(position: Column | str) -> Column:
    """Return the single-bit mask for a bitmap position within its 64-bit word."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(position, lit(64)).cast("int")
    )
