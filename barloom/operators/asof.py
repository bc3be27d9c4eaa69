"""Backward as-of joins: match each left row to the latest right row at or before its timestamp.

Both sides are unioned and sorted, then the right-side values are forward-filled. No row pairs are
generated, so the cost scales with the sum of the input sizes rather than their product.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    lead,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from barloom.functions.columns import all_not_null, as_column_names
from barloom.functions.market_time import DAY
from barloom.operators.series import (
    INTERNAL_PREFIX,
    Series,
    last_non_null,
    running_max,
    running_sum,
)
from barloom.operators.skew import MAX_BROADCAST_ROWS, MAX_MERGED_TASKS
from barloom.session import materialize

# Limits the cost of the broadcast join, which compares each left row with all right rows for its key and day.
MAX_OFFERS_PER_DAY = 64

_IS_LEFT = f"{INTERNAL_PREFIX}is_left"
_RIGHT_VALUES = f"{INTERNAL_PREFIX}offer"
_MATCH = f"{INTERNAL_PREFIX}match"
_GLOBAL_KEY = f"{INTERNAL_PREFIX}everything"
_VALID_FROM = f"{INTERNAL_PREFIX}since"
_VALID_TO = f"{INTERNAL_PREFIX}until"
_DAY = f"{INTERNAL_PREFIX}day"


def asof_series(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    by: Sequence[str],
    values: Sequence[str],
    prefix: str = "",
    tie_breakers: Sequence[str] = (),
) -> Series:
    """Like ``asof_join``, but return a series so later steps can reuse its sort.

    The series is ordered by ``left_on``, then ``tie_breakers``.
    """
    conflicts = {f"{prefix}{name}" for name in values} & set(left.columns)
    if conflicts:
        raise ValueError(
            f"the left side already has the columns {sorted(conflicts)}; choose another prefix"
        )
    if not by:
        left, right = (df.withColumn(_GLOBAL_KEY, lit(0)) for df in (left, right))
        by = [_GLOBAL_KEY]
    right_rows = right.where(all_not_null(*by, right_on)).select(
        *by,
        col(right_on).alias(left_on),
        lit(False).alias(_IS_LEFT),
        struct(*values).alias(_RIGHT_VALUES),
    )
    unioned = left.withColumn(_IS_LEFT, lit(True)).unionByName(
        right_rows, allowMissingColumns=True
    )
    series = Series.of(unioned, by, [left_on, _IS_LEFT, _RIGHT_VALUES, *tie_breakers])
    broadcast_result = (
        None
        if series.long is None
        else _try_broadcast_asof_join(series.long, by, left_on)
    )
    if broadcast_result is None:
        matched = _forward_fill_matches(series)
    else:
        matched = replace(
            _forward_fill_matches(replace(series, long=None)), long=broadcast_result
        )
    return matched.with_columns(
        {f"{prefix}{name}": col(_MATCH)[name] for name in values}
    ).drop(_MATCH)


def _forward_fill_matches(unioned: Series) -> Series:
    return unioned.running({_MATCH: last_non_null(col(_RIGHT_VALUES))}).where(
        col(_IS_LEFT)
    )


def _try_broadcast_asof_join(
    unioned: DataFrame, by: Sequence[str], time: str
) -> DataFrame | None:
    """Match the left rows of hot keys with a broadcast join, if their right side is small enough.

    It usually is, since even the busiest symbol has only one daily bar per day. Each right row is exploded to
    every day on which it is the latest, so the left rows need neither a shuffle nor a sort.
    """
    if unioned.schema[time].dataType != TimestampType():
        return None

    def epoch_day(timestamp_col: str) -> Column:
        return floor(unix_micros(timestamp_col) / DAY)

    right = unioned.where(~col(_IS_LEFT)).select(
        *by, col(time).alias(_VALID_FROM), _RIGHT_VALUES, epoch_day(time).alias(_DAY)
    )
    right_arrow = (
        right.coalesce(MAX_MERGED_TASKS).limit(MAX_BROADCAST_ROWS + 1).toArrow()
    )
    first_day, last_day = (
        bound or 0 for bound in pc.min_max(right_arrow[_DAY]).as_py().values()
    )
    estimated_rows = len(right_arrow) + len(
        right_arrow.group_by(list(by)).aggregate([])
    ) * (last_day + 1 - first_day)
    daily_counts = right_arrow.group_by([*by, _DAY]).aggregate([([], "count_all")])[
        "count_all"
    ]
    if (
        estimated_rows > MAX_BROADCAST_ROWS
        or (pc.max(daily_counts).as_py() or 0) > MAX_OFFERS_PER_DAY
    ):
        return None

    lookup = unioned.sparkSession.createDataFrame(right_arrow, right.schema).coalesce(1)
    lookup = lookup.groupBy(*by, _VALID_FROM).agg(F.max(_RIGHT_VALUES).alias(_MATCH))
    overflow_day = lit(last_day + 1)
    intervals = (
        lookup.withColumn(
            _VALID_TO,
            lead(_VALID_FROM).over(Window.partitionBy(*by).orderBy(_VALID_FROM)),
        )
        .withColumn(
            _DAY,
            explode(
                sequence(
                    epoch_day(_VALID_FROM), coalesce(epoch_day(_VALID_TO), overflow_day)
                )
            ),
        )
        .withColumnsRenamed({name: f"{INTERNAL_PREFIX}of_{name}" for name in by})
    )
    join_conditions = [
        *(col(name) == col(f"{INTERNAL_PREFIX}of_{name}") for name in by),
        least(epoch_day(time), overflow_day) == col(_DAY),
        col(time) >= col(_VALID_FROM),
        isnull(_VALID_TO) | (col(time) < col(_VALID_TO)),
    ]
    left = unioned.where(col(_IS_LEFT))
    return left.join(broadcast(intervals), join_conditions, "left").drop(
        *(set(intervals.columns) - {_MATCH})
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    by: Sequence[str],
    values: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Append to each left row the ``values`` of the right row with the greatest ``right_on <= left_on``.

    Rows must have equal ``by`` keys, and a null key or timestamp never matches. Ties on the timestamp are
    broken by the greatest ``values``. All values come from the same right row: nulls are not filled from
    older rows. Every left row is returned exactly once, with nulls if it has no match.
    """
    return asof_series(
        left,
        right,
        left_on,
        right_on,
        as_column_names(by),
        as_column_names(values),
        prefix,
    ).frame()


def bitemporal_lookup(
    questions: DataFrame, facts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Run an as-of lookup on both valid time (when a fact held) and knowledge time (when it became known).

    Both sides have the columns ``by``, ``valid_at`` and ``known_at``. Each query in ``questions`` also has a
    unique ``question_id``, and ``facts`` has an orderable ``fact``. Returns, per question_id, the greatest
    fact at or before the query in both time dimensions. Unmatched queries are omitted.

    Facts are numbered by ``valid_at``, so a query covers facts 1..n of its key. As in a Fenwick tree, that
    prefix is the union of one aligned span per set bit of n. Within a span only ``known_at`` remains to be
    checked, which a running maximum handles. A row belongs to at most log2(facts for its key) + 1 spans.
    """
    unioned = facts.withColumn("is_question", lit(False)).unionByName(
        questions.withColumn("is_question", lit(True)), allowMissingColumns=True
    )
    is_query = col("is_question")
    n_facts = col("n_facts")
    numbered = materialize(
        Series.of(
            unioned.where(all_not_null(*by, "valid_at", "known_at")),
            by,
            ["valid_at", "is_question"],
        )
        .running({"n_facts": running_sum((~is_query).cast("long"))})
        .frame()
        .where(n_facts > 0)
        .drop("valid_at")
    )
    n_levels = (numbered.agg(F.max(n_facts)).first()[0] or 1).bit_length()

    def span_end(level: int) -> Column:
        """Return the last fact number in the row's span of length ``2 ** level``, or null if no prefix uses it."""
        ordinal = when(is_query, shiftright(n_facts, level)).otherwise(
            shiftright(n_facts - 1, level) + 1
        )
        return when(ordinal % 2 == 1, shiftleft(ordinal, level))

    spans = numbered.withColumn("span", explode(array(*map(span_end, range(n_levels)))))
    return (
        Series.of(
            spans.where(all_not_null("span")),
            [*by, "span"],
            ["known_at", "is_question"],
        )
        .running({"best": running_max(col("fact"))})
        .frame()
        .where(is_query & all_not_null("best"))
        .groupBy("question_id")
        .agg(F.max("best").alias("fact"))
    )
