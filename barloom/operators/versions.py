"""Build clean series from stored rows by unioning tables and deduplicating bar versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, struct

from barloom.functions.columns import all_positive, all_not_null, quoted_col
from barloom.functions.market_time import local_date
from barloom.operators.series import Series, running_sum
from barloom.schema import ARRIVAL_ORDER, BAR_KEY, BAR_VALUES

CLOSE = ("close",)
CLOSE_HIGH_LOW = ("close", "high", "low")


def union_frequencies(bars_by_freq: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-frequency tables, adding a ``freq`` column and filling missing columns with nulls."""
    tagged_dfs = (
        df.select(lit(freq).alias("freq"), "*") for freq, df in bars_by_freq.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def deduplicate_by_rank(
    rows: DataFrame, keys: Sequence[str], rank_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest ``rank_by`` per key. The other columns break ties, and nulls rank lowest.

    This uses an aggregation rather than a window, so heavily duplicated keys are reduced before the shuffle.
    """
    rank_cols = [
        *rank_by,
        *(name for name in rows.columns if name not in (*keys, *rank_by)),
    ]
    if len(rank_cols) == 1:
        return rows.groupBy(*keys).agg(F.max(rank_cols[0]).alias(rank_cols[0]))
    top_row = F.max(struct(*map(quoted_col, rank_cols)))
    return rows.groupBy(*keys).agg(top_row.alias("kept")).select(*keys, "kept.*")


def deduplicate_bars(
    rows: DataFrame, time_col: str, rank_by: Sequence[str] = ()
) -> Series:
    """Return per-symbol series ordered by ``time_col``, keeping the highest-ranked row per timestamp."""
    return Series.of(
        rows.where(all_not_null("symbol", time_col)),
        by=["symbol"],
        order_by=[time_col],
        reduce=lambda df: deduplicate_by_rank(df, ["symbol", time_col], rank_by),
    )


def select_valid_versions(
    bars: DataFrame, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Select versions with non-null keys and positive values, with columns ordered by ranking priority.

    Only intraday bars, which are keyed by bob, are ranked by sequence first.
    """
    rank_by = ["sequence", *value_cols] if time_col == "bob" else value_cols
    return bars.where(
        all_not_null("symbol", time_col) & all_positive(*value_cols)
    ).select("symbol", time_col, *rank_by)


def intraday_series(bars: DataFrame, value_cols: Sequence[str] = CLOSE) -> Series:
    """Return (symbol, bob, values) ordered by bob, keeping the highest-sequence version with all values positive."""
    return deduplicate_bars(select_valid_versions(bars, "bob", value_cols), "bob").drop(
        "sequence"
    )


def closed_day_series(bars: DataFrame, value_cols: Sequence[str] = CLOSE) -> Series:
    """Return daily (symbol, eob, values) ordered by close time, using only versions with positive values."""
    return deduplicate_bars(select_valid_versions(bars, "eob", value_cols), "eob")


def daily_series(bars: DataFrame, value_cols: Sequence[str] = CLOSE) -> Series:
    """Return (symbol, trade_date, values) ordered by date. One row per day bounds the series length."""
    valid_bars = bars.where(all_not_null(*BAR_KEY) & all_positive(*value_cols))
    dated_bars = valid_bars.select(
        "symbol", local_date("bob").alias("trade_date"), *value_cols
    )
    return Series.bounded(
        deduplicate_by_rank(dated_bars, ["symbol", "trade_date"], value_cols),
        ["symbol"],
        ["trade_date"],
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute (symbol, trade_date, daily_return) from each symbol's previous close, regardless of date gaps."""
    returns = daily_series(bars).windowed(
        lambda window: {"daily_return": col("close") / lag("close").over(window) - 1},
        behind=1,
    )
    return returns.frame().where(all_not_null("daily_return")).drop("close")


def version_history(updates: DataFrame) -> DataFrame:
    """Build each bar's SCD Type 2 history from feed messages, with a validity interval per version.

    A message with the same values as the previous one, such as a replay, does not create a new version.
    """
    key = ["freq", *BAR_KEY]
    values = struct(*BAR_VALUES)
    messages = updates.where(all_not_null(*BAR_KEY)).select(
        *key, *ARRIVAL_ORDER, *BAR_VALUES
    )
    versions = (
        Series.of(messages, key, ARRIVAL_ORDER)
        .windowed(
            lambda window: {"changed": ~values.eqNullSafe(lag(values).over(window))},
            behind=1,
        )
        .where(col("changed"))
        .running({"version": running_sum(lit(1))})
        .windowed(
            lambda window: {"valid_to": lead("received_at").over(window)}, ahead=1
        )
    )
    return versions.frame().select(
        "update_id",
        *key,
        col("version").cast("int"),
        *BAR_VALUES,
        col("received_at").alias("valid_from"),
        "valid_to",
    )
