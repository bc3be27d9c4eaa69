"""Back-adjust prices for splits and cash dividends at query time. Stored bars are never modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    isnull,
    last,
    lit,
    product,
    sort_array,
    struct,
    when,
)

from barloom.functions.columns import all_not_null
from barloom.functions.market_time import local_date
from barloom.operators.indicators import (
    STANDARD_INDICATORS,
    Indicator,
    add_indicators,
    bar_order,
)
from barloom.operators.skew import join_side_table
from barloom.operators.versions import daily_series, deduplicate_by_rank
from barloom.schema import BAR_KEY, PRICES
from barloom.session import materialize


def adjustment_steps(
    actions: DataFrame, daily: DataFrame, intraday: DataFrame
) -> DataFrame:
    """Build a sorted ``steps`` array per symbol: each ex_date with the ``factor`` and ``shares`` for earlier bars.

    Corporate actions are deduplicated to the latest announcement per symbol and ex-date. A dividend is measured
    against the last daily close before its ex-date, and ignored unless it is positive and below that close.
    Actions after the symbol's last bar are not yet effective and are excluded. A symbol has at most one row per
    date, so group sizes are bounded by the number of dates.
    """
    announcements = actions.where(all_not_null("symbol", "ex_date"))
    announcements = deduplicate_by_rank(
        announcements, ["symbol", "ex_date"], ["announced_at", "action_id"]
    )
    bar_keys = daily.select(*BAR_KEY).union(intraday.select(*BAR_KEY))
    last_dates = bar_keys.groupBy("symbol").agg(
        local_date(F.max("bob")).alias("last_date")
    )
    effective_actions = announcements.join(last_dates, "symbol").where(
        col("ex_date") <= col("last_date")
    )

    closes = daily_series(daily).frame().withColumnRenamed("trade_date", "ex_date")
    asc_window = Window.partitionBy("symbol").orderBy(
        "ex_date", asc_nulls_first("close")
    )
    prev_close = last("close", ignorenulls=True).over(asc_window)
    dividend = col("cash_dividend")
    ratio_cols = {
        "ratio": when(col("split_ratio") > 0, col("split_ratio")).otherwise(1.0),
        "retained": when(
            (dividend > 0) & (dividend < prev_close), 1 - dividend / prev_close
        ).otherwise(1.0),
    }
    desc_window = Window.partitionBy("symbol").orderBy(desc("ex_date"))
    step = struct(
        "ex_date",
        product(col("retained") / col("ratio")).over(desc_window).alias("factor"),
        product("ratio").over(desc_window).alias("shares"),
    )
    return materialize(
        effective_actions.unionByName(closes, allowMissingColumns=True)
        .withColumns(ratio_cols)
        .where(isnull("close"))
        .withColumn("step", step)
        .groupBy("symbol")
        .agg(sort_array(collect_list("step")).alias("steps"))
    )


def adjust_prices(bars: DataFrame, steps: DataFrame) -> DataFrame:
    """Back-adjust prices and volume using ``adjustment_steps``, and append the price ``factor``."""
    next_step = get(F.filter("steps", lambda step: step["ex_date"] > col("_date")), 0)
    factor, shares = (
        coalesce(col("steps")[name], lit(1.0)) for name in ("factor", "shares")
    )
    adjusted = {name: col(name) * factor for name in PRICES} | {
        "volume": col("volume") * shares
    }
    joined = join_side_table(bars, steps, ["symbol"], "left").withColumn(
        "_date", local_date("bob")
    )
    return (
        joined.withColumn("steps", next_step)
        .withColumns(adjusted | {"factor": factor})
        .drop("steps", "_date")
    )


def adjusted_indicators(
    bars: DataFrame,
    steps: DataFrame,
    indicators: Sequence[Indicator] = STANDARD_INDICATORS,
) -> DataFrame:
    """Compute indicators on adjusted prices. Versions of the same bar are ordered by their unadjusted values."""
    time_col, *tie_breakers = bar_order(bars)
    adjusted = adjust_prices(
        bars.withColumn("_delivered", struct(*tie_breakers)), steps
    )
    return add_indicators(adjusted, indicators, order_by=[time_col, "_delivered"]).drop(
        "_delivered"
    )
