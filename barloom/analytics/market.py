"""Daily market-wide statistics, computed from one positive close per symbol and date."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    sqrt,
    stack,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from barloom.functions.columns import all_not_null
from barloom.functions.prices import PRICE_TOLERANCE, round_rsi
from barloom.operators.indicators import Rsi, Sma, with_indicators
from barloom.operators.series import Series
from barloom.operators.versions import daily_returns, daily_series
from barloom.schema import BENCHMARK_SYMBOL
from barloom.session import materialize

MIN_SYMBOLS_TO_CORRELATE = 3


def rsi_screen(daily: DataFrame, places: int = 10, window: int = 14) -> DataFrame:
    """Return each day's top and bottom ``places`` symbols by RSI, breaking ties by ascending symbol.

    Spark applies the limit on ``place`` in every task before the shuffle, so no task sorts a whole day.
    """
    rsi = Rsi("close", window)
    rsi_value = col("level")
    sides = stack(
        lit(2), lit("strongest"), -rsi_value, lit("weakest"), rsi_value
    ).alias("side", "score")
    rank = row_number().over(
        Window.partitionBy("trade_date", "side").orderBy("score", "symbol")
    )
    return (
        with_indicators(daily_series(daily), [rsi])
        .frame()
        .where(all_not_null(rsi.name))
        .withColumn("level", round_rsi(rsi.name))
        .select("*", sides)
        .select("trade_date", "side", rank.alias("place"), "symbol", "close", rsi.name)
        .where(col("place") <= places)
    )


def breadth(
    daily: DataFrame, window: int = 20, benchmark: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Compute daily market breadth: advancers, decliners, symbols above their SMA and the advance-decline line."""
    sma = Sma("close", window)
    close = col("close")
    prev_close = col("previous")
    series = daily_series(daily.where(col("symbol") != benchmark))
    daily_counts = (
        with_indicators(series, [sma])
        .windowed(
            lambda window_spec: {"previous": lag(close).over(window_spec)}, behind=1
        )
        .frame()
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_symbols"),
            count_if(close > prev_close).alias("n_up"),
            count_if(close < prev_close).alias("n_down"),
            count(sma.name).alias("n_with_sma"),
            count_if(close - col(sma.name) > PRICE_TOLERANCE).alias("n_above_sma"),
        )
    )
    # The aggregate has one row per day, so this unpartitioned window stays small for any number of symbols.
    advance_decline_line = F.sum(col("n_up") - col("n_down")).over(
        Window.orderBy("trade_date")
    )
    return daily_counts.withColumn("advance_decline_line", advance_decline_line)


def rsi_information_coefficient(daily: DataFrame, window: int = 14) -> DataFrame:
    """Compute the daily cross-sectional Spearman correlation between RSI and the return to the next close."""
    rsi = Rsi("close", window)
    forward_returns = daily_series(daily).windowed(
        lambda window_spec: {
            "outcome": lead("close").over(window_spec) / col("close") - 1
        },
        ahead=1,
    )
    observations = (
        with_indicators(forward_returns, [rsi])
        .frame()
        .where(all_not_null(rsi.name, "outcome"))
        .select(
            "trade_date",
            round_rsi(rsi.name).alias("rsi"),
            F.round("outcome", 9).alias("outcome"),
        )
    )
    ranked = (
        Series.of(materialize(observations), ["trade_date"], ["rsi"])
        .with_mean_rank("rsi_rank")
        .ordered_by("outcome")
        .with_mean_rank("outcome_rank")
    )
    stddev_product = stddev_pop("rsi_rank") * stddev_pop("outcome_rank")
    return (
        ranked.frame()
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_symbols"),
            try_divide(covar_pop("rsi_rank", "outcome_rank"), stddev_product).alias(
                "rank_correlation"
            ),
        )
        .where(col("n_symbols") >= MIN_SYMBOLS_TO_CORRELATE)
    )


def _with_trailing_comoments(
    df: DataFrame, window_spec: WindowSpec, n_rows: int
) -> DataFrame:
    """Add ``xx``, ``xy`` and ``yy``: the centered sums of products of x and y over the last ``n_rows`` rows.

    Spark recomputes a sliding frame for every row. Pre-aggregating short blocks and merging them cuts the
    per-row cost to about ``sqrt(n_rows)``. Merging centered moments (Chan, Golub and LeVeque, 1979) avoids the
    catastrophic cancellation that subtracting raw sums would cause on a near-constant series.
    """
    block_size = math.isqrt(n_rows)
    comoment_names = ("xx", "xy", "yy")
    n_blocks, remainder = divmod(n_rows, block_size)

    def compute_moments(start: int, end: int) -> Column:
        frame = window_spec.rowsBetween(start, end)
        means = (avg(var).over(frame).alias(var) for var in "xy")
        return struct(
            *means,
            *(covar_pop(*name).over(frame).alias(name) for name in comoment_names),
        )

    prev_blocks = [
        lag("stretch", i * block_size).over(window_spec) for i in range(1, n_blocks)
    ]
    prev_blocks += (
        [compute_moments(1 - n_rows, remainder - n_rows)] if remainder else []
    )
    sizes = [block_size] * n_blocks + [remainder] * bool(remainder)
    blocks = [(size, col("parts")[i]) for i, size in enumerate(sizes)]

    def merge_comoments(a: str, b: str) -> Column:
        mean_a = col(f"mean_{a}")
        mean_b = col(f"mean_{b}")
        return sum(
            size * (block[a + b] + (block[a] - mean_a) * (block[b] - mean_b))
            for size, block in blocks
        )

    return (
        df.withColumn("stretch", compute_moments(1 - block_size, 0))
        .withColumn("parts", array(col("stretch"), *prev_blocks))
        .withColumns(
            {
                f"mean_{var}": sum(size * block[var] for size, block in blocks) / n_rows
                for var in "xy"
            }
        )
        .withColumns({name: merge_comoments(*name) for name in comoment_names})
        .drop("stretch", "parts", "mean_x", "mean_y")
    )


def rolling_beta(
    daily: DataFrame, window_days: int = 60, benchmark: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Compute each symbol's beta and correlation to the benchmark over their last ``window_days`` common dates.

    The benchmark returns are small enough to broadcast, with at most one row per calendar day.
    """
    is_benchmark = col("symbol") == benchmark
    benchmark_returns = daily_returns(daily.where(is_benchmark)).select(
        "trade_date", col("daily_return").alias("x")
    )
    symbol_returns = daily_returns(daily.where(~is_benchmark)).withColumnRenamed(
        "daily_return", "y"
    )

    window_spec = Window.partitionBy("symbol").orderBy("trade_date")
    row_num = col("number")
    change_flags = {
        f"{var}_changed": col(var) != lag(var).over(window_spec) for var in "xy"
    }
    paired_returns = symbol_returns.join(broadcast(benchmark_returns), "trade_date")
    paired_returns = paired_returns.withColumns(
        {"number": row_number().over(window_spec), **change_flags}
    )

    def varies_in_window(var: str) -> Column:
        return (
            F.max(when(col(f"{var}_changed"), row_num)).over(window_spec)
            > row_num - window_days + 1
        )

    def comoment(a: str, b: str) -> Column:
        """Return ``window_days`` times the covariance, or exactly 0 (no rounding error) if an input is constant."""
        return when(col(f"{a}_varies") & col(f"{b}_varies"), col(a + b)).otherwise(0.0)

    corr_denominator = sqrt(greatest(comoment("x", "x") * comoment("y", "y"), lit(0.0)))
    return (
        _with_trailing_comoments(paired_returns, window_spec, window_days)
        .withColumns({f"{var}_varies": varies_in_window(var) for var in "xy"})
        .where(row_num >= window_days)
        .select(
            "symbol",
            "trade_date",
            try_divide(comoment("x", "y"), comoment("x", "x")).alias("beta"),
            try_divide(comoment("x", "y"), corr_denominator).alias("correlation"),
        )
    )
