"""Market-wide quantiles and distinct counts, computed from mergeable summaries to avoid a global sort."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from barloom.functions.columns import all_positive, all_not_null
from barloom.functions.market_time import day_label, local_date, month_label, year_label
from barloom.operators.indicators import BY_SYMBOL, Atr, with_indicators
from barloom.operators.series import Series, running_sum
from barloom.operators.versions import (
    CLOSE_HIGH_LOW,
    intraday_series,
    deduplicate_by_rank,
    union_frequencies,
    select_valid_versions,
)
from barloom.schema import BAR_KEY
from barloom.session import materialize

# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

# A sketch of 2 ** 14 hashes is exact up to that many symbols and has a standard error of 0.8% above that.
SKETCH_BITS = 14

# Number of percentile buckets, each under 0.4% wide.
PERCENTILE_STEPS = 256

RETURN_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
VOLUME_QUANTILES = {"p15": 0.15, "p50": 0.5, "p85": 0.85}


def return_quantiles(
    intraday: DataFrame, quantiles: Mapping[str, float] = RETURN_QUANTILES
) -> DataFrame:
    """Estimate daily quantiles of open-to-close returns across all bars, for setting signal thresholds."""
    bar_return = col("close") / col("open") - 1
    estimates = percentile_approx(bar_return, list(quantiles.values()), RANK_ACCURACY)
    return (
        intraday.where(all_not_null("bob") & all_positive("open", "close"))
        .groupBy(local_date("bob").alias("trade_date"))
        .agg(
            count("*").alias("n_bars"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def count_active_symbols(bars_by_freq: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the number of distinct symbols traded per frequency at day, month and year grain.

    Bars are scanned once to build one theta sketch per day; months and years are unions of the daily sketches.
    A sketch keeps the smallest hashes, so its estimate depends on the set of symbols, not duplicates or row order.
    """
    label_fns = {"day": day_label, "month": month_label, "year": year_label}
    periods = map_from_arrays(
        lit(list(label_fns)), array(*(fn("trade_date") for fn in label_fns.values()))
    )
    sketch = theta_sketch_agg(xxhash64("symbol"), SKETCH_BITS)
    return (
        union_frequencies(bars_by_freq)
        .where(all_not_null(*BAR_KEY) & all_positive("volume"))
        .groupBy("freq", local_date("bob").alias("trade_date"))
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
        .select("*", explode(periods).alias("grain", "period"))
        .groupBy("freq", "grain", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
                "n_symbols"
            ),
        )
    )


def volatility_percentiles(intraday: DataFrame, window: int = 14) -> DataFrame:
    """Compute each bar's ATR relative to its close, and its approximate percentile rank among all bars.

    To avoid a global sort, each bar is bucketed by binary search in a fixed-size grid of market-wide quantiles.
    """
    atr, n_buckets = Atr(window), PERCENTILE_STEPS
    bars = materialize(
        with_indicators(intraday_series(intraday, CLOSE_HIGH_LOW), [atr])
        .frame()
        .where(all_not_null(atr.name))
        .select(*BAR_KEY, (col(atr.name) / col("close")).alias("relative_atr"))
    )
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    splits = bars.approxQuantile("relative_atr", probabilities, 1 / RANK_ACCURACY) or [
        0.0
    ]
    percentile_by_split = {-math.inf: 0.0, **dict(zip(splits, probabilities))}
    bucketizer = Bucketizer(
        splits=[*percentile_by_split, math.inf],
        inputCol="relative_atr",
        outputCol="bucket",
    )
    percentile = (
        lit(list(percentile_by_split.values()))[col("bucket").cast("int")]
        + 0.5 / n_buckets
    )
    return bucketizer.transform(bars).select(
        *bars.columns, percentile.alias("market_percentile")
    )


def volume_price_levels(
    intraday: DataFrame, quantiles: Mapping[str, float] = VOLUME_QUANTILES
) -> DataFrame:
    """Compute volume-weighted quantiles of the close for each symbol.

    Prices are multiples of the tick size, so the volume-by-price aggregate is small and its quantiles are exact.
    """

    def sum_volume_by_price(bars: DataFrame) -> DataFrame:
        deduplicated = deduplicate_by_rank(
            select_valid_versions(bars, "bob", ["close", "volume"]), BAR_KEY
        )
        return deduplicated.groupBy("symbol", "close").agg(
            F.sum("volume").alias("volume")
        )

    cum_volume = col("at_or_below")
    volume_above = coalesce("above", lit(0.0))
    price_levels = [
        F.min(
            when(cum_volume >= probability * (cum_volume + volume_above), col("close"))
        ).alias(name)
        for name, probability in quantiles.items()
    ]
    return (
        Series.of(
            intraday.where(all_not_null("symbol")),
            BY_SYMBOL,
            ["close"],
            reduce=sum_volume_by_price,
        )
        .running({"at_or_below": running_sum(col("volume"))})
        .with_columns({"falling_price": -col("close")})
        .ordered_by("falling_price")
        .running({"above": running_sum(col("volume"), inclusive=False)})
        .frame()
        .groupBy("symbol")
        .agg(F.sum("volume").alias("total_volume"), *price_levels)
    )
