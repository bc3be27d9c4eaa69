"""Indicator reports and incremental recomputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from barloom.functions.columns import all_positive, all_not_null
from barloom.operators.indicators import (
    STANDARD_INDICATORS,
    Ema,
    Indicator,
    Sma,
    add_indicators,
    output_names,
    with_indicators,
)
from barloom.operators.series import running_max
from barloom.operators.skew import join_side_table
from barloom.operators.versions import (
    CLOSE_HIGH_LOW,
    daily_series,
    intraday_series,
    deduplicate_bars,
)
from barloom.schema import ARRIVAL_ORDER, BAR_KEY, INTRADAY

_WARMUP_COLUMNS = {
    "sma": "close_sma_20",
    "ema": "close_ema_20",
    "diff": "close_macd_diff",
    "dea": "close_macd_dea",
    "rsi": "close_rsi_14",
    "atr": "atr_14",
}


def warmup_report(bars: DataFrame) -> DataFrame:
    """Report each standard indicator's null count per symbol, and the first bar where all are non-null."""
    null_counts = [
        count_if(isnull(name)).alias(f"{key}_nulls")
        for key, name in _WARMUP_COLUMNS.items()
    ]
    return (
        add_indicators(bars)
        .groupBy("symbol")
        .agg(
            count("*").alias("n_bars"),
            *null_counts,
            F.min(when(all_not_null(*_WARMUP_COLUMNS.values()), col("bob"))).alias(
                "first_ready_bob"
            ),
            F.min(_WARMUP_COLUMNS["rsi"]).alias("rsi_min"),
            F.max(_WARMUP_COLUMNS["rsi"]).alias("rsi_max"),
        )
    )


def latest_snapshot(
    intraday: DataFrame, indicators: Sequence[Indicator] = STANDARD_INDICATORS
) -> DataFrame:
    """Return each symbol's latest valid bar with its indicators and the symbol's valid bar count."""
    bars = with_indicators(
        intraday_series(intraday, CLOSE_HIGH_LOW), indicators
    ).frame()
    return bars.groupBy("symbol").agg(
        F.max("bob").alias("bob"),
        max_by("close", "bob").alias("close"),
        count("*").alias("n_bars"),
        *(max_by(name, "bob").alias(name) for name in output_names(indicators)),
    )


def average_sweep(daily: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Compute the SMA and EMA of the daily close, returning one row per bar and window size.

    All window sizes are computed as columns in a single pass and exploded into rows only in the final step.
    """
    pairs = {size: (Sma("close", size), Ema("close", size)) for size in windows}
    bars = with_indicators(
        daily_series(daily), [average for pair in pairs.values() for average in pair]
    )
    window_structs = [
        struct(
            lit(size).alias("window_size"),
            col(sma.name).alias("sma"),
            col(ema.name).alias("ema"),
        )
        for size, (sma, ema) in pairs.items()
    ]
    return bars.frame().select("symbol", "trade_date", inline(array(*window_structs)))


def recompute_updated_indicators(
    intraday: DataFrame, updates: DataFrame, indicators: Sequence[Indicator]
) -> DataFrame:
    """Recompute close-based indicators for every bar that a batch of updates may have affected.

    Returns the bars at or after each updated symbol's earliest updated bar. Symbols without updates are skipped.
    """
    is_valid = all_not_null(*BAR_KEY) & all_positive("close")
    incoming = updates.where((col("freq") == INTRADAY.name) & is_valid)
    existing = join_side_table(
        intraday.where(is_valid),
        incoming.select("symbol").distinct(),
        ["symbol"],
        "semi",
    )
    versions = incoming.select(*BAR_KEY, *ARRIVAL_ORDER, "close").unionByName(
        existing.select(*BAR_KEY, "sequence", "close"), allowMissingColumns=True
    )
    merged = (
        deduplicate_bars(versions, "bob", [*ARRIVAL_ORDER, "sequence", "close"])
        .running({"is_affected": running_max(all_not_null("update_id"))})
        .drop(*ARRIVAL_ORDER, "sequence")
    )
    recomputed = with_indicators(merged, indicators).frame().where("is_affected")
    return recomputed.select(*BAR_KEY, "close", *output_names(indicators))
