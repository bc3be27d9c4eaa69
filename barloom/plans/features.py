"""Market-wide indicator plans. Bars with a null symbol or bob belong to no series and are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.analytics import indicator_studies
from barloom.functions.columns import all_not_null
from barloom.operators import indicators
from barloom.operators.adjust import adjusted_indicators, adjustment_steps
from barloom.operators.align import research_frame
from barloom.operators.indicators import Atr, BarChanges, Ema, Macd, Rsi, Sma
from barloom.operators.versions import union_frequencies
from barloom.schema import BAR_KEY, PRICES
from barloom.sources.datasets import Datasets

SWEEP_WINDOWS = (1, 5, 10, 20, 60, 120, 250)


def _load_intraday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Datasets(spark, tables_dir).intraday.where(all_not_null(*BAR_KEY))


def sma_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return 15-minute bars with the 20-bar simple moving average of close."""
    return indicators.add_sma(_load_intraday(spark, tables_dir))


def ema_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return 15-minute bars with the 20-bar exponential moving average of close."""
    return indicators.add_ema(_load_intraday(spark, tables_dir))


def macd_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return 15-minute bars with the three MACD lines (12, 26, 9) of close."""
    return indicators.add_macd(_load_intraday(spark, tables_dir))


def rsi_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return 15-minute bars with the 14-bar relative strength index of close."""
    return indicators.add_rsi(_load_intraday(spark, tables_dir))


def atr_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return 15-minute bars with the 14-bar average true range."""
    return indicators.add_atr(_load_intraday(spark, tables_dir))


def bar_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return 15-minute bars with the previous close, change, gain, loss and true range."""
    return indicators.add_indicators(_load_intraday(spark, tables_dir), [BarChanges()])


def custom_indicator_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return 15-minute bars with all five indicators, using non-default columns and windows."""
    settings = [
        Sma("volume", 5),
        Ema("amount", 120),
        Macd("open", 6, 13, 5),
        Rsi("high", 6),
        Atr(3),
    ]
    return indicators.add_indicators(_load_intraday(spark, tables_dir), settings)


def daily_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily bars with all five indicators."""
    return indicators.add_indicators(
        Datasets(spark, tables_dir).daily.where(all_not_null(*BAR_KEY))
    )


def intraday_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the research frame: 15-minute bars with their last closed daily bar and all five indicators."""
    return research_frame(
        _load_intraday(spark, tables_dir), Datasets(spark, tables_dir).daily
    )


def indicator_warmup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each symbol's null count per indicator and the first bar where all indicators are non-null."""
    return indicator_studies.warmup_report(_load_intraday(spark, tables_dir))


def latest_indicator_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each symbol's latest 15-minute bar with all five indicators, as input for a screener."""
    return indicator_studies.latest_snapshot(Datasets(spark, tables_dir).intraday)


def indicators_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute EMA and RSI for all bars affected by late, corrected or new bars in the recorded feed."""
    datasets = Datasets(spark, tables_dir)
    return indicator_studies.recompute_updated_indicators(
        datasets.intraday, datasets.updates, [Ema(), Rsi()]
    )


def moving_average_sweep(
    spark: SparkSession, tables_dir: str, windows: Sequence[int] = SWEEP_WINDOWS
) -> DataFrame:
    """Compute the SMA and EMA of the daily close for each window size, for parameter studies."""
    return indicator_studies.average_sweep(Datasets(spark, tables_dir).daily, windows)


def adjusted_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return bars of both frequencies, back-adjusted for splits and dividends, with all five indicators."""
    datasets = Datasets(spark, tables_dir)
    steps = adjustment_steps(datasets.actions, datasets.daily, datasets.intraday)
    adjusted = {
        freq: adjusted_indicators(bars.where(all_not_null(*BAR_KEY)), steps)
        for freq, bars in datasets.bars.items()
    }
    indicator_cols = indicators.output_names(indicators.STANDARD_INDICATORS)
    return union_frequencies(adjusted).select(
        "freq", *BAR_KEY, "factor", *PRICES, "volume", *indicator_cols
    )
