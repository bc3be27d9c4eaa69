"""Trading signals and backtests on 15-minute bars with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.analytics import backtests, signals
from barloom.schema import BENCHMARK_SYMBOL
from barloom.sources.datasets import Datasets


def sma_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect crossovers between the 5-bar and 20-bar SMAs of the close."""
    return signals.sma_crossings(Datasets(spark, tables_dir).intraday)


def macd_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect crossovers between the MACD line and its signal line."""
    return signals.macd_crossings(Datasets(spark, tables_dir).intraday)


def signal_forward_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize same-day forward returns 1, 2, 4 and 8 bars after MACD crossovers."""
    return signals.returns_after_macd_crossovers(Datasets(spark, tables_dir).intraday)


def rsi_zone_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find runs of consecutive overbought or oversold bars for each symbol."""
    return signals.rsi_episodes(Datasets(spark, tables_dir).intraday)


def atr_channel_breakouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find bars that close outside a channel of two ATRs on either side of the EMA."""
    return signals.channel_breakouts(Datasets(spark, tables_dir).intraday)


def atr_trailing_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a trailing stop three ATRs from the close and the trend it implies."""
    return signals.trailing_stop(Datasets(spark, tables_dir).intraday)


def prev_day_breakouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each day's first close above the high or below the low of the latest closed daily bar."""
    datasets = Datasets(spark, tables_dir)
    return signals.day_range_breakouts(datasets.intraday, datasets.daily)


def multi_timeframe_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find intraday RSI recoveries from oversold during a daily uptrend."""
    datasets = Datasets(spark, tables_dir)
    return signals.rsi_recoveries_in_uptrend(datasets.intraday, datasets.daily)


def intraday_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulate round-trip trades on MACD crossovers, with slippage and a forced exit before each day ends."""
    return backtests.simulate_trades(Datasets(spark, tables_dir).intraday)


def portfolio_equity_curve(
    spark: SparkSession,
    tables_dir: str,
    max_positions: int = 10,
    slippage: float = backtests.SLIPPAGE,
) -> DataFrame:
    """Compute daily return, equity and drawdown for a portfolio of MACD crossover trades, excluding the benchmark."""
    datasets = Datasets(spark, tables_dir)
    trades = backtests.simulate_trades(
        datasets.intraday.where(col("symbol") != BENCHMARK_SYMBOL), slippage=slippage
    )
    return backtests.equity_curve(
        trades, datasets.intraday, datasets.daily, max_positions
    )


def walk_forward_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select each symbol's best SMA pair over the previous four weeks and evaluate it on the following week."""
    return backtests.walk_forward(Datasets(spark, tables_dir).intraday)
