"""Market-wide statistics, estimates and models with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.analytics import (
    distributions,
    forecasts,
    market,
    similarity,
    structure,
    surveillance,
)
from barloom.sources.datasets import Datasets
from barloom.sources.store import Date


def daily_rsi_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten and bottom ten symbols by RSI for each trading day."""
    return market.rsi_screen(Datasets(spark, tables_dir).daily)


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each day's advancers, decliners and symbols above their 20-day SMA."""
    return market.breadth(Datasets(spark, tables_dir).daily)


def rsi_rank_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily cross-sectional rank correlation between RSI and next-bar returns."""
    return market.rsi_information_coefficient(Datasets(spark, tables_dir).daily)


def rolling_benchmark_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each symbol's rolling 60-day beta and correlation to the benchmark."""
    return market.rolling_beta(Datasets(spark, tables_dir).daily)


def correlated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find symbol pairs with a daily return correlation of 0.8 or more over at least 120 overlapping days."""
    return similarity.correlated_symbols(Datasets(spark, tables_dir).daily)


def approx_correlated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find nearly all correlated pairs by hashing, for markets too large for an all-pairs comparison."""
    return similarity.approx_correlated_symbols(Datasets(spark, tables_dir).daily)


def comovement_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group symbols into connected components of the graph of correlated pairs."""
    return similarity.group_correlated_symbols(Datasets(spark, tables_dir).daily)


def approx_similar_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbors by the shape of its last 60 closes."""
    return similarity.find_similar_charts(Datasets(spark, tables_dir).daily)


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of market-wide 15-minute returns for each day."""
    return distributions.return_quantiles(Datasets(spark, tables_dir).intraday)


def approx_active_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols traded per day, month and year as a coverage check."""
    return distributions.count_active_symbols(Datasets(spark, tables_dir).bars)


def approx_atr_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the percentile rank of each bar's relative volatility over the full market history."""
    return distributions.volatility_percentiles(Datasets(spark, tables_dir).intraday)


def approx_volume_price_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the price band in which the middle 70 percent of each symbol's volume traded."""
    return distributions.volume_price_levels(Datasets(spark, tables_dir).intraday)


def market_factor_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of daily returns."""
    return structure.factor_loadings(Datasets(spark, tables_dir).daily)


def cluster_volume_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group symbols into four clusters by intraday volume profile."""
    return structure.volume_profile_clusters(Datasets(spark, tables_dir).intraday)


def fit_ema_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the smoothing weight that best forecasts next-day volume for each symbol."""
    return forecasts.fit_volume_smoothing(Datasets(spark, tables_dir).daily)


def next_bar_direction(
    spark: SparkSession, tables_dir: str, cutoff: Date = "2025-01-10"
) -> DataFrame:
    """Predict the probability of a higher next close, training on bars before ``cutoff`` and scoring the rest."""
    return forecasts.predict_direction(Datasets(spark, tables_dir).intraday, cutoff)


def true_range_forecast(
    spark: SparkSession, tables_dir: str, cutoff: Date = "2024-10-01"
) -> DataFrame:
    """Forecast each symbol's next daily true range, training on bars before ``cutoff`` and scoring the rest."""
    return forecasts.forecast_true_range(Datasets(spark, tables_dir).daily, cutoff)


def market_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each day's market regime as calm or stressed, without look-ahead bias."""
    return surveillance.label_regimes(Datasets(spark, tables_dir).daily)


def anomalous_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute per-symbol anomaly scores for 15-minute bars to detect bad prints."""
    return surveillance.score_anomalies(Datasets(spark, tables_dir).intraday)
