"""Forecasting models trained on an earlier period and scored on a later one.

A bar's features use only that bar and earlier bars of the same symbol. Training uses only examples whose label
was known before the cutoff, so no data from the scoring period leaks into a model or its feature scaling.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    signum,
    size,
    sort_array,
    struct,
    try_divide,
)

from barloom.functions.columns import all_not_null
from barloom.functions.market_time import start_of_day
from barloom.functions.prices import clip, true_range
from barloom.kernels.fitting import fit_smoothing_weights
from barloom.operators.indicators import Atr, Ema, Macd, Rsi, with_indicators
from barloom.operators.versions import CLOSE_HIGH_LOW, daily_series, intraday_series
from barloom.schema import BAR_KEY
from barloom.session import materialize
from barloom.sources.store import Date, as_date

# Features are normalized by ATR and clipped so that a bad tick cannot dominate the fit.
MAX_ATRS = 4.0
BASELINE_WINDOW_BARS = 32
MAX_LOG_ODDS = 9.0

# Ranges, as fractions of the close, are clipped to these bounds before the log transform.
MIN_RANGE = 0.002
MAX_RANGE = 0.25
RANGE_WINDOWS = (3, 10, 30, 90)

SMOOTHING_WEIGHTS = np.arange(1, 101) / 100


def _feature_array(features: Mapping[str, Column]) -> Column:
    return array(
        *(coalesce(value.cast("double"), lit(0.0)) for value in features.values())
    )


def _fit_score_expression(
    estimator: LogisticRegression | LinearRegression, training: DataFrame, label: Column
) -> Column | None:
    """Fit a linear model and return its score as a Column expression, or None if ``training`` is empty."""
    if training.isEmpty():
        return None
    features = col("features")
    model = estimator.fit(
        training.select(
            array_to_vector(features).alias("features"), label.alias("label")
        )
    )
    terms = (
        features[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def build_direction_examples(intraday: DataFrame) -> DataFrame:
    """Build labeled examples from bars that are past the MACD warm-up and have a next bar.

    The output columns are symbol, bob, next_bob, went_up and the ``features`` array.
    """
    close, high, low = map(col, CLOSE_HIGH_LOW)
    change = col("change")

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "change": close - lag(close).over(window),
            "earlier_change": lag(close).over(window) - lag(close, 2).over(window),
            "next_bob": lead("bob").over(window),
            "went_up": lead(close).over(window) > close,
        }

    def compute_flat_bar_ratio(window: WindowSpec) -> dict[str, Column]:
        return {
            "share_flat": avg((change == 0).cast("double")).over(
                window.rowsBetween(1 - BASELINE_WINDOW_BARS, 0)
            )
        }

    def normalize_by_atr(distance: Column) -> Column:
        return clip(try_divide(distance, col(Atr().name)), MAX_ATRS)

    features = {
        "last change": normalize_by_atr(change),
        "change before it": normalize_by_atr(col("earlier_change")),
        "sign of the last change": signum(change),
        "last bar was flat": change == 0,
        "how often the price stands still": col("share_flat"),
        "the same, steeper for frozen symbols": log(
            1 + 1 / BASELINE_WINDOW_BARS - col("share_flat")
        ),
        "close within the bar": normalize_by_atr(close - (high + low) / 2),
        "distance from the EMA": normalize_by_atr(close - col(Ema().name)),
        "MACD bar": normalize_by_atr(col("close_macd_bar")),
        "RSI": col(Rsi().name) / 50 - 1,
    }
    series = intraday_series(intraday, CLOSE_HIGH_LOW).windowed(
        build_lag_lead_columns, behind=2, ahead=1
    )
    return (
        with_indicators(
            series.windowed(compute_flat_bar_ratio, behind=BASELINE_WINDOW_BARS - 1),
            [Ema(), Macd(), Rsi(), Atr()],
        )
        .frame()
        .where(all_not_null("close_macd_dea", "next_bob"))
        .select(
            *BAR_KEY, "next_bob", "went_up", _feature_array(features).alias("features")
        )
    )


def predict_direction(intraday: DataFrame, cutoff: Date) -> DataFrame:
    """Predict ``p_up``, the probability of a higher next close, for bars on or after ``cutoff``.

    Uses logistic regression, falling back to 0.5 if there are no training examples.
    """
    cutoff_ts = start_of_day(lit(as_date(cutoff)))
    examples = materialize(build_direction_examples(intraday))
    log_odds = _fit_score_expression(
        LogisticRegression(family="binomial", regParam=1e-3, tol=1e-5, maxIter=30),
        training=examples.where(col("next_bob") < cutoff_ts),
        label=col("went_up").cast("int"),
    )
    p_up = (
        lit(0.5) if log_odds is None else 1 / (1 + exp(-clip(log_odds, MAX_LOG_ODDS)))
    )
    return examples.where(col("bob") >= cutoff_ts).select(
        *BAR_KEY, "went_up", p_up.alias("p_up")
    )


def _log_range(relative_range: Column) -> Column:
    return log(least(greatest(relative_range, lit(MIN_RANGE)), lit(MAX_RANGE)))


def build_range_examples(daily: DataFrame) -> DataFrame:
    """Build labeled examples from daily bars that have an ATR and a next bar.

    The output columns are symbol, trade_date, next_date, actual, baseline and the ``features`` array.
    """
    close, high, low = map(col, CLOSE_HIGH_LOW)

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "log_range": _log_range(
                true_range(high, low, lag(close).over(window)) / close
            ),
            "next_date": lead("trade_date").over(window),
            "actual": true_range(lead(high).over(window), lead(low).over(window), close)
            / close,
        }

    def compute_rolling_means(window: WindowSpec) -> dict[str, Column]:
        mean = avg("log_range")
        return {
            f"level_{days}": mean.over(window.rowsBetween(1 - days, 0))
            for days in RANGE_WINDOWS
        }

    features = {
        "today's true range": col("log_range"),
        "today's range without the gap": _log_range((high - low) / close),
        **{f"mean over {days} days": col(f"level_{days}") for days in RANGE_WINDOWS},
    }
    atr = Atr()
    series = daily_series(daily, CLOSE_HIGH_LOW).windowed(
        build_lag_lead_columns, behind=1, ahead=1
    )
    return (
        with_indicators(
            series.windowed(compute_rolling_means, behind=max(RANGE_WINDOWS) - 1), [atr]
        )
        .frame()
        .where(all_not_null(atr.name, "next_date"))
        .withColumns(
            {"baseline": col(atr.name) / close, "features": _feature_array(features)}
        )
        .select("symbol", "trade_date", "next_date", "actual", "baseline", "features")
    )


def forecast_true_range(daily: DataFrame, cutoff: Date) -> DataFrame:
    """Forecast the next true range, as a fraction of the close, for bars on or after ``cutoff``.

    The model regresses the log range on its rolling means over several horizons (following Corsi, 2009). Fitting
    in log space targets the median, which minimizes absolute error, and is robust to the bad ticks that inflate
    ATR for weeks. If there are no training examples, ``forecast`` falls back to ``baseline`` (ATR / close).
    """
    cutoff_date = lit(as_date(cutoff))
    examples = materialize(build_range_examples(daily))
    log_range = _fit_score_expression(
        LinearRegression(solver="normal", regParam=1e-4),
        training=examples.where(col("next_date") < cutoff_date),
        label=_log_range(col("actual")),
    )
    forecast = F.abs("baseline") if log_range is None else exp(log_range)
    test_examples = examples.where(col("trade_date") >= cutoff_date)
    return test_examples.select(
        "symbol", "trade_date", "actual", "baseline", forecast.alias("forecast")
    )


def fit_volume_smoothing(daily: DataFrame, min_days: int = 30) -> DataFrame:
    """Fit the best exponential smoothing weight for each symbol's log volume and forecast next-day volume."""
    log_volumes = sort_array(
        collect_list(struct("trade_date", log("volume").alias("x")))
    )["x"]
    return (
        daily_series(daily, ["volume"])
        .frame()
        .groupBy("symbol")
        .agg(log_volumes.alias("values"))
        .where(size("values") >= max(min_days, 2))
        .mapInArrow(
            partial(fit_smoothing_weights, SMOOTHING_WEIGHTS),
            "symbol string, n_days bigint, weight double, mse double, level double",
        )
        .withColumn("next_volume", exp("level"))
        .drop("level")
    )
