"""Row-wise price formulas used by indicators and signals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, when

# Prices within this tolerance are treated as equal, since the difference is floating-point noise.
PRICE_TOLERANCE = 1e-7

OVERBOUGHT = 70
OVERSOLD = 30


def positive_part(change: Column) -> Column:
    """Return ``max(change, 0)``, preserving nulls."""
    return when(change <= 0, 0.0).otherwise(change)


def true_range(high: Column, low: Column, previous_close: Column) -> Column:
    """Return the bar's high-low range extended to the previous close, ignoring null prices."""
    return greatest(
        high - low, F.abs(high - previous_close), F.abs(low - previous_close)
    )


def rsi_from_averages(average_gain: Column, average_loss: Column) -> Column:
    """Compute RSI (0-100) from average gain and loss. It is 100 when there are no losses, even if prices are flat."""
    return when(average_loss == 0, 100.0).otherwise(
        100 * (average_gain / (average_gain + average_loss))
    )


def round_rsi(rsi: Column | str) -> Column:
    """Round RSI to six decimals so that floating-point noise does not affect thresholds or rankings."""
    return F.round(rsi, 6)


def rsi_zone(rsi: Column | str) -> Column:
    """Classify RSI as 'overbought' or 'oversold', or null in between."""
    rounded_rsi = round_rsi(rsi)
    return when(rounded_rsi > OVERBOUGHT, "overbought").when(
        rounded_rsi < OVERSOLD, "oversold"
    )


def breakout_direction(value: Column, upper: Column, lower: Column) -> Column:
    """Return 'up' if above ``upper`` or 'down' if below ``lower`` by more than ``PRICE_TOLERANCE``, else null."""
    return when(value - upper > PRICE_TOLERANCE, "up").when(
        lower - value > PRICE_TOLERANCE, "down"
    )


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
