"""Technical indicators, computed per symbol at query time and never stored.

Every indicator is null until its window is full, missing values are not filled, and a value depends only on
the current and earlier rows of its series. Windows are row-based, so overnight gaps and suspensions do not
reset them.

An indicator is declared in three parts: window expressions over the last few rows, exponential averages
over the whole history, and formulas that combine them. Any number of indicators passed to
``add_indicators`` together share one shuffle, one sort, one window operator and one Arrow pass.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from numbers import Integral

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from barloom.functions.prices import positive_part, rsi_from_averages, true_range
from barloom.kernels.smoothing import Ewm
from barloom.operators.series import Series
from barloom.schema import INTRADAY

BY_SYMBOL = ("symbol",)


def span_weight(span: int) -> float:
    """Return the smoothing factor (alpha) for an exponential average over ``span`` bars."""
    return 2 / (span + 1)


def wilder_weight(window: int) -> float:
    """Return the smoothing factor (alpha) for Wilder's smoothing over ``window`` bars."""
    return 1 / window


def _check_periods(*periods: int) -> None:
    if not all(isinstance(period, Integral) and period >= 1 for period in periods):
        raise ValueError(
            f"a window must be a whole number of bars, at least 1; got {periods}"
        )


class Indicator(ABC):
    """Base class for an indicator's parameters and the expressions that compute it."""

    lookback = 0

    def window_columns(self, window_spec: WindowSpec) -> dict[str, Column]:
        """Return intermediate columns computed from the current row and at most ``lookback`` preceding rows."""
        return {}

    def averages(self) -> list[Ewm]:
        """Return the exponential averages to compute over the full history as intermediate columns."""
        return []

    @abstractmethod
    def results(self) -> dict[str, Column]:
        """Return the output columns as row-wise expressions over the intermediate columns."""

    def _working(self, suffix: str) -> str:
        return "_".join(
            ["", type(self).__name__.lower(), *map(str, astuple(self)), suffix]
        )


@dataclass(frozen=True)
class Sma(Indicator):
    """``{column}_sma_{window}``: simple moving average, null unless the last ``window`` rows are all non-null."""

    column: str = "close"
    window: int = 20

    def __post_init__(self) -> None:
        _check_periods(self.window)

    @property
    def name(self) -> str:
        return f"{self.column}_sma_{self.window}"

    @property
    def lookback(self) -> int:
        return self.window - 1

    def window_columns(self, window_spec: WindowSpec) -> dict[str, Column]:
        frame = window_spec.rowsBetween(-self.lookback, 0)
        value = col(self.column).cast("double")
        is_full = count(value).over(frame) == self.window
        return {self._working("sum"): when(is_full, F.sum(value).over(frame))}

    def results(self) -> dict[str, Column]:
        return {self.name: col(self._working("sum")) / self.window}


@dataclass(frozen=True)
class Ema(Indicator):
    """``{column}_ema_{window}``: exponential moving average, null until ``window`` values are available."""

    column: str = "close"
    window: int = 20

    def __post_init__(self) -> None:
        _check_periods(self.window)

    @property
    def name(self) -> str:
        return f"{self.column}_ema_{self.window}"

    def averages(self) -> list[Ewm]:
        return [
            Ewm(
                self.column,
                self._working("mean"),
                span_weight(self.window),
                self.window,
            )
        ]

    def results(self) -> dict[str, Column]:
        return {self.name: col(self._working("mean"))}


@dataclass(frozen=True)
class Macd(Indicator):
    """``{column}_macd_diff``, ``_dea`` and ``_bar``: moving average convergence/divergence.

    diff is the fast EMA minus the slow EMA, null until ``slow`` values are available. dea, the signal line,
    is the EMA of diff. bar, the histogram, is 2 * (diff - dea), following the A-share charting convention.
    """

    column: str = "close"
    fast: int = 12
    slow: int = 26
    signal: int = 9

    def __post_init__(self) -> None:
        _check_periods(self.fast, self.slow, self.signal)

    def averages(self) -> list[Ewm]:
        fast, slow, signal = map(self._working, ("fast", "slow", "signal"))
        return [
            Ewm(self.column, fast, span_weight(self.fast), self.slow),
            Ewm(self.column, slow, span_weight(self.slow), self.slow),
            Ewm(fast, signal, span_weight(self.signal), self.signal, minus=slow),
        ]

    def results(self) -> dict[str, Column]:
        fast, slow, signal = (col(average.name) for average in self.averages())
        return {
            f"{self.column}_macd_diff": fast - slow,
            f"{self.column}_macd_dea": signal,
            f"{self.column}_macd_bar": 2 * (fast - slow - signal),
        }


@dataclass(frozen=True)
class Rsi(Indicator):
    """``{column}_rsi_{window}``: Wilder's relative strength index, null until ``window`` changes are available."""

    column: str = "close"
    window: int = 14

    lookback = 1

    def __post_init__(self) -> None:
        _check_periods(self.window)

    @property
    def name(self) -> str:
        return f"{self.column}_rsi_{self.window}"

    def window_columns(self, window_spec: WindowSpec) -> dict[str, Column]:
        change = col(self.column).cast("double") - lag(self.column).over(window_spec)
        return {
            self._working("gain"): positive_part(change),
            self._working("loss"): positive_part(-change),
        }

    def averages(self) -> list[Ewm]:
        return [
            Ewm(
                self._working(side),
                self._working(f"mean_{side}"),
                wilder_weight(self.window),
                self.window,
            )
            for side in ("gain", "loss")
        ]

    def results(self) -> dict[str, Column]:
        return {
            self.name: rsi_from_averages(
                *(col(average.name) for average in self.averages())
            )
        }


@dataclass(frozen=True)
class Atr(Indicator):
    """``atr_{window}``: Wilder's average true range, null until ``window`` true ranges are available."""

    window: int = 14

    lookback = 1

    def __post_init__(self) -> None:
        _check_periods(self.window)

    @property
    def name(self) -> str:
        return f"atr_{self.window}"

    def window_columns(self, window_spec: WindowSpec) -> dict[str, Column]:
        return {
            self._working("range"): true_range(
                col("high"), col("low"), lag("close").over(window_spec)
            )
        }

    def averages(self) -> list[Ewm]:
        return [
            Ewm(
                self._working("range"),
                self._working("mean"),
                wilder_weight(self.window),
                self.window,
            )
        ]

    def results(self) -> dict[str, Column]:
        return {self.name: col(self._working("mean"))}


@dataclass(frozen=True)
class BarChanges(Indicator):
    """``prev_close``, ``delta``, ``gain``, ``loss`` and ``true_range``: inputs for custom indicators."""

    lookback = 1

    def window_columns(self, window_spec: WindowSpec) -> dict[str, Column]:
        return {self._working("previous"): lag("close").over(window_spec)}

    def results(self) -> dict[str, Column]:
        prev_close = col(self._working("previous"))
        delta = col("close") - prev_close
        return {
            "prev_close": prev_close,
            "delta": delta,
            "gain": positive_part(delta),
            "loss": positive_part(-delta),
            "true_range": true_range(col("high"), col("low"), prev_close),
        }


STANDARD_INDICATORS = (Sma(), Ema(), Macd(), Rsi(), Atr())


def output_names(indicators: Sequence[Indicator]) -> list[str]:
    """Return the indicators' output column names, in order."""
    return [name for indicator in indicators for name in indicator.results()]


def bar_order(bars: DataFrame) -> list[str]:
    """Return sort keys that order bars independently of partitioning: bob, sequence, then the other bar columns."""
    tie_breakers = dict.fromkeys(["sequence", *INTRADAY.columns])
    available_cols = set(bars.columns) - {"symbol", "bob"}
    return ["bob", *(name for name in tie_breakers if name in available_cols)]


def with_window_inputs(series: Series, indicators: Sequence[Indicator]) -> Series:
    """Append the window columns that depend on preceding rows (the first step of ``with_indicators``)."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: expr
            for indicator in indicators
            for name, expr in indicator.window_columns(window).items()
        }

    return series.windowed(
        build_columns,
        behind=max((indicator.lookback for indicator in indicators), default=0),
    )


def with_indicator_outputs(
    series: Series, indicators: Sequence[Indicator], state: str | None = None
) -> Series:
    """Append the exponential averages and output columns. ``state`` is passed to ``Series.scan``."""
    averages = list(
        dict.fromkeys(
            average for indicator in indicators for average in indicator.averages()
        )
    )
    output_cols = {
        name: expr
        for indicator in indicators
        for name, expr in indicator.results().items()
    }
    return series.scan(averages, state).with_columns(output_cols)


def with_indicators(
    series: Series, indicators: Sequence[Indicator] = STANDARD_INDICATORS
) -> Series:
    """Append indicators to a series for use in later order-dependent steps."""
    computed = with_indicator_outputs(
        with_window_inputs(series, indicators), indicators
    )
    return computed.drop(
        *(set(computed.columns) - {*series.columns, *output_names(indicators)})
    )


def add_indicators(
    bars: DataFrame,
    indicators: Sequence[Indicator] = STANDARD_INDICATORS,
    partition_by: Sequence[str] = BY_SYMBOL,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Append several indicators in one pass. ``order_by`` defaults to ``bar_order``.

    Filter symbols before this call: predicates on the result are not pushed down.
    """
    return with_indicators(
        Series.of(bars, partition_by, order_by or bar_order(bars)), indicators
    ).frame()


def add_sma(
    bars: DataFrame, column: str = "close", window: int = 20, **layout: Sequence[str]
) -> DataFrame:
    """Append an ``Sma``. All ``add_*`` helpers accept ``partition_by`` and ``order_by`` as keywords."""
    return add_indicators(bars, [Sma(column, window)], **layout)


def add_ema(
    bars: DataFrame, column: str = "close", window: int = 20, **layout: Sequence[str]
) -> DataFrame:
    """Append an ``Ema``."""
    return add_indicators(bars, [Ema(column, window)], **layout)


def add_macd(
    bars: DataFrame,
    column: str = "close",
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    **layout: Sequence[str],
) -> DataFrame:
    """Append the three ``Macd`` columns."""
    return add_indicators(bars, [Macd(column, fast, slow, signal)], **layout)


def add_rsi(
    bars: DataFrame, column: str = "close", window: int = 14, **layout: Sequence[str]
) -> DataFrame:
    """Append an ``Rsi``."""
    return add_indicators(bars, [Rsi(column, window)], **layout)


def add_atr(bars: DataFrame, window: int = 14, **layout: Sequence[str]) -> DataFrame:
    """Append an ``Atr``."""
    return add_indicators(bars, [Atr(window)], **layout)


def ewm_mean(
    df: DataFrame,
    column: str,
    output_col: str,
    alpha: float,
    min_samples: int = 1,
    partition_by: Sequence[str] = BY_SYMBOL,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Append the exponentially weighted mean of ``column`` with smoothing factor ``alpha`` (see ``Ewm``)."""
    average = Ewm(column, f"_{output_col}_mean", alpha, min_samples)
    series = Series.of(df, partition_by, order_by or bar_order(df)).scan([average])
    return series.frame().withColumn(output_col, col(average.name)).drop(average.name)
