"""Buy and sell signals on 15-minute bars. Each signal uses only data available when its bar closed.

All signals use deduplicated bars with positive prices, and do not reset overnight or across gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    min_by,
    stddev_samp,
    struct,
    when,
)

from barloom.functions.columns import all_not_null
from barloom.functions.market_time import SLOT_STARTS, local_date, time_of_day
from barloom.functions.prices import (
    OVERSOLD,
    PRICE_TOLERANCE,
    round_rsi,
    rsi_zone,
    breakout_direction,
)
from barloom.kernels.trailing_stop import UP, TrailingStop
from barloom.operators.align import attach_closed, with_closed
from barloom.operators.indicators import (
    Atr,
    Ema,
    Macd,
    Rsi,
    Sma,
    with_indicators,
    with_window_inputs,
)
from barloom.operators.series import Series, last_non_null
from barloom.operators.versions import (
    CLOSE,
    CLOSE_HIGH_LOW,
    closed_day_series,
    intraday_series,
    deduplicate_by_rank,
    select_valid_versions,
)
from barloom.schema import BAR_KEY
from barloom.session import materialize

MACD_LINES = ("close_macd_diff", "close_macd_dea")


def _with_crossovers(series: Series, line_col: str, reference_col: str) -> Series:
    """Add ``direction``: 'up' or 'down' where ``line_col`` crosses ``reference_col``, and null elsewhere.

    Bars where the lines are equal are ignored, so touching and then reversing is not a crossover.
    """
    side = breakout_direction(col(line_col), col(reference_col), col(reference_col))
    return series.running(
        {"last_side": last_non_null(side, inclusive=False)}
    ).with_columns({"direction": when(side != col("last_side"), side)})


def _select_signals(series: Series, *extra_cols: str) -> DataFrame:
    return (
        series.frame()
        .where(all_not_null("direction"))
        .select(*BAR_KEY, "direction", "close", *extra_cols)
    )


def sma_crossings(intraday: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """Return the bars where the fast SMA of the close crosses the slow SMA."""
    smas = [Sma("close", fast), Sma("close", slow)]
    sma_cols = [sma.name for sma in smas]
    return _select_signals(
        _with_crossovers(with_indicators(intraday_series(intraday), smas), *sma_cols),
        *sma_cols,
    )


def with_macd_direction(closes: Series) -> Series:
    """Add the MACD lines, and a ``direction`` on the bars where they cross."""
    return _with_crossovers(with_indicators(closes, [Macd()]), *MACD_LINES)


def _macd_series(intraday: DataFrame) -> Series:
    return with_macd_direction(intraday_series(intraday))


def macd_crossings(intraday: DataFrame) -> DataFrame:
    """Return the bars where the MACD line crosses its signal line."""
    return _select_signals(_macd_series(intraday), *MACD_LINES)


def returns_after_macd_crossovers(
    intraday: DataFrame, horizons: Sequence[int] = (1, 2, 4, 8)
) -> DataFrame:
    """Summarize same-day forward returns after MACD crossovers, by direction and horizon (in bars)."""

    def build_forward_bars(window: WindowSpec) -> dict[str, Column]:
        def build_lead_struct(horizon: int) -> Column:
            lead_cols = (
                lead(name, horizon).over(window).alias(f"later_{name}")
                for name in ("bob", "close")
            )
            return struct(lit(horizon).alias("horizon"), *lead_cols)

        return {
            "later": when(
                all_not_null("direction"), array(*map(build_lead_struct, horizons))
            )
        }

    return (
        _macd_series(intraday)
        .windowed(build_forward_bars, ahead=max(horizons))
        .frame()
        .select("direction", "bob", "close", inline("later"))
        .where(local_date("later_bob") == local_date("bob"))
        .withColumn("change", col("later_close") / col("close") - 1)
        .groupBy("direction", "horizon")
        .agg(
            count("*").alias("n_signals"),
            avg("change").alias("mean_return"),
            stddev_samp("change").alias("stddev_return"),
            avg((col("change") > 0).cast("double")).alias("share_positive"),
        )
    )


def rsi_episodes(intraday: DataFrame, window: int = 14) -> DataFrame:
    """Return each run of consecutive overbought or oversold bars, with its extreme RSI and an ``ongoing`` flag."""
    rsi, zone = Rsi("close", window), col("zone")

    def flag_boundaries(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "entered": ~zone.eqNullSafe(lag(zone).over(window_spec)),
            "is_newest": lead("bob").over(window_spec).isNull(),
        }

    return (
        with_indicators(intraday_series(intraday), [rsi])
        .with_columns({"zone": rsi_zone(rsi.name)})
        .windowed(flag_boundaries, behind=1, ahead=1)
        .running({"first_bob": last_non_null(when(col("entered"), col("bob")))})
        .frame()
        .where(zone.isNotNull())
        .groupBy("symbol", "zone", "first_bob")
        .agg(
            F.max("bob").alias("last_bob"),
            count("*").alias("n_bars"),
            when(zone == "overbought", F.max(rsi.name))
            .otherwise(F.min(rsi.name))
            .alias("extreme_rsi"),
            bool_or("is_newest").alias("ongoing"),
        )
    )


def channel_breakouts(
    intraday: DataFrame,
    atr_multiplier: float = 2.0,
    ema_window: int = 20,
    atr_window: int = 14,
) -> DataFrame:
    """Return the bars that close outside the previous bar's channel, EMA +/- ``atr_multiplier`` * ATR.

    Computing indicators on prices lagged by one bar gives the previous bar's indicators. Lagging the prices
    first, instead of the indicators afterwards, saves a shuffle.
    """
    ema = Ema("close", ema_window)
    atr = Atr(atr_window)

    def lag_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            "own_close": col("close"),
            **{name: lag(name).over(window) for name in CLOSE_HIGH_LOW},
        }

    upper, lower = (
        col(ema.name) + sign * atr_multiplier * col(atr.name) for sign in (1, -1)
    )
    bars = with_indicators(
        intraday_series(intraday, CLOSE_HIGH_LOW).windowed(lag_prices, behind=1),
        [ema, atr],
    )
    bars_with_bands = bars.with_columns(
        {
            "close": col("own_close"),
            "upper_band": upper,
            "lower_band": lower,
            "direction": breakout_direction(col("own_close"), upper, lower),
        }
    )
    return _select_signals(bars_with_bands, "upper_band", "lower_band")


def trailing_stop(
    intraday: DataFrame, atr_multiplier: float = 3.0, atr_window: int = 14
) -> DataFrame:
    """Compute the trend and trailing stop price for each bar that has an ATR.

    The stop is set ``atr_multiplier`` * ATR from the close and only tightens until the close crosses it.
    """
    atr = Atr(atr_window)
    (atr_average,) = atr.averages()
    stop = TrailingStop(
        "close", atr_average.name, atr_multiplier, "sign", "stop_price", PRICE_TOLERANCE
    )
    trend = when(col("sign") == UP, "up").otherwise("down")
    return (
        with_window_inputs(intraday_series(intraday, CLOSE_HIGH_LOW), [atr])
        .scan([atr_average, stop])
        .frame()
        .where(all_not_null("stop_price"))
        .select(*BAR_KEY, "close", trend.alias("trend"), "stop_price")
    )


def day_range_breakouts(intraday: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the first bar per symbol, day and direction to close outside the last closed daily bar's range.

    All versions of a bar join to the same daily bar, so deduplication runs after the join and reuses its shuffle.
    """
    bars = select_valid_versions(intraday, "bob", CLOSE)
    days = select_valid_versions(daily, "eob", CLOSE_HIGH_LOW)
    close = col("close")
    high = col("prev_1d_high")
    low = col("prev_1d_low")

    def build_breakout(is_breakout: Column, direction: str, level: Column) -> Column:
        return when(
            is_breakout, struct(lit(direction).alias("direction"), level.alias("level"))
        )

    breakouts = array(
        build_breakout(close > high, "up", high),
        build_breakout(close < low, "down", low),
    )

    def find_first_breakouts(versions: DataFrame) -> DataFrame:
        return (
            deduplicate_by_rank(versions, BAR_KEY, ["sequence", "close"])
            .select(*BAR_KEY, "close", inline(breakouts))
            .where(all_not_null("direction"))
            .groupBy("symbol", local_date("bob").alias("trade_date"), "direction")
            .agg(
                F.min("bob").alias("bob"),
                min_by("close", "bob").alias("close"),
                min_by("level", "bob").alias("level"),
                count("*").alias("n_bars"),
            )
        )

    return with_closed(bars, days, CLOSE_HIGH_LOW).aggregated(find_first_breakouts)


def rsi_recoveries_in_uptrend(intraday: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the bars where RSI exits the oversold zone while the last daily close is above its EMA.

    The day's last bar is excluded because a position opened then would have to be held overnight.
    As in ``channel_breakouts``, the previous bar's RSI is computed from lagged closes.
    """
    rsi, prev_rsi, ema = Rsi(), Rsi("previous"), Ema()
    closes = intraday_series(intraday).windowed(
        lambda window: {"previous": lag("close").over(window)}, behind=1
    )
    has_recovered = (round_rsi(prev_rsi.name) < OVERSOLD) & (
        round_rsi(rsi.name) >= OVERSOLD
    )
    recoveries = (
        with_indicators(closes, [rsi, prev_rsi])
        .frame()
        .where(has_recovered & (time_of_day("bob") < SLOT_STARTS[-1]))
        .select(*BAR_KEY, "close", rsi.name)
    )
    daily_with_ema = with_indicators(closed_day_series(daily), [ema]).frame()
    return attach_closed(
        materialize(recoveries), materialize(daily_with_ema), ["close", ema.name]
    ).where(col("prev_1d_close") - col(f"prev_1d_{ema.name}") > PRICE_TOLERANCE)
