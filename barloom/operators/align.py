"""Join lower-frequency bars to higher-frequency bars without look-ahead bias.

A bar only matches bars that had closed by its start time. If the previous period is missing because of a
holiday or suspension, the latest earlier bar is used. If there is none, the joined columns are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    struct,
)

from barloom.functions.columns import all_positive, all_not_null
from barloom.functions.market_time import local_date
from barloom.operators.asof import asof_join, asof_series, bitemporal_lookup
from barloom.operators.indicators import (
    BY_SYMBOL,
    STANDARD_INDICATORS,
    Indicator,
    bar_order,
    output_names,
    with_indicators,
)
from barloom.operators.resample import resample_hourly, resample_weekly
from barloom.operators.series import Series
from barloom.operators.skew import join_side_table
from barloom.operators.versions import (
    CLOSE_HIGH_LOW,
    closed_day_series,
    deduplicate_by_rank,
)
from barloom.schema import ARRIVAL_ORDER, BAR_VALUES, BENCHMARK_SYMBOL, DAILY, INTRADAY
from barloom.session import materialize

PREVIOUS_DAY = "prev_1d_"


class AlignmentReport:
    """Row counts for one ``align_daily`` call, collected as Spark observed metrics during execution.

    Read them with ``counts``. If the report has a ``name``, they are sent to the session's query
    listeners instead, as the observed metrics ``<name>_input`` and ``<name>_output``.
    """

    def __init__(self, name: str | None = None) -> None:
        self._input = f"{name}_input" if name else Observation()
        self._output = f"{name}_output" if name else Observation()

    def watch_input(self, intraday: DataFrame) -> DataFrame:
        return intraday.observe(self._input, count("*").alias("rows_in"))

    def watch_output(self, aligned: DataFrame) -> DataFrame:
        n_null_close = count_if(col(f"{PREVIOUS_DAY}close").isNull())
        return aligned.observe(
            self._output,
            count("*").alias("rows_out"),
            n_null_close.alias("rows_no_close"),
        )

    def counts(self) -> dict[str, int]:
        """Return rows_in, rows_out and rows_no_close (null prev_1d_close).

        Blocks until an action has run on the result.
        """
        if not isinstance(self._input, Observation):
            raise ValueError("a named report goes to the query listeners only")
        return {**self._input.get, **self._output.get}


def with_closed(
    bars: DataFrame,
    low_freq_bars: DataFrame,
    value_cols: Sequence[str] = BAR_VALUES,
    prefix: str = PREVIOUS_DAY,
) -> Series:
    """Like ``attach_closed``, but return a series ordered by bob so later steps reuse its shuffle and sort."""
    return asof_series(bars, low_freq_bars, "bob", "eob", BY_SYMBOL, value_cols, prefix)


def attach_closed(
    bars: DataFrame,
    low_freq_bars: DataFrame,
    value_cols: Sequence[str] = BAR_VALUES,
    prefix: str = PREVIOUS_DAY,
) -> DataFrame:
    """Append ``value_cols`` from the symbol's latest ``low_freq_bars`` row with eob at or before each bar's bob."""
    return asof_join(bars, low_freq_bars, "bob", "eob", BY_SYMBOL, value_cols, prefix)


def align_daily(
    intraday: DataFrame,
    daily: DataFrame,
    sort: bool = False,
    report: AlignmentReport | None = None,
) -> DataFrame:
    """Append prev_1d_open, _close, _high, _low, _volume and _amount to every intraday bar.

    ``sort`` orders the result by symbol and bob, at the cost of a second shuffle.
    """
    aligned = attach_closed(report.watch_input(intraday) if report else intraday, daily)
    if sort:
        aligned = aligned.orderBy("symbol", "bob")
    return report.watch_output(aligned) if report else aligned


def research_frame(
    intraday: DataFrame,
    daily: DataFrame,
    indicators: Sequence[Indicator] = STANDARD_INDICATORS,
) -> DataFrame:
    """Compute ``align_daily`` followed by ``add_indicators``, sharing one shuffle and one sort."""
    time_col, *tie_breakers = bar_order(intraday)
    aligned = asof_series(
        intraday,
        daily,
        time_col,
        "eob",
        BY_SYMBOL,
        BAR_VALUES,
        PREVIOUS_DAY,
        tie_breakers,
    )
    return with_indicators(aligned, indicators).frame()


def daily_coverage(intraday: DataFrame, daily: DataFrame) -> DataFrame:
    """Return per-symbol counts of bars with no daily match or no daily close, and the maximum match age."""
    bars = intraday.where(all_not_null("symbol")).select("symbol", "bob")
    return (
        attach_closed(bars, daily, ["open", "close", "eob"])
        .groupBy("symbol")
        .agg(
            count("*").alias("n_bars"),
            count_if(col("prev_1d_eob").isNull()).alias("n_unmatched"),
            count_if(col("prev_1d_close").isNull()).alias("n_null_prev_close"),
            F.max(datediff(local_date("bob"), local_date("prev_1d_eob"))).alias(
                "max_age_days"
            ),
        )
    )


def align_hourly(bars: DataFrame, intraday: DataFrame) -> DataFrame:
    """Resample ``intraday`` to hourly bars and append the last closed one to ``bars`` as prev_60m_*."""
    return attach_closed(
        bars, materialize(resample_hourly(intraday)), ["eob", *BAR_VALUES], "prev_60m_"
    )


def align_weekly(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Resample ``daily`` to weekly bars and append the last closed one to ``bars`` as prev_1w_*."""
    weekly = materialize(resample_weekly(daily)).withColumn("start", local_date("bob"))
    return attach_closed(bars, weekly, ["start", *BAR_VALUES], "prev_1w_")


def align_daily_moves(intraday: DataFrame, daily: DataFrame) -> DataFrame:
    """Append the last closed day's return and amplitude, and the return since its close, all as fractions."""
    daily_metrics = closed_day_series(daily, CLOSE_HIGH_LOW).windowed(
        lambda window: {
            "pct_change": col("close") / lag("close").over(window) - 1,
            "amplitude": (col("high") - col("low")) / lag("close").over(window),
        },
        behind=1,
    )
    return (
        attach_closed(
            intraday,
            materialize(daily_metrics.frame()),
            ["pct_change", "amplitude", "close"],
        )
        .withColumn("change_since_close", col("close") / col("prev_1d_close") - 1)
        .drop("prev_1d_close")
    )


def align_indicators(
    intraday: DataFrame, daily: DataFrame, indicators: Sequence[Indicator]
) -> DataFrame:
    """Compute indicators on daily bars and append the last closed day's values to every intraday bar."""
    daily_indicators = with_indicators(
        closed_day_series(daily, CLOSE_HIGH_LOW), indicators
    ).frame()
    return attach_closed(
        intraday, materialize(daily_indicators), output_names(indicators)
    )


def align_as_known(updates: DataFrame, daily: DataFrame) -> DataFrame:
    """Point-in-time join each intraday message to the last closed daily bar known when the message arrived.

    Stored daily bars are treated as always known. A daily message is visible from its arrival time, and
    takes precedence over the stored bar and earlier messages with the same eob.
    """
    messages = materialize(
        updates.where(col("freq") == INTRADAY.name)
        .select("update_id", "symbol", "bob", "received_at")
        .distinct()
    )
    candidate = struct("eob", *ARRIVAL_ORDER, *BAR_VALUES)
    null_arrival_cols = {
        name: lit(None).cast(updates.schema[name].dataType) for name in ARRIVAL_ORDER
    }
    stored_bars = daily.withColumns(null_arrival_cols).select(
        "symbol", "eob", candidate.alias("stored")
    )

    known_at = col("received_at").alias("known_at")
    matched_updates = bitemporal_lookup(
        questions=messages.select(
            col("update_id").alias("question_id"),
            "symbol",
            col("bob").alias("valid_at"),
            known_at,
        ),
        facts=updates.where(col("freq") == DAILY.name).select(
            "symbol", col("eob").alias("valid_at"), known_at, candidate.alias("fact")
        ),
        by=BY_SYMBOL,
    ).withColumnRenamed("question_id", "update_id")

    latest_cols = [
        greatest("stored", "fact")[name].alias(PREVIOUS_DAY + name)
        for name in ("eob", *BAR_VALUES)
    ]
    return (
        attach_closed(messages, stored_bars, ["stored"], prefix="")
        .join(matched_updates, "update_id", "left")
        .select(*messages.columns, *latest_cols)
    )


def align_to_benchmark(
    intraday: DataFrame, benchmark: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Compute each non-benchmark bar's price relative to the latest benchmark bar as of its eob.

    Symbols mostly share the same eob values, so the as-of join runs on the distinct values and the matches
    are joined back. This avoids sorting the full table.
    """
    symbol_bars = intraday.where(col("symbol") != benchmark).select(
        "symbol", "eob", "close"
    )
    benchmark_bars = intraday.where(
        (col("symbol") == benchmark) & all_positive("close")
    )
    quotes = deduplicate_by_rank(
        benchmark_bars.select("symbol", "eob", "sequence", "close"), ["symbol", "eob"]
    )
    end_times = (
        symbol_bars.select("eob").distinct().withColumn("symbol", lit(benchmark))
    )
    matches = asof_join(
        end_times, quotes, "eob", "eob", BY_SYMBOL, ["eob", "close"], "benchmark_"
    ).drop("symbol")
    return join_side_table(symbol_bars, matches, ["eob"], "left").select(
        *symbol_bars.columns,
        "benchmark_eob",
        "benchmark_close",
        (col("close") / col("benchmark_close")).alias("relative_price"),
    )
