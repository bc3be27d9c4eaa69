"""What acting on signals would have earned. No position is held overnight, and nothing looks ahead."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    date_sub,
    desc_nulls_last,
    greatest,
    inline,
    lag,
    lead,
    lit,
    log,
    product,
    row_number,
    struct,
    weekday,
    when,
)

from barloom.analytics.signals import with_macd_direction
from barloom.functions.columns import all_not_null
from barloom.functions.market_time import MARKET_CLOSE, local_date, time_of_day
from barloom.functions.prices import PRICE_TOLERANCE
from barloom.kernels.positions import admit_trades
from barloom.operators.align import attach_closed
from barloom.operators.indicators import Sma, with_indicators
from barloom.operators.series import Series, running_sum
from barloom.operators.versions import intraday_series
from barloom.session import materialize

SLIPPAGE = 0.0005
GAIN_TOLERANCE = 1e-9

# Takes the series of (symbol, bob, close) and adds a ``direction``: 'up' to buy, 'down' to sell, or null.
SignalRule = Callable[[Series], Series]


def _session_date() -> Column:
    """A bar's date, or null if it begins after the market has closed."""
    return when(time_of_day("bob") < MARKET_CLOSE, local_date("bob"))


def _with_day_end_flag(bars: Series) -> Series:
    date = col("trade_date")
    return bars.with_columns({"trade_date": _session_date()}).windowed(
        lambda window: {"ends_day": ~date.eqNullSafe(lead(date).over(window))}, ahead=1
    )


def simulate_trades(
    intraday: DataFrame,
    signals: SignalRule = with_macd_direction,
    slippage: float = SLIPPAGE,
) -> DataFrame:
    """One row per trade: bought at the close of an 'up' bar, sold at the next 'down' bar or the day's last.

    Both prices are worse by the fraction ``slippage``. An 'up' on the day's last bar, after the close or while
    the symbol is held opens nothing.
    """
    ends_day = col("ends_day")
    wants = col("wants_position")
    bars = _with_day_end_flag(signals(intraday_series(intraday))).running(
        {"number": running_sum(lit(1))}
    )
    sale = struct("bob", "close", "number", ends_day)
    trades = (
        bars.where(all_not_null("trade_date") & (ends_day | all_not_null("direction")))
        .with_columns({"wants_position": ~ends_day & (col("direction") == "up")})
        .windowed(
            lambda window: {"acts": wants != lag(wants, default=False).over(window)},
            behind=1,
        )
        .where(col("acts"))
        .windowed(lambda window: {"sale": lead(sale).over(window)}, ahead=1)
    )
    entry_price = col("close") * (1 + slippage)
    exit_price = col("sale.close") * (1 - slippage)
    return (
        trades.frame()
        .where(wants)
        .select(
            "symbol",
            col("bob").alias("entry_bob"),
            col("sale.bob").alias("exit_bob"),
            when(col("sale.ends_day"), "day_end")
            .otherwise("signal")
            .alias("exit_reason"),
            entry_price.alias("entry_price"),
            exit_price.alias("exit_price"),
            (exit_price / entry_price - 1).alias("net_return"),
            (col("sale.number") - col("number")).alias("n_bars"),
        )
    )


def equity_curve(
    trades: DataFrame, intraday: DataFrame, daily: DataFrame, max_positions: int = 10
) -> DataFrame:
    """The daily return, equity and drawdown of an account that takes ``round_trips`` while it has a place free.

    Each place stakes an equal part of the morning's equity. Of trades that open together, those whose last closed
    day turned over the most come first. There is a row for every date of ``intraday``.

    Every day begins with all places free, so days are decided in parallel. No more trades can open at one
    instant than there are places, so only that many per instant are looked at.
    """
    entries = trades.select(
        "symbol", col("entry_bob").alias("bob"), "exit_bob", "net_return"
    )
    candidates = materialize(
        attach_closed(materialize(entries), daily).withColumn(
            "trade_date", local_date("bob")
        )
    )
    turn = row_number().over(
        Window.partitionBy("bob").orderBy(desc_nulls_last("prev_1d_amount"), "symbol")
    )
    queue = (
        candidates.select(
            "trade_date",
            col("bob").alias("entry_bob"),
            "exit_bob",
            "net_return",
            turn.alias("turn"),
        )
        .where(col("turn") <= max_positions)
        .repartition("trade_date")
        .sortWithinPartitions("entry_bob", "turn")
    )
    taken = queue.mapInArrow(partial(admit_trades, max_positions), queue.schema)
    days = (
        intraday.where(all_not_null("bob"))
        .select(local_date("bob").alias("trade_date"))
        .unionByName(
            candidates.select("trade_date", "symbol"), allowMissingColumns=True
        )
        .unionByName(taken.select("trade_date", "net_return"), allowMissingColumns=True)
        .groupBy("trade_date")
        .agg(
            count("symbol").alias("n_candidates"),
            count("net_return").alias("n_taken"),
            coalesce(F.sum("net_return") / max_positions, lit(0.0)).alias("day_return"),
        )
    )
    so_far = Window.orderBy("trade_date")
    curve = days.withColumn("equity", product(1 + col("day_return")).over(so_far))
    return curve.withColumn(
        "drawdown", 1 - col("equity") / greatest(F.max("equity").over(so_far), lit(1.0))
    )


def _weekly_returns(
    intraday: DataFrame, rules: dict[str, tuple[int, int]], cost: float
) -> DataFrame:
    """Per symbol and week, one column per rule with its log return less the cost of each change of position."""
    averages = {size: Sma("close", size) for rule in rules.values() for size in rule}

    def position(fast: int, slow: int) -> Column:
        leads = col(averages[fast].name) - col(averages[slow].name) > PRICE_TOLERANCE
        return when(leads & ~col("ends_day"), 1).otherwise(0)

    def gains(window: WindowSpec) -> dict[str, Column]:
        move = coalesce(log(col("close") / lag("close").over(window)), lit(0.0))
        held = {name: lag(name, default=0).over(window) for name in rules}
        return {
            name: held[name] * move - cost * F.abs(col(name) - held[name])
            for name in rules
        }

    bars = with_indicators(
        intraday_series(intraday.where(_session_date().isNotNull())),
        list(averages.values()),
    )
    return (
        _with_day_end_flag(bars)
        .with_columns({name: position(*rule) for name, rule in rules.items()})
        .windowed(gains, behind=1)
        .frame()
        .groupBy(
            "symbol", date_sub("trade_date", weekday("trade_date")).alias("week_start")
        )
        .agg(*(F.sum(name).alias(name) for name in rules))
    )


def walk_forward(
    intraday: DataFrame,
    windows: Sequence[int] = (5, 10, 20, 30, 60),
    past_weeks: int = 4,
    cost: float = SLIPPAGE,
) -> DataFrame:
    """Each week, the pair of average ``windows`` that served a symbol best before, and what it then earned.

    A rule holds the symbol while its ``fast`` average is above its ``slow`` one. ``train_gain`` sums the symbol's
    ``past_weeks`` latest weeks with bars; among rules that tie, the shortest windows win. All rules are played
    side by side, in one pass.
    """
    rules = {
        f"rule_{fast}_{slow}": (fast, slow)
        for fast, slow in combinations(sorted(set(windows)), 2)
    }
    if not rules or past_weeks < 1:
        raise ValueError(
            "tuning needs two different windows and at least one past week"
        )
    weeks = Window.partitionBy("symbol").orderBy("week_start")
    outcomes = [
        struct(
            lit(fast).alias("fast"),
            lit(slow).alias("slow"),
            F.sum(name).over(weeks.rowsBetween(-past_weeks, -1)).alias("train_gain"),
            col(name).alias("test_gain"),
        )
        for name, (fast, slow) in rules.items()
    ]
    best = array_max("outcomes.train_gain")
    winners = F.filter(
        "outcomes", lambda outcome: outcome["train_gain"] >= best - GAIN_TOLERANCE
    )
    return (
        _weekly_returns(intraday, rules, cost)
        .withColumns({"outcomes": array(*outcomes), "number": row_number().over(weeks)})
        .where(col("number") > past_weeks)
        .select("symbol", "week_start", inline(F.slice(winners, 1, 1)))
    )
