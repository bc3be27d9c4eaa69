"""Notice what is unusual: stressed days for the market, and suspicious bars for a symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    avg,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    nullifzero,
    percentile_approx,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from barloom.functions.columns import all_positive, all_not_null
from barloom.functions.prices import clip
from barloom.kernels.fitting import make_regime_labeller
from barloom.operators.indicators import BY_SYMBOL, Atr, BarChanges, with_indicators
from barloom.operators.skew import join_side_table
from barloom.operators.versions import CLOSE_HIGH_LOW, daily_series, intraday_series
from barloom.schema import BAR_KEY, PRICES
from barloom.session import materialize

# One symbol's move or range counts towards the market's for at most this fraction of its price.
MAX_DAILY_MOVE = 0.12

# The first model is fitted after this many days, and a new one, on all earlier days, at this interval.
MIN_TRAINING_DAYS = 20
REFIT_DAYS = 10

# The least spread assumed for each measure, so that a symbol that never moves is not all anomalies.
MIN_SPREADS = {"move": 0.001, "range": 0.001, "volume": 0.25}
ANOMALY_SCORE = 10.0

# The distance from the 10th to the 90th percentile of a normal distribution, in standard deviations.
_INTERDECILE_SIGMAS = 2.563


def market_conditions(daily: DataFrame) -> DataFrame:
    """Per day, over all symbols: mean return, the share that fell, and mean true range and ATR by close.

    A bar that closes outside its own range is a bad print and is left out, or it would inflate ATR for weeks.
    """

    def mean_fraction(amount: str, price: str) -> Column:
        return avg(clip(col(amount) / col(price), MAX_DAILY_MOVE))

    atr = Atr()
    plausible = daily.where(col("close").between(col("low"), col("high")))
    return (
        with_indicators(daily_series(plausible, CLOSE_HIGH_LOW), [BarChanges(), atr])
        .frame()
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_symbols"),
            mean_fraction("delta", "prev_close").alias("market_return"),
            avg((col("delta") < 0).cast("double")).alias("share_down"),
            mean_fraction("true_range", "close").alias("relative_range"),
            mean_fraction(atr.name, "close").alias("relative_atr"),
        )
    )


def label_regimes(daily: DataFrame) -> DataFrame:
    """``market_conditions`` with ``p_stressed`` and a ``regime``, 'calm' or 'stressed'.

    Every day is labelled that has all conditions and follows ``MIN_TRAINING_DAYS`` such days. A two-state hidden
    Markov model is refitted regularly on all earlier days, all fits in parallel, and then run forward. A day's
    label therefore never changes when later days arrive. The calendar bounds all that follows the aggregation.
    """
    days = materialize(market_conditions(daily))
    # Only a fraction of each day's ATR is news. At full weight it would hold a label for weeks after the stress.
    features = {
        "move": 1.0,
        "one_sidedness": 1.0,
        "relative_range": 1.0,
        "relative_atr": 1 / Atr().window,
    }
    n_earlier = row_number().over(Window.orderBy("trade_date")) - 1
    own_fit = col("own_fit")
    last_fit = col("last_fit")
    beliefs = (
        days.withColumns(
            {
                "move": F.abs("market_return"),
                "one_sidedness": F.abs(col("share_down") - 0.5),
            }
        )
        .where(all_not_null(*features))
        .withColumn("own_fit", floor((n_earlier - MIN_TRAINING_DAYS) / REFIT_DAYS))
        .withColumn("last_fit", F.max(own_fit).over(Window.partitionBy()))
        .withColumn(
            "fit",
            explode(when(last_fit >= 0, sequence(greatest(own_fit, lit(0)), last_fit))),
        )
        .withColumn("is_past", own_fit < col("fit"))
        .repartition(daily.sparkSession.sparkContext.defaultParallelism, "fit")
        .groupBy("fit")
        .applyInArrow(
            make_regime_labeller(features), "trade_date date, p_stressed double"
        )
    )
    regime = when(col("p_stressed") > 0.5, "stressed").when(
        all_not_null("p_stressed"), "calm"
    )
    return days.join(beliefs, "trade_date", "left").withColumn("regime", regime)


def score_anomalies(intraday: DataFrame, threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Score every keyed bar with positive prices by how far its move, range and volume are from normal.

    Each score counts robust standard deviations from the symbol's own median; ``score`` is the greatest and
    ``cause`` names it. The move is measured against the median of the row's own close and those of the two bars
    on either side, so the sound bar after a bad print is not blamed for the way back, nor is a lasting jump.
    Each of those bars counts once, so the copies of a bad print cannot vouch for each other. This looks two
    bars ahead: it is a check on stored data, not a signal.
    """

    def neighbours(window: WindowSpec) -> dict[str, Column]:
        return {
            "nearby": array_compact(
                array(*(lag("close", step).over(window) for step in (-2, -1, 1, 2)))
            )
        }

    usable = intraday.where(all_not_null(*BAR_KEY) & all_positive(*PRICES))
    usable = usable.select(*BAR_KEY, "sequence", *PRICES, "volume")
    surroundings = materialize(
        intraday_series(usable).windowed(neighbours, 2, 2).frame().drop("close")
    )
    closes = sort_array(array_append("nearby", col("close")), asc=False)
    measures = {
        "own_move": log(col("close") / closes[((size("nearby") + 1) / 2).cast("int")]),
        "own_range": log(greatest(*PRICES) / least(*PRICES)),
        "own_volume": when(all_positive("volume"), log1p("volume")),
    }
    bars = materialize(
        usable.join(surroundings, list(BAR_KEY)).withColumns(measures).drop("nearby")
    )
    norms = bars.groupBy("symbol").agg(
        *(
            percentile_approx(nullifzero(f"own_{name}"), [0.1, 0.5, 0.9], 1_000).alias(
                f"usual_{name}"
            )
            for name in MIN_SPREADS
        )
    )

    def score(name: str) -> Column:
        usual = col(f"usual_{name}")
        spread = greatest(
            (usual[2] - usual[0]) / _INTERDECILE_SIGMAS, lit(MIN_SPREADS[name])
        )
        excess = F.abs("own_move") if name == "move" else col(f"own_{name}") - usual[1]
        return greatest(excess / spread, lit(0.0))

    causes = [
        struct(score(name).alias("score"), lit(name).alias("cause"))
        for name in MIN_SPREADS
    ]
    worst = greatest(*causes)
    return join_side_table(bars, norms, BY_SYMBOL).select(
        *usable.columns,
        *(score(name).alias(f"{name}_score") for name in MIN_SPREADS),
        worst["score"].alias("score"),
        worst["cause"].alias("cause"),
        (worst["score"] >= threshold).alias("is_anomalous"),
    )
