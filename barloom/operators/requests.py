"""Serve a table of load requests (request_id, symbol, start_date, end_date, freq) in one job.

Joining on symbol alone would pair every request for a hot symbol with its full history in a single task.
Each range is therefore split into date buckets and joined on (symbol, bucket). This distributes a hot
symbol across buckets, and nearly every candidate pair ends up in the result. Buckets with very many
requests are split further.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from barloom.functions.columns import all_not_null
from barloom.functions.market_time import (
    local_date,
    parse_date,
    add_micros,
    start_of_day,
)
from barloom.operators.align import PREVIOUS_DAY
from barloom.operators.indicators import Indicator, output_names, with_indicators
from barloom.operators.series import Series
from barloom.operators.skew import join_many_to_many, join_side_table
from barloom.operators.versions import daily_series, deduplicate_by_rank
from barloom.schema import BAR_KEY, BAR_VALUES, DAILY, FREQUENCIES, INTRADAY
from barloom.session import run_concurrently

# Bucket sizes in days for dense tables (many rows per symbol and day) and sparse tables (about one).
DENSE_BUCKET_DAYS = 1
SPARSE_BUCKET_DAYS = 16


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse dates and add a ``status``: 'bad_freq', 'bad_date' or 'ok'. Values are not trimmed or case-folded."""
    parsed = requests.withColumns(
        {name: parse_date(col(name)) for name in ("start_date", "end_date")}
    )
    date_status = when(all_not_null("start_date", "end_date"), "ok").otherwise(
        "bad_date"
    )
    status = when(col("freq").isin(*FREQUENCIES), date_status).otherwise("bad_freq")
    return parsed.withColumn("status", status)


def _with_trade_date(bars: DataFrame) -> DataFrame:
    return bars.withColumn("trade_date", local_date("bob"))


def _clamp_valid_requests(requests: DataFrame, freq: str, bars: DataFrame) -> DataFrame:
    """Return the valid requests for ``freq``, clamped to the dates of their symbol's first and last bar.

    Without clamping, an open-ended request up to the year 9999 would explode into millions of buckets.
    """
    bounds = bars.groupBy("symbol").agg(
        F.min("bob").alias("first_bob"), F.max("bob").alias("last_bob")
    )
    valid_requests = validate_requests(requests).where(
        (col("status") == "ok") & (col("freq") == freq)
    )
    return join_side_table(
        valid_requests, bounds.where(all_not_null("first_bob")), ["symbol"]
    ).select(
        "request_id",
        "symbol",
        greatest("start_date", local_date("first_bob")).alias("start_date"),
        least("end_date", local_date("last_bob")).alias("end_date"),
    )


def join_date_ranges(ranges: DataFrame, df: DataFrame, bucket_days: int) -> DataFrame:
    """Join each (symbol, start_date, end_date) to the symbol's rows whose trade_date is within the range."""

    def date_bucket(date_col: str) -> Column:
        return floor(unix_date(date_col) / bucket_days)

    is_valid_range = col("start_date") <= col("end_date")
    buckets = when(
        is_valid_range, sequence(date_bucket("start_date"), date_bucket("end_date"))
    )
    joined = join_many_to_many(
        df.withColumn("bucket", date_bucket("trade_date")),
        ranges.withColumn("bucket", explode(buckets)),
        on=["symbol", "bucket"],
    )
    return joined.where(
        col("trade_date").between(col("start_date"), col("end_date"))
    ).drop("bucket")


def _union_over_frequencies(
    build_df: Callable[[str], DataFrame], bars: Mapping[str, DataFrame]
) -> DataFrame:
    spark = next(iter(bars.values())).sparkSession
    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(build_df, freq) for freq in bars)),
    )


def serve_requests(requests: DataFrame, bars: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per valid request and matching bar. ``bars`` maps each frequency to its table."""

    def serve_frequency(freq: str) -> DataFrame:
        bucket_days = DENSE_BUCKET_DAYS if freq == INTRADAY.name else SPARSE_BUCKET_DAYS
        matched = join_date_ranges(
            _clamp_valid_requests(requests, freq, bars[freq]),
            _with_trade_date(bars[freq]),
            bucket_days,
        )
        return matched.select(
            "request_id", lit(freq).alias("freq"), "symbol", "bob", "eob", *BAR_VALUES
        )

    return _union_over_frequencies(serve_frequency, bars)


def request_report(requests: DataFrame, bars: Mapping[str, DataFrame]) -> DataFrame:
    """Return each request's status and matching bar count, computed from pre-aggregated daily counts."""

    def join_daily_counts(freq: str) -> DataFrame:
        by_day = _with_trade_date(bars[freq]).groupBy("symbol", "trade_date")
        daily_counts = by_day.agg(
            count("*").alias("n_rows"),
            F.min("bob").alias("first_bob"),
            F.max("bob").alias("last_bob"),
        )
        return join_date_ranges(
            _clamp_valid_requests(requests, freq, bars[freq]),
            daily_counts,
            SPARSE_BUCKET_DAYS,
        )

    request_stats = (
        _union_over_frequencies(join_daily_counts, bars)
        .groupBy("request_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_bob").alias("first_bob"),
            F.max("last_bob").alias("last_bob"),
        )
    )
    n_rows = when(col("status") == "ok", coalesce("n_rows", lit(0)))
    return (
        validate_requests(requests)
        .join(request_stats, "request_id", "left")
        .select("request_id", "status", n_rows.alias("n_rows"), "first_bob", "last_bob")
    )


def serve_aligned(
    requests: DataFrame, intraday: DataFrame, daily: DataFrame
) -> DataFrame:
    """Return each intraday request's bars, aligned only with daily bars from the same date range.

    The result can be far larger than the inputs, so it is never sorted. Instead, each request's range is split
    at each daily bar's eob into intervals with one match each, and bars are joined to their interval.
    """
    ranges = _clamp_valid_requests(
        requests, INTRADAY.name, intraday.select(*BAR_KEY).union(daily.select(*BAR_KEY))
    )
    request_cols = ["request_id", "symbol", "end_date"]
    daily_in_range = join_date_ranges(
        ranges, _with_trade_date(daily.where(all_not_null("eob"))), SPARSE_BUCKET_DAYS
    )
    daily_boundaries = daily_in_range.select(
        *request_cols,
        greatest("eob", start_of_day("start_date")).alias("since"),
        struct("eob", *BAR_VALUES).alias("match"),
    )
    range_starts = ranges.select(
        *request_cols, start_of_day("start_date").alias("since")
    )
    range_end = start_of_day(date_add("end_date", 1))
    intervals = (
        Series.of(
            daily_boundaries.unionByName(range_starts, allowMissingColumns=True),
            by=["request_id"],
            order_by=["since"],
            reduce=lambda df: deduplicate_by_rank(
                df, ["request_id", "since"], ["match"]
            ),
        )
        .windowed(
            lambda window: {"until": least(lead("since").over(window), range_end)},
            ahead=1,
        )
        .frame()
        .withColumns(
            {
                "start_date": local_date("since"),
                "end_date": local_date(add_micros("until", -1)),
            }
        )
    )
    prev_day_cols = [
        col("match")[name].alias(PREVIOUS_DAY + name) for name in BAR_VALUES
    ]
    return (
        join_date_ranges(
            intervals,
            _with_trade_date(intraday.select("symbol", "bob", "close")),
            DENSE_BUCKET_DAYS,
        )
        .where((col("bob") >= col("since")) & (col("bob") < col("until")))
        .select("request_id", "symbol", "bob", "close", *prev_day_cols)
    )


def serve_warmed_up(
    requests: DataFrame, daily: DataFrame, indicators: Sequence[Indicator]
) -> DataFrame:
    """Serve daily requests with close-based indicators, dropping bars where any is null (still warming up).

    Indicators are computed once per requested symbol over its full history, so a bar's values are the same
    in every request and a range does not begin with nulls.
    """
    indicator_cols = output_names(indicators)
    symbols = requests.where(col("freq") == DAILY.name).select("symbol").distinct()
    history = with_indicators(
        daily_series(join_side_table(daily, symbols, ["symbol"], "semi")), indicators
    ).frame()
    ranges = _clamp_valid_requests(requests, DAILY.name, daily)
    return join_date_ranges(
        ranges, history.where(all_not_null(*indicator_cols)), SPARSE_BUCKET_DAYS
    ).select("request_id", "symbol", "trade_date", "close", *indicator_cols)
