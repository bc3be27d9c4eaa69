"""Find what is missing from the store or filed under a wrong name.

Alignment falls back to an older bar and indicators run on across gaps, both without complaint. These reports
show where that happens. The market calendar has one row per date, so it is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    isnull,
    lag,
    least,
    lit,
    lpad,
    regexp_extract,
    row_number,
    sequence,
    translate,
    unix_date,
    when,
)

from barloom.functions.columns import (
    all_positive,
    all_not_null,
    bitmap_bit_mask,
    bitmap_word_index,
)
from barloom.functions.market_time import (
    QUARTER_HOUR,
    SLOT_STARTS,
    timestamp_at,
    day_label,
    local_date,
)
from barloom.operators.resample import resample_daily
from barloom.operators.versions import union_frequencies
from barloom.schema import BAR_KEY, BAR_VALUES, PRICES
from barloom.sources.deliveries import delivered_only, folder_month_column

SYMBOL_DIGITS = 6


def _days_with_bars(bars: DataFrame) -> DataFrame:
    dated = bars.where(all_not_null(*BAR_KEY)).select(
        "symbol", local_date("bob").alias("trade_date")
    )
    return dated.distinct()


def find_bar_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every run of open days without a bar between two days on which the symbol has one."""
    number = col("day_number")
    open_days = calendar.where("is_open").select(
        col("calendar_date").alias("trade_date"),
        row_number().over(Window.orderBy("calendar_date")).alias("day_number"),
    )
    history = Window.partitionBy("symbol").orderBy("trade_date")
    return (
        _days_with_bars(bars)
        .join(broadcast(open_days), "trade_date")
        .select(
            "symbol",
            lag("trade_date").over(history).alias("last_seen"),
            col("trade_date").alias("seen_again"),
            (number - lag(number).over(history) - 1).alias("n_missing_days"),
        )
        .where(col("n_missing_days") > 0)
    )


def _date_bitmap_columns(date: Column) -> list[Column]:
    return [
        bitmap_word_index(unix_date(date)).alias("word"),
        bitmap_bit_mask(unix_date(date)).alias("days"),
    ]


def _bit_range_mask(lowest: Column, highest: Column) -> Column:
    ones = call_function(
        "shiftrightunsigned", lit(-1).cast("long"), 63 - (highest - lowest)
    )
    return call_function("shiftleft", ones, lowest)


def find_missing_days(
    bars: DataFrame, listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """The open days, between the first and last of all bars, on which a symbol should have a bar but has none.

    It should if a 'listed' span covers the day and no 'suspended' one does. Unlike a gap, such a day is no halt,
    and it may lie at either end of the symbol's history: it is a delivery to ask for again.

    Days are compared as bit masks, 64 at a time, and only the lost ones become rows.
    """
    first, last = (
        bars.agg(local_date(extreme("bob"))).scalar() for extreme in (F.min, F.max)
    )
    since = greatest("first_date", first)
    until = least("last_date", last)
    spans = listings.where(
        all_not_null("symbol", "first_date") & col("status").isin("listed", "suspended")
    )
    spans = spans.where(last.isNotNull()).select(
        "symbol", "status", since.alias("since"), until.alias("until")
    )
    word = col("word")
    is_listed = col("status") == "listed"
    lowest = greatest(unix_date("since"), word * 64)
    highest = least(unix_date("until"), word * 64 + 63)
    covered = (
        spans.where(col("since") <= col("until"))
        .repartition(bars.sparkSession.sparkContext.defaultParallelism, *spans.columns)
        .distinct()
        .withColumn(
            "word",
            explode(
                sequence(
                    bitmap_word_index(unix_date("since")),
                    bitmap_word_index(unix_date("until")),
                )
            ),
        )
        .select(
            "symbol",
            "status",
            "word",
            _bit_range_mask(lowest - word * 64, highest - word * 64).alias("days"),
        )
    )
    delivered = bars.where(all_not_null(*BAR_KEY)).select(
        "symbol",
        lit("delivered").alias("status"),
        *_date_bitmap_columns(local_date("bob")),
    )
    open_days = calendar.where("is_open").select(
        *_date_bitmap_columns(col("calendar_date"))
    )
    open_days = open_days.groupBy("word").agg(bit_or("days").alias("open_days"))
    listed, excused = (
        bit_or(when(applies, col("days")).otherwise(0))
        for applies in (is_listed, ~is_listed)
    )
    lost = col("unexplained").bitwiseAND(col("open_days"))
    return (
        covered.unionByName(delivered)
        .groupBy("symbol", "word")
        .agg(listed.bitwiseAND(bitwise_not(excused)).alias("unexplained"))
        .join(broadcast(open_days), "word")
        .where(lost != 0)
        .withColumn("day", explode(sequence(word * 64, word * 64 + 63)))
        .where(lost.bitwiseAND(bitmap_bit_mask("day")) != 0)
        .select("symbol", date_from_unix_date("day").alias("trade_date"))
    )


def reconcile_deliveries_with_calendar(
    files: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Hold the day folders against the calendar, in every month for which a frequency has deliveries.

    ``status`` is 'delivered', 'missing' for a open day without files, or 'unexpected' for a folder that
    is named after no open day.
    """
    delivered = (
        delivered_only(files)
        .groupBy("freq", "folder_day")
        .agg(count("*").alias("n_files"))
    )
    open_days = calendar.where("is_open").select(
        day_label("calendar_date").alias("folder_day"), "is_open"
    )
    months = delivered.select("freq", folder_month_column()).distinct()
    expected = months.join(
        broadcast(open_days.select("*", folder_month_column())), "month"
    )
    status = when(isnull("n_files"), "missing").when(isnull("is_open"), "unexpected")
    return delivered.join(expected, ["freq", "folder_day"], "full").select(
        "freq",
        "folder_day",
        coalesce("n_files", lit(0)).alias("n_files"),
        status.otherwise("delivered").alias("status"),
    )


def normalize_symbol(symbol: Column) -> Column:
    """The six-digit code behind full-width digits, padding, lost zeros or a '.0'; null if there is none."""
    plain = translate(symbol, "０１２３４５６７８９", "0123456789")
    digits = regexp_extract(plain, rf"\A *([0-9]{{1,{SYMBOL_DIGITS}}})(?:\.0)? *\z", 1)
    return when(digits != "", lpad(digits, SYMBOL_DIGITS, "0"))


def find_malformed_symbols(bars: Mapping[str, DataFrame]) -> DataFrame:
    """Stored symbols that are no six-digit code, each with its ``likely_symbol`` and that one's rows.

    Symbols match as exact text, so each of these is a stray series whose bars the real one lacks.
    """
    symbols = (
        union_frequencies(bars)
        .where(all_not_null("symbol"))
        .groupBy("freq", "symbol")
        .agg(
            count("*").alias("n_rows"),
            F.min("bob").alias("first_bob"),
            F.max("bob").alias("last_bob"),
        )
    )
    known = symbols.select("freq", "symbol", "n_rows").toDF(
        "freq", "likely_symbol", "n_rows_of_likely"
    )
    return (
        symbols.withColumn("likely_symbol", normalize_symbol(col("symbol")))
        .where(~col("symbol").eqNullSafe(col("likely_symbol")))
        .join(known, ["freq", "likely_symbol"], "left")
        .select(*symbols.columns, "likely_symbol", "n_rows_of_likely")
        .fillna({"n_rows_of_likely": 0})
    )


def rebuild_missing_daily_bars(intraday: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily bars for the days that have all sixteen sound 15-minute bars but no daily bar."""
    sound = intraday.where(
        all_positive(*PRICES) & (col("volume") >= 0) & (col("amount") >= 0)
    )
    return (
        resample_daily(sound)
        .where(col("n_bars") == len(SLOT_STARTS))
        .join(_days_with_bars(daily), ["symbol", "trade_date"], "anti")
        .select(
            "symbol",
            timestamp_at("trade_date", SLOT_STARTS[0]).alias("bob"),
            timestamp_at("trade_date", SLOT_STARTS[-1] + QUARTER_HOUR).alias("eob"),
            *BAR_VALUES,
        )
    )
