"""Streaming tables that are updated from the feed, including when late or corrected bars arrive.

These tables accept arbitrarily late messages, so a watermark could not evict any state, and keeping bars in
Spark's state store would only duplicate the table. Instead, each micro-batch is upserted into the table, and
the latest message is kept regardless of processing order. Tables are partitioned by market day.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    lit,
    sort_array,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.columns import all_not_null
from barloom.functions.market_time import (
    QUARTER_HOUR,
    SECOND,
    day_label,
    local_date,
    month_label,
)
from barloom.kernels.repeats import distinct_per_batch
from barloom.operators.align import PREVIOUS_DAY, attach_closed
from barloom.operators.resample import (
    SLOTS_PER_HOUR,
    hour_columns,
    hour_slots,
    slot_names,
)
from barloom.operators.skew import join_side_table
from barloom.operators.versions import deduplicate_by_rank
from barloom.schema import (
    ARRIVAL_ORDER,
    BAR_KEY,
    BAR_VALUES,
    DAILY,
    FEED_SCHEMA,
    INTRADAY,
)
from barloom.session import materialize, run_concurrently, session_setting
from barloom.sources.table import Table
from barloom.streaming.job import StreamJob, filter_to_batch_symbols

# A message is late if it arrives after the end of the following bar.
LATENESS_THRESHOLD = QUARTER_HOUR

_DAY_COLUMN = "day"
_MONTH_COLUMN = "month"
_HISTORY = "history"
_ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _day_partitioned_table(
    spark: SparkSession, path: str, key_columns: Sequence[str]
) -> Table:
    return Table(spark, path, partition_by=[_DAY_COLUMN], cluster_by=key_columns)


def _with_day(df: DataFrame, timestamp_column: str) -> DataFrame:
    return df.withColumn(_DAY_COLUMN, day_label(local_date(timestamp_column)))


class CurrentBars(StreamJob):
    """Maintain the latest version of each bar. Messages with a null symbol or bob go to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bars = _day_partitioned_table(spark, f"{folder}/bars", ["freq", *BAR_KEY])
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def process(self, batch: DataFrame, label: str) -> None:
        key_columns = self.bars.cluster_by
        has_key = all_not_null(*key_columns)
        keep_latest = partial(
            deduplicate_by_rank, keys=key_columns, rank_by=ARRIVAL_ORDER
        )
        run_concurrently(
            self.spark,
            partial(self.quarantine.append, batch.where(~has_key), label),
            partial(
                self.bars.merge,
                _with_day(batch.where(has_key), "bob"),
                key_columns,
                keep_latest,
            ),
        )

    def read(self) -> DataFrame:
        return self.bars.read().select(
            "update_id", "received_at", "freq", *INTRADAY.columns
        )


class HourlyBars(StreamJob):
    """Maintain session-hour bars. Each row stores its four 15-minute slots so that any of them can be corrected."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = _day_partitioned_table(spark, f"{folder}/hours", BAR_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.where(col("freq") == INTRADAY.name)

    def process(self, batch: DataFrame, label: str) -> None:
        slots = slot_names(SLOTS_PER_HOUR)

        def recompute_hourly_bars(hourly_bars: DataFrame) -> DataFrame:
            latest_slots = hourly_bars.groupBy(*BAR_KEY, _DAY_COLUMN).agg(
                *(F.max(slot).alias(slot) for slot in slots)
            )
            return latest_slots.select(*hour_columns(), *slots, _DAY_COLUMN)

        self.hours.merge(
            _with_day(hour_slots(batch, ARRIVAL_ORDER), "bob"),
            BAR_KEY,
            recompute_hourly_bars,
        )

    def read(self) -> DataFrame:
        return self.hours.read().drop(*slot_names(SLOTS_PER_HOUR), _DAY_COLUMN)


class AlignedBars(StreamJob):
    """As-of join live 15-minute bars to the last closed daily bar from the stored ``history`` or the feed.

    A daily message realigns only the bars of the same symbol that start at or after its close.

    The history is loaded once into a daily bar table partitioned by month, with an index of the months in which
    each symbol has data. A micro-batch reads only its bars' months and each symbol's latest indexed month before them.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame) -> None:
        super().__init__(spark, folder)
        self.history = history
        self.days = Table(
            spark,
            f"{folder}/days",
            partition_by=[_MONTH_COLUMN],
            cluster_by=["symbol", "eob"],
        )
        self.months = Table(spark, f"{folder}/months", cluster_by=["symbol"])
        self.aligned = _day_partitioned_table(spark, f"{folder}/aligned", BAR_KEY)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.days.recover()
        if not self.days.has_published(_HISTORY):
            null_arrival_columns = {
                name: lit(None).cast(FEED_SCHEMA[name].dataType)
                for name in ARRIVAL_ORDER
            }
            self._add_days(
                self.history.where(all_not_null("symbol", "eob")).withColumns(
                    null_arrival_columns
                ),
                _HISTORY,
            )
        return super().start(stream, trigger_interval)

    def process(self, batch: DataFrame, label: str) -> None:
        new_daily_bars = batch.where(
            (col("freq") == DAILY.name) & all_not_null("symbol", "eob")
        )
        new_intraday_bars = batch.where(
            (col("freq") == INTRADAY.name) & all_not_null(*BAR_KEY)
        )
        to_align = new_intraday_bars.select(*BAR_KEY, *ARRIVAL_ORDER, "close")

        self.aligned.recover()
        if first_day := new_daily_bars.agg(day_label(local_date(F.min("eob")))).first()[
            0
        ]:
            self._add_days(new_daily_bars, label)
            if self.aligned.schema():
                to_align = to_align.unionByName(
                    self._stale_bars(new_daily_bars, first_day).select(
                        *to_align.columns
                    )
                )

        self.aligned.merge(
            _with_day(self._align(materialize(to_align)), "bob").withColumn(
                "is_fresh", lit(True)
            ),
            BAR_KEY,
            lambda df: deduplicate_by_rank(
                df, BAR_KEY, [*ARRIVAL_ORDER, "is_fresh"]
            ).drop("is_fresh"),
        )

    def read(self) -> DataFrame:
        return self.aligned.read().select(
            *BAR_KEY, "close", *(PREVIOUS_DAY + name for name in BAR_VALUES)
        )

    def _stale_bars(self, new_daily_bars: DataFrame, first_day: str) -> DataFrame:
        first_eob_by_symbol = new_daily_bars.groupBy("symbol").agg(
            F.min("eob").alias("first_eob")
        )
        recent_bars = self.aligned.read().where(col(_DAY_COLUMN) >= first_day)
        return join_side_table(recent_bars, first_eob_by_symbol, ["symbol"]).where(
            col("bob") >= col("first_eob")
        )

    def _add_days(self, daily_bars: DataFrame, label: str) -> None:
        """Append daily bars. The month index is updated first, as extra entries are harmless and its merge is idempotent."""

        def union_months(entries: DataFrame) -> DataFrame:
            months = sort_array(array_distinct(flatten(collect_list("months"))))
            return entries.groupBy("symbol").agg(months.alias("months"))

        daily_bars = daily_bars.select(
            "symbol",
            "eob",
            *ARRIVAL_ORDER,
            *BAR_VALUES,
            month_label(local_date("eob")).alias(_MONTH_COLUMN),
        )
        self.months.merge(
            daily_bars.groupBy("symbol").agg(
                collect_set(_MONTH_COLUMN).alias("months")
            ),
            ["symbol"],
            union_months,
        )
        self.days.append(daily_bars, label)

    def _days_for(self, bars: DataFrame) -> DataFrame:
        """Return all daily bars that ``bars`` could join to. The collect is bounded by the number of calendar months."""
        symbol_months = bars.select(
            "symbol", month_label(local_date("bob")).alias(_MONTH_COLUMN)
        ).distinct()
        prior_month = array_max(
            F.filter("months", lambda month: month < col(_MONTH_COLUMN))
        )
        required_months = symbol_months.join(
            self.months.read(), "symbol", "left"
        ).select(explode(array(_MONTH_COLUMN, prior_month)))
        months = [month for (month,) in required_months.dropna().distinct().collect()]
        return filter_to_batch_symbols(
            self.days.read().where(col(_MONTH_COLUMN).isin(months)), bars
        )

    def _align(self, bars: DataFrame) -> DataFrame:
        """Join to the last closed daily bar, ranking versions by arrival first. History has null arrivals, so it ranks lowest."""
        aligned = attach_closed(
            bars, self._days_for(bars), [*ARRIVAL_ORDER, *BAR_VALUES]
        )
        return aligned.drop(*(PREVIOUS_DAY + name for name in ARRIVAL_ORDER))


class FeedLateness(StreamJob):
    """Track total, late and early message counts and the maximum delay per frequency and 15-minute eob window.

    Exact counts under replays of any age require every update_id in the state store, which RocksDB keeps on disk.
    Messages are deduplicated within each Arrow batch before the shuffle, so a heavily replayed one cannot cause skew.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ) -> None:
        """``state_partitions`` defaults to one per core and cannot be changed after the first run."""
        super().__init__(spark, folder)
        self.state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )
        self.counts = Table(spark, f"{folder}/counts")

    def transform(self, stream: DataFrame) -> DataFrame:
        delay = unix_micros("received_at") - unix_micros("eob")
        messages = stream.where(all_not_null("eob")).select(
            "update_id", "received_at", "freq", "eob"
        )
        return (
            messages.mapInArrow(distinct_per_batch, messages.schema)
            .dropDuplicates(["update_id"])
            .groupBy("freq", window("eob", "15 minutes")["start"].alias("window_start"))
            .agg(
                count("*").alias("n_messages"),
                count_if(delay > LATENESS_THRESHOLD).alias("n_late"),
                count_if(delay < 0).alias("n_early"),
                (F.max(delay) / SECOND).alias("max_delay_seconds"),
            )
        )

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with (
            session_setting(
                self.spark,
                "spark.sql.streaming.stateStore.providerClass",
                _ROCKSDB_STATE,
            ),
            session_setting(
                self.spark, "spark.sql.shuffle.partitions", str(self.state_partitions)
            ),
        ):
            return super().start(stream, trigger_interval)

    def process(self, batch: DataFrame, label: str) -> None:
        key_columns = ["freq", "window_start"]
        self.counts.merge(
            batch,
            key_columns,
            lambda totals: deduplicate_by_rank(totals, key_columns, ["n_messages"]),
        )

    def read(self) -> DataFrame:
        return self.counts.read()
