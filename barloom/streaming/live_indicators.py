"""Indicators on the live feed, emitted once per bar and never revised.

The feed must be read in arrival order. A message extends its symbol's series only if its bob is later than
all previous ones; duplicates, corrections and out-of-order bars are quarantined.

Each micro-batch runs the batch operators, so a high-volume symbol is split across tasks like any long series.
The state carried between batches is each symbol's *tail*: the bars in the lookback window, the latest of which
holds the exponential moving average (EMA) state. Each batch reads the tails of its own symbols and appends the
updated ones; stale rows are removed by compaction once enough have accumulated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, lag, lit, row_number
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.functions.columns import all_positive, all_not_null
from barloom.functions.prices import rsi_zone
from barloom.operators.indicators import (
    BY_SYMBOL,
    STANDARD_INDICATORS,
    Indicator,
    Rsi,
    output_names,
    with_indicator_outputs,
    with_window_inputs,
)
from barloom.operators.series import STATE_TYPE, Series, running_max
from barloom.operators.versions import CLOSE, CLOSE_HIGH_LOW, intraday_series
from barloom.schema import ARRIVAL_ORDER, BAR_KEY, INTRADAY
from barloom.session import materialize, run_concurrently
from barloom.sources.table import Table, get_commit_label
from barloom.streaming.job import StreamJob, filter_to_batch_symbols

_STATE_COLUMN = "averages"

# The tails are compacted once the files appended since the last compaction exceed the compacted files in total
# size, which bounds write amplification. Each appended file counts as at least this many bytes.
MIN_FILE_BYTES = 256 << 10
MIN_FILES_TO_PACK = 16


class LiveIndicators(StreamJob):
    """Compute ``indicators`` for every accepted 15-minute message whose ``prices`` are positive.

    Other 15-minute messages are quarantined in ``set_aside``, with the reason 'unusable' or 'not_later'.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        indicators: Sequence[Indicator] = STANDARD_INDICATORS,
        prices: Sequence[str] = CLOSE_HIGH_LOW,
    ) -> None:
        super().__init__(spark, folder)
        self.indicators = indicators
        self.prices = prices
        self.values = output_names(indicators)
        self.output = Table(spark, f"{folder}/output")
        self.set_aside = Table(spark, f"{folder}/set_aside")
        self.tails = Table(spark, f"{folder}/tails", cluster_by=BAR_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.where(col("freq") == INTRADAY.name).select(
            *ARRIVAL_ORDER, *BAR_KEY, *self.prices
        )

    def warm_up(self, history: DataFrame) -> None:
        """Initialize the state from historical bars to avoid a cold start. Existing state is left unchanged."""
        self.tails.recover()
        if not self.tails.files():
            empty_state = {_STATE_COLUMN: lit(None).cast(STATE_TYPE)}
            series = with_window_inputs(
                intraday_series(history, self.prices), self.indicators
            )
            computed = with_indicator_outputs(
                series.with_columns(empty_state), self.indicators, _STATE_COLUMN
            ).frame()
            self.tails.replace(self._tails_of(computed))

    def process(self, batch: DataFrame, label: str) -> None:
        """Process one micro-batch. The tails are committed last, so a retried batch starts from the same state."""
        self.tails.recover()
        if self.tails.has_published(label):
            return
        is_valid = coalesce(
            all_not_null(*BAR_KEY) & all_positive(*self.prices), lit(False)
        )
        tails = self._tails_for(batch.where(is_valid))
        flagged = self._checked(batch.where(is_valid), tails)
        computed = materialize(self._continued(flagged.where(col("extends"))))

        late_messages = flagged.frame().where(~col("extends")).select(*batch.columns)
        rejected = late_messages.withColumn("reason", lit("not_later")).unionByName(
            batch.where(~is_valid).withColumn("reason", lit("unusable"))
        )
        run_concurrently(
            self.spark,
            partial(self.output.append, self._output_rows(computed, tails), label),
            partial(self.set_aside.append, rejected, label),
        )
        self.tails.append(self._tails_of(computed), label)
        self._pack_tails_if_due()

    def read(self) -> DataFrame:
        return self.output.read()

    def _output_rows(self, computed: DataFrame, tails: DataFrame) -> DataFrame:
        return computed.select("update_id", *BAR_KEY, "close", *self.values)

    def _tail_schema(self) -> StructType:
        return StructType(
            [
                *(INTRADAY.schema[name] for name in (*BAR_KEY, *self.prices)),
                *(StructField(name, DoubleType()) for name in self.values),
                StructField(_STATE_COLUMN, STATE_TYPE),
            ]
        )

    def _tails_for(self, messages: DataFrame) -> DataFrame:
        stored_tails = self.tails.read(self._tail_schema())
        if not self.tails.files():
            return stored_tails
        return materialize(
            self._tails_of(filter_to_batch_symbols(stored_tails, messages))
        )

    def _pack_tails_if_due(self) -> None:
        sizes = self.tails.files()
        appended_sizes = [
            max(size, MIN_FILE_BYTES)
            for file, size in sizes.items()
            if get_commit_label(file) != "replace"
        ]
        compacted_bytes = sum(
            size for file, size in sizes.items() if get_commit_label(file) == "replace"
        )
        if (
            len(appended_sizes) >= MIN_FILES_TO_PACK
            and sum(appended_sizes) > compacted_bytes
        ):
            self.tails.replace(self._tails_of(self.tails.read()))

    def _tails_of(self, bars: DataFrame) -> DataFrame:
        max_lookback = max(1, *(indicator.lookback for indicator in self.indicators))
        recency_rank = row_number().over(
            Window.partitionBy("symbol").orderBy(desc("bob"))
        )
        return (
            bars.withColumn("age", recency_rank)
            .where(col("age") <= max_lookback)
            .select(*self._tail_schema().names)
        )

    @staticmethod
    def _checked(messages: DataFrame, tails: DataFrame) -> Series:
        """Return the tails, then the messages in arrival order, flagging whether each row ``extends`` its series."""
        combined = messages.unionByName(tails, allowMissingColumns=True)
        latest_bob = col("latest_bob")
        return (
            Series.of(combined, BY_SYMBOL, [*ARRIVAL_ORDER, "bob"])
            .running({"latest_bob": running_max(col("bob"), inclusive=False)})
            .with_columns({"extends": latest_bob.isNull() | (col("bob") > latest_bob)})
        )

    def _continued(self, series: Series) -> DataFrame:
        """Compute indicators for the new bars, seeding the EMA state from the last bar of each tail."""
        seeded = with_window_inputs(series, self.indicators).windowed(
            lambda window: {_STATE_COLUMN: lag(_STATE_COLUMN).over(window)}, behind=1
        )
        new_bars = with_indicator_outputs(
            seeded.where(all_not_null("update_id")), self.indicators, _STATE_COLUMN
        )
        return new_bars.frame().select("update_id", *self._tail_schema().names)


class RsiAlerts(LiveIndicators):
    """Emit an alert whenever a symbol becomes overbought or oversold, with state initialized from ``history``."""

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame, window: int = 14
    ) -> None:
        self.rsi = Rsi("close", window)
        self.history = history
        super().__init__(spark, folder, [self.rsi], CLOSE)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.warm_up(self.history)
        return super().start(stream, trigger_interval)

    def _output_rows(self, computed: DataFrame, tails: DataFrame) -> DataFrame:
        zone = col("zone")
        bars = computed.unionByName(tails, allowMissingColumns=True)
        return (
            Series.of(
                bars.withColumn("zone", rsi_zone(self.rsi.name)), BY_SYMBOL, ["bob"]
            )
            .windowed(
                lambda window: {"entered": ~zone.eqNullSafe(lag(zone).over(window))},
                behind=1,
            )
            .frame()
            .where(col("entered") & all_not_null("zone", "update_id"))
            .select("update_id", *BAR_KEY, "zone", self.rsi.name)
        )
