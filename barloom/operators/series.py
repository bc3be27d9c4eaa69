"""Order-dependent computations that stay parallel when the series key is skewed.

``Window.partitionBy("symbol")`` sends a whole symbol to one task. That is the cheapest plan for almost all
symbols, but does not scale to the few very large ones. ``Series`` counts rows per key and uses two plans:

* *short* series use the standard plan: one shuffle, one sort, ordinary windows;
* *long* series (hot keys) are indexed by a range sort and split into fixed-size blocks. A block gets context
  from other blocks through a few overlapping rows or through one summary row per preceding block.

Both plans produce the same values; history is never truncated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    rank,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from barloom.functions.columns import as_column_names
from barloom.kernels.recurrence import (
    ROW_NUMBER,
    STATE,
    SUMMARY,
    RecurrencePass,
    Recurrence,
)
from barloom.operators.skew import (
    MAX_TASKS,
    HotGroups,
    broadcast_if_small,
    measure_groups,
)
from barloom.session import materialize

# Several blocks per task balance the hash partitioning; very small blocks would be mostly overlapping rows.
BLOCKS_PER_TASK = 8
MIN_BLOCK_ROWS = 4_096

# Approximate limit on short-series rows sorted per task. By default Spark sizes tasks by compressed bytes, about
# a tenth of a bar's size during a sort, and never exceeds the session's shuffle partition count.
SORTED_ROWS_PER_TASK = 1_000_000

# Columns with this prefix are internal and are dropped by ``Series.frame``.
INTERNAL_PREFIX = "_bl_"
_SERIES = f"{INTERNAL_PREFIX}series"
_POSITION = f"{INTERNAL_PREFIX}position"
_BLOCK = f"{INTERNAL_PREFIX}block"
_BLOCK_KEY = [_BLOCK, _SERIES]

STATE_TYPE = ArrayType(DoubleType())

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a series. The current row is included only if ``inclusive`` is true."""

    value: Column
    inclusive: bool
    over_rows: Callable[[Column], Column]
    over_block: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Build a cumulative sum that ignores nulls."""
    return RunningAggregate(
        value,
        inclusive,
        F.sum,
        F.sum,
        lambda curr, prev: coalesce(curr + prev, curr, prev),
    )


def running_max(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Build a cumulative maximum."""
    return RunningAggregate(value, inclusive, F.max, F.max, greatest)


def last_non_null(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Build an aggregate that forward-fills the last non-null value."""

    def last_in_block(column: Column) -> Column:
        return max_by(column, when(column.isNotNull(), col(_POSITION)))

    return RunningAggregate(
        value, inclusive, partial(last, ignorenulls=True), last_in_block, coalesce
    )


@dataclass(frozen=True)
class Series:
    """Rows grouped by the columns ``by`` and ordered by ``order_by``, ascending with nulls first."""

    by: tuple[str, ...]
    order_by: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None = None
    hot: HotGroups | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order_by: Sequence[str],
        reduce: Transform | None = None,
    ) -> Series:
        """Split ``df`` into short and long series. This runs one job, which reads only the key columns.

        ``reduce`` is a per-series aggregation, such as deduplication, to apply first. Short series
        reuse its shuffle for all later operations; long series are aggregated before they are shuffled.
        """
        by = as_column_names(by)
        order_by = as_column_names(order_by)
        n_rows, hot = measure_groups(df, by)
        short, long = (
            (df.where(~hot.condition), df.where(hot.condition)) if hot else (df, None)
        )
        n_tasks = min(
            math.ceil((n_rows - (hot.n_rows if hot else 0)) / SORTED_ROWS_PER_TASK),
            MAX_TASKS,
        )
        spark = df.sparkSession
        if n_tasks > min(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        ):
            short = short.repartition(n_tasks, *by)
        elif reduce:
            short = short.repartition(*by)
        series = cls(by, order_by, short, long, hot)
        return series._each(reduce) if reduce else series

    @classmethod
    def bounded(
        cls, df: DataFrame, by: Sequence[str], order_by: Sequence[str]
    ) -> Series:
        """Wrap series known to be short, such as those with one row per calendar day. Runs no job."""
        return cls(as_column_names(by), as_column_names(order_by), df)

    @property
    def columns(self) -> list[str]:
        return [
            name for name in self.short.columns if not name.startswith(INTERNAL_PREFIX)
        ]

    def frame(self) -> DataFrame:
        """Return all rows as one DataFrame, in no particular order."""
        short = _drop_internal_columns(self.short)
        return (
            short
            if self.long is None
            else short.unionByName(_drop_internal_columns(self.long))
        )

    def aggregated(self, aggregate: Transform) -> DataFrame:
        """Apply a per-series aggregation. Unlike aggregating ``frame``, this reuses the short series' shuffle."""
        return self._each(lambda df: aggregate(_drop_internal_columns(df))).frame()

    def with_columns(self, columns: Mapping[str, Column]) -> Series:
        """Add columns that depend only on the current row."""
        return self._each(lambda df: df.withColumns(dict(columns)))

    def drop(self, *names: str) -> Series:
        return self._each(lambda df: df.drop(*names))

    def where(self, condition: Column) -> Series:
        """Filter rows. Later window operations treat the remaining rows as consecutive."""
        return self._each(lambda df: df.where(condition).drop(_POSITION, _BLOCK))

    def ordered_by(self, *order_by: str) -> Series:
        """Return the same series with different sort keys."""
        return replace(self.drop(_POSITION, _BLOCK), order_by=order_by)

    def windowed(
        self,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
        behind: int = 0,
        ahead: int = 0,
    ) -> Series:
        """Add window expressions that read at most ``behind`` preceding and ``ahead`` following rows."""
        short = self.short.withColumns(dict(columns(self._series_window())))
        if self.long is None:
            return replace(self, short=short)
        position = col(_POSITION)
        target_blocks = sequence(
            self._block_at(position - ahead), self._block_at(position + behind)
        )
        long = (
            self._blocks()
            .withColumn(_BLOCK, explode(target_blocks))
            .transform(self._spread)
            .withColumns(dict(columns(_block_window())))
            .where(col(_BLOCK) == self._block_at(position))
        )
        return replace(self, short=short, long=long)

    def running(self, aggregates: Mapping[str, RunningAggregate]) -> Series:
        """Add cumulative aggregates over each row's full history."""

        def cumulative_expr(agg: RunningAggregate, window: WindowSpec) -> Column:
            return agg.over_rows(agg.value).over(
                _cumulative_window(window, agg.inclusive)
            )

        window = self._series_window()
        short = self.short.withColumns(
            {name: cumulative_expr(agg, window) for name, agg in aggregates.items()}
        )
        if self.long is None:
            return replace(self, short=short)

        blocks = self._blocks()
        preceding_blocks = _cumulative_window(
            Window.partitionBy(_SERIES).orderBy(_BLOCK), inclusive=False
        )
        block_aggs = []
        prefix_exprs = {}
        combined_exprs = {}
        for name, agg in aggregates.items():
            prefix_col = f"{INTERNAL_PREFIX}earlier_{name}"
            block_aggs.append(agg.over_block(agg.value).alias(prefix_col))
            prefix_exprs[prefix_col] = agg.over_rows(col(prefix_col)).over(
                preceding_blocks
            )
            combined_exprs[name] = agg.combine(
                cumulative_expr(agg, _block_window()), col(prefix_col)
            )
        block_prefixes = (
            blocks.groupBy(*_BLOCK_KEY).agg(*block_aggs).withColumns(prefix_exprs)
        )
        long = self._spread(blocks).join(
            broadcast_if_small(block_prefixes, self._max_blocks()), _BLOCK_KEY
        )
        return replace(
            self, short=short, long=long.withColumns(combined_exprs).drop(*prefix_exprs)
        )

    def with_mean_rank(self, name: str) -> Series:
        """Add each row's 1-based rank within its series. Tied rows get the mean of their ranks."""
        window = self._series_window()
        short = self.short.withColumn(
            name, (rank().over(window) + count("*").over(window)) / 2
        )
        if self.long is None:
            return replace(self, short=short)
        tie_col = f"{INTERNAL_PREFIX}tie"
        blocks = self._blocks().withColumn(tie_col, struct(*self.order_by))
        tie_ranges = blocks.groupBy(*_BLOCK_KEY, tie_col).agg(
            F.min(_POSITION).alias("first"), F.max(_POSITION).alias("last")
        )
        tie_window = Window.partitionBy(_SERIES, tie_col)
        mean_rank = (
            F.min("first").over(tie_window) + F.max("last").over(tie_window)
        ) / 2 + 1
        ranks = tie_ranges.select(*_BLOCK_KEY, tie_col, mean_rank.alias(name))
        return replace(
            self,
            short=short,
            long=blocks.join(ranks, [*_BLOCK_KEY, tie_col]).drop(tie_col),
        )

    def scan(self, steps: Sequence[Recurrence], state_col: str | None = None) -> Series:
        """Add the outputs of recurrences in one Arrow pass. A step may read the outputs of earlier steps.

        If ``state_col`` names an array column, each series is initialized from the state on its first row
        (a null state means a cold start), and its last row holds the final state to resume from.
        """
        if not steps:
            return self
        kernel = RecurrencePass(tuple(steps))
        initialized = self.with_columns(
            {STATE: col(state_col) if state_col else lit(None).cast(STATE_TYPE)}
        )
        short = _run_kernel(
            kernel,
            _prepare_kernel_input(initialized.short, self.by, self.order_by),
            state_col,
        )
        if self.long is None:
            return replace(self, short=short)
        seeded = blocks = self._spread(initialized._blocks())
        is_first_row = col(_POSITION) % self._block_rows() == 0
        for stage in range(len(kernel.stages)):
            states = broadcast_if_small(
                _compute_block_initial_states(kernel, stage, seeded), self._max_blocks()
            )
            seeded = blocks.drop(STATE).join(states, _BLOCK_KEY)
            seeded = seeded.withColumn(STATE, when(is_first_row, col(STATE)))
        long = _run_kernel(
            kernel, _prepare_kernel_input(seeded, _BLOCK_KEY, [_POSITION]), state_col
        )
        return replace(self, short=short, long=long)

    def _each(self, change: Transform) -> Series:
        return replace(
            self,
            short=change(self.short),
            long=None if self.long is None else change(self.long),
        )

    def _series_window(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(*self.order_by)

    def _block_rows(self) -> int:
        target_rows = self.hot.n_rows // (BLOCKS_PER_TASK * self.hot.n_tasks)
        return min(max(target_rows, MIN_BLOCK_ROWS), self.hot.max_rows)

    def _max_blocks(self) -> int:
        return self.hot.n_rows // self._block_rows() + self.hot.n_keys

    def _block_at(self, position: Column) -> Column:
        return floor(position / self._block_rows())

    def _spread(self, blocks: DataFrame) -> DataFrame:
        """Repartition by block into ``hot.n_tasks`` partitions. Spark skips the shuffle if it is redundant."""
        return blocks.repartition(self.hot.n_tasks, *_BLOCK_KEY)

    def _blocks(self) -> DataFrame:
        """Return the rows of the long series with their 0-based position and block ID.

        The input partition ID is the last range key, so even identical rows are distributed across tasks. Range
        boundaries are nondeterministic, so the sorted rows are checkpointed before they are counted.
        """
        if _POSITION in self.long.columns:
            return self.long
        partition_col, index_col, offset_col = (
            f"{INTERNAL_PREFIX}{name}" for name in ("part", "index", "shift")
        )
        sorted_df = materialize(
            self.long.drop(_SERIES)
            .withColumn(partition_col, spark_partition_id())
            .repartitionByRange(
                self.hot.n_tasks, *self.by, *self.order_by, partition_col
            )
            .sortWithinPartitions(*self.by, *self.order_by)
            .withColumns(
                {
                    partition_col: spark_partition_id(),
                    index_col: monotonically_increasing_id(),
                }
            )
        ).withColumn(_SERIES, struct(*self.by))
        stats = sorted_df.groupBy(_SERIES, partition_col).agg(
            count("*").alias("rows"), F.min(index_col).alias("first")
        )
        max_stats_rows = self.hot.n_tasks + self.hot.n_keys
        stats = stats.coalesce(1) if max_stats_rows <= MAX_TASKS else stats
        rows_before = F.sum("rows").over(
            _cumulative_window(Window.partitionBy(_SERIES).orderBy(partition_col))
        ) - col("rows")
        offsets = stats.select(
            _SERIES, partition_col, (rows_before - col("first")).alias(offset_col)
        )
        position = col(index_col) + col(offset_col)
        return (
            sorted_df.join(
                broadcast_if_small(offsets, max_stats_rows), [_SERIES, partition_col]
            )
            .withColumns({_POSITION: position, _BLOCK: self._block_at(position)})
            .drop(partition_col, index_col, offset_col)
        )


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith(INTERNAL_PREFIX)))


def _block_window() -> WindowSpec:
    return Window.partitionBy(*_BLOCK_KEY).orderBy(_POSITION)


def _cumulative_window(window: WindowSpec, inclusive: bool = True) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )


def _prepare_kernel_input(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Partition, sort and number each group's rows so that the kernel can detect group boundaries.

    The sort is normally free, as the window has already sorted the rows. It takes effect if the optimizer
    moves one of the caller's windows above this one.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(ROW_NUMBER, row_number).sortWithinPartitions(*by, *order_by)


def _call_kernel_udf(
    kernel: RecurrencePass, func: Callable, return_type: DataType
) -> Column:
    """Build a call to one of the kernel's UDFs. Only its arguments are serialized out of the JVM.

    Results depend on earlier rows, so the UDF is marked nondeterministic to prevent filter pushdown.
    Null states are replaced with empty arrays, as Spark takes quadratic time to convert null arrays to Arrow.
    """
    udf = arrow_udf(func, return_type).asNondeterministic()
    state = coalesce(STATE, array().cast(STATE_TYPE))
    return udf(ROW_NUMBER, state, *(col(name).cast("double") for name in kernel.inputs))


def _run_kernel(
    kernel: RecurrencePass, df: DataFrame, state_col: str | None
) -> DataFrame:
    result_col = f"{INTERNAL_PREFIX}packed"
    return_type = StructType(
        [StructField(name, DoubleType()) for name in kernel.outputs]
    )
    output_exprs = {name: col(result_col)[name] for name in kernel.outputs}
    if state_col:
        return_type.add(STATE, STATE_TYPE)
        output_exprs[state_col] = col(result_col)[STATE]
    results = _call_kernel_udf(
        kernel, kernel.runner(with_state=bool(state_col)), return_type
    )
    return (
        df.withColumn(result_col, results)
        .withColumns(output_exprs)
        .drop(result_col, ROW_NUMBER, STATE)
    )


def _compute_block_initial_states(
    kernel: RecurrencePass, stage: int, blocks: DataFrame
) -> DataFrame:
    """Compute each block's initial state, valid through ``stage``. Only block summaries are combined sequentially."""
    schema = StructType(
        [*(blocks.schema[name] for name in _BLOCK_KEY), StructField(STATE, STATE_TYPE)]
    )
    return (
        _prepare_kernel_input(blocks, _BLOCK_KEY, [_POSITION])
        .withColumn(
            SUMMARY,
            _call_kernel_udf(kernel, kernel.summarizer(stage), ArrayType(STATE_TYPE)),
        )
        .where(col(SUMMARY).isNotNull())
        .select(*_BLOCK_KEY, SUMMARY)
        .groupBy(_SERIES)
        .applyInArrow(kernel.chainer(stage, _BLOCK), schema)
    )
