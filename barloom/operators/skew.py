"""Hot key detection and skew-aware joins for groups that are too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from barloom.functions.columns import quoted_col
from barloom.session import materialize

MAX_ROWS_SETTING = "spark.barloom.maxRowsPerTask"

# Unless a threshold is configured, a group is hot once it exceeds one core's share of the input. Below the
# minimum, splitting costs more than it saves; above the maximum, a group is too large for a task's memory.
MIN_HOT_THRESHOLD_ROWS = 50_000
MAX_HOT_THRESHOLD_ROWS = 2_000_000

MAX_LISTED_KEYS = 10_000
MAX_TASKS = 100_000
CELLS_PER_TASK = 8
MAX_MERGED_TASKS = 64
MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class HotGroups:
    """A filter condition and size statistics for hot keys.

    ``condition`` depends only on the key, is never null, and matches every group larger than ``max_rows``.
    It matches at most ``n_keys`` keys, with ``n_rows`` rows in total.
    """

    condition: Column
    n_keys: int
    n_rows: int
    max_rows: int
    cores: int

    @property
    def n_tasks(self) -> int:
        """The number of tasks to distribute the hot rows across."""
        return min(max(self.n_rows // MAX_HOT_THRESHOLD_ROWS, self.cores), MAX_TASKS)


def top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, for use in job planning.

    Spark merges the top rows of every task in one place, so the number of tasks is capped as well.
    """
    return df.coalesce(MAX_MERGED_TASKS).orderBy(*order_by).limit(n)


def find_hot_groups(df: DataFrame, by: Sequence[str]) -> HotGroups | None:
    """Return the hot groups found by ``measure_groups``, or None if there are none."""
    return measure_groups(df, by)[1]


def measure_groups(df: DataFrame, by: Sequence[str]) -> tuple[int, HotGroups | None]:
    """Return the row count and any hot groups, using one job that reads only the key columns.

    The hot keys are returned as a simple filter that is pushed down to the Parquet scan. If there are too
    many to list, every group is treated as hot.
    """
    spark, size = df.sparkSession, col("count")
    configured_max = int(spark.conf.get(MAX_ROWS_SETTING, "0"))
    fields = [
        field
        for key in df.select(*by).schema
        for field in _flatten_fields(quoted_col(key.name), key.dataType)
    ]
    key = struct(*(field.alias(f"field_{i}") for i, field in enumerate(fields)))
    key_if_large = when(size > (configured_max or MIN_HOT_THRESHOLD_ROWS), key)
    sizes = (
        df.groupBy(*by).count().groupBy(key_if_large).agg(F.sum(size).alias("count"))
    )
    largest_groups = top_n_rows(sizes, MAX_LISTED_KEYS, size.desc()).collect()

    total = sum(n_rows for _, n_rows in largest_groups)
    cutoff_size = largest_groups[-1][1] if len(largest_groups) == MAX_LISTED_KEYS else 0
    cores = spark.sparkContext.defaultParallelism
    max_rows = configured_max or min(
        max(total // cores, cutoff_size, MIN_HOT_THRESHOLD_ROWS), MAX_HOT_THRESHOLD_ROWS
    )
    if cutoff_size:
        total = df.count()
    if cutoff_size > max_rows:
        return total, HotGroups(lit(True), total, total, max_rows, cores)
    hot_key_counts = [
        (key, n_rows)
        for key, n_rows in largest_groups
        if key is not None and n_rows > max_rows
    ]
    if not hot_key_counts:
        return total, None
    values = [
        set(field_values) for field_values in zip(*(key for key, _ in hot_key_counts))
    ]
    condition = reduce(and_, map(_null_safe_isin, fields, values))
    n_hot_rows = sum(n_rows for _, n_rows in hot_key_counts)
    return total, HotGroups(
        condition, math.prod(map(len, values)), n_hot_rows, max_rows, cores
    )


def _flatten_fields(column: Column, data_type: DataType) -> list[Column]:
    """Return the leaf fields of a struct column, or the column itself for any other type."""
    if not isinstance(data_type, StructType):
        return [column]
    return [
        leaf
        for field in data_type
        for leaf in _flatten_fields(column[field.name], field.dataType)
    ]


def _null_safe_isin(column: Column, values: set) -> Column:
    is_listed = column.isNotNull() & column.isin(sorted(values - {None}))
    return is_listed | column.isNull() if None in values else is_listed


def broadcast_if_small(df: DataFrame, at_most: float = math.inf) -> DataFrame:
    """Add a broadcast hint if ``df`` is small; otherwise leave it to be shuffled.

    ``df`` is materialized and counted unless ``at_most``, an upper bound on its row count, is small enough.
    """
    if at_most > MAX_BROADCAST_ROWS:
        df = materialize(df)
        at_most = df.count()
    return broadcast(df) if at_most <= MAX_BROADCAST_ROWS else df


def _salted_grid_join(
    df: DataFrame,
    side_df: DataFrame,
    on: list[str],
    how: str,
    grid: DataFrame,
    n_tasks: int,
) -> DataFrame:
    """Run a salted join on the keys in ``grid``, splitting each into ``row_parts`` x ``side_parts`` cells.

    Each row is hashed into one of its own table's salt buckets and replicated across all buckets of the
    other table. ``side_parts`` may exceed 1 only for an inner join.
    """
    salted_key = [*on, "_row_part", "_side_part"]

    def salt_and_replicate(
        table: DataFrame, prefix: str, other_prefix: str, how: str
    ) -> DataFrame:
        n_salts, n_replicas = (
            coalesce(f"{name}_parts", lit(1)) for name in (prefix, other_prefix)
        )
        salt = xxhash64(struct(*map(quoted_col, table.columns)).cast("string"))
        salted = table.join(grid, on, how).withColumn(
            f"_{prefix}_part", pmod(salt, n_salts)
        )
        replicated = salted.withColumn(
            f"_{other_prefix}_part", explode(sequence(lit(0), n_replicas - 1))
        )
        return replicated.drop("row_parts", "side_parts").repartition(
            n_tasks, *salted_key
        )

    salted_side_df = salt_and_replicate(side_df, "side", "row", "inner").hint("merge")
    return (
        salt_and_replicate(df, "row", "side", "left")
        .join(salted_side_df, salted_key, how)
        .drop(*salted_key[-2:])
    )


def _count_parts_per_key(
    df: DataFrame, on: list[str], rows_per_part: int, output_col: str
) -> DataFrame:
    return df.groupBy(*on).agg(ceil(count("*") / rows_per_part).alias(output_col))


def join_side_table(
    df: DataFrame,
    side_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    at_most: float = math.inf,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a narrow side table (inner, left, semi or anti join).

    The side table is broadcast if its row count or the upper bound ``at_most`` is small enough. Otherwise hot
    keys use a broadcast join with just their side rows, and only the remaining keys are shuffled. If even that
    subset is large, the hot keys are salted. Adaptive execution is no substitute: it shuffles ``df`` before it
    knows the side table's size, and it does not handle skew if the side table is an aggregate on the join key.
    """
    on = list(on)
    if at_most > MAX_BROADCAST_ROWS:
        side_df = materialize(side_df)
        at_most = side_df.count()
    if at_most <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(side_df), on, how)
    hot = find_hot_groups(df, on)
    if hot is None:
        return df.join(side_df, on, how)
    hot_df = df.where(hot.condition)
    hot_side_df = side_df.where(hot.condition)
    if hot_side_df.count() <= MAX_BROADCAST_ROWS:
        hot_joined = hot_df.join(broadcast(hot_side_df), on, how)
    else:
        grid = _count_parts_per_key(hot_df, on, hot.max_rows, "row_parts").withColumn(
            "side_parts", lit(1)
        )
        hot_joined = _salted_grid_join(
            hot_df, hot_side_df, on, how, broadcast_if_small(grid), hot.n_tasks
        )
    return (
        df.where(~hot.condition)
        .join(side_df.where(~hot.condition), on, how)
        .unionByName(hot_joined)
    )


def join_many_to_many(
    df: DataFrame, side_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join like ``join_side_table``, for a side table that may have many rows per join key.

    Each key produces the Cartesian product of its rows in the two tables, which neither a broadcast nor adaptive
    execution distributes. Keys that are hot in the side table are therefore salted into task-sized cells.
    """
    spark = df.sparkSession
    on = list(on)
    side_df = materialize(side_df)
    rows_per_part = math.isqrt(
        int(spark.conf.get(MAX_ROWS_SETTING, "0")) or MAX_HOT_THRESHOLD_ROWS
    )
    n_side_rows, max_rows_per_key = (
        side_df.groupBy(*on)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    if max_rows_per_key <= rows_per_part:
        return join_side_table(df, side_df, on, at_most=n_side_rows)

    hot_keys = broadcast_if_small(
        _count_parts_per_key(side_df, on, rows_per_part, "side_parts").where(
            col("side_parts") > 1
        )
    )
    hot_df = df.join(hot_keys, on, "semi")
    grid = broadcast_if_small(
        _count_parts_per_key(hot_df, on, rows_per_part, "row_parts").join(hot_keys, on)
    )
    n_cells = grid.agg(F.sum(col("row_parts") * col("side_parts"))).first()[0] or 0
    n_tasks = min(
        max(n_cells // CELLS_PER_TASK, spark.sparkContext.defaultParallelism), MAX_TASKS
    )
    non_hot_joined = join_side_table(
        df, side_df.join(hot_keys, on, "anti"), on, at_most=n_side_rows
    )
    return non_hot_joined.unionByName(
        _salted_grid_join(hot_df, side_df, on, "inner", grid, n_tasks)
    )
