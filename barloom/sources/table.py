"""A crash-safe table of Hive-partitioned, zstd-compressed Parquet files.

Spark's overwrite mode deletes before it has finished writing, and its append mode duplicates rows when a job is
rerun. Here Spark writes to a staging folder instead. The file moves that publish the result are recorded in a
write-ahead log, so the next writer can complete an interrupted commit. Replaced files are archived, not
deleted, and the table folder stays plain Parquet that any reader understands::

    <parent>/<name>/                  the table's data files
    <parent>/_log/<name>/staged/      uncommitted output
    <parent>/_log/<name>/pending/     file moves of in-progress commits
    <parent>/_log/<name>/done/        completed commits, by label
    <parent>/_log/<name>/replaced/    replaced files, by commit, retained for rollback
    <parent>/_log/<name>/schema/      the schema, so that reads need not infer it from Parquet footers

A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    flatten,
    isnull,
    lit,
    size,
    spark_partition_id,
)
from pyspark.sql.types import StringType, StructField, StructType

from barloom.functions.columns import quoted_col
from barloom.session import materialize, session_setting
from barloom.sources.filesystem import FileSystem
from barloom.sources.key_filter import (
    SOURCE_FILE_COLUMN,
    SOURCE_ROW_COLUMN,
    build_key_filter,
    with_row_positions,
)

COMPRESSION = "zstd"
MAX_ROWS_PER_FILE = 20_000_000

# Rows retained from files of at least this size are copied without a shuffle. Smaller files are compacted
# with the new rows.
MIN_COPIED_BYTES = 1 << 20
COPIED_BYTES_PER_TASK = 16 << 20

_PERIOD_COLUMN = "file_period"
_INPUT_PART_COLUMN = "_input_part"


def get_commit_label(file: str) -> str:
    """Return the label of the commit that added a data file."""
    return posixpath.basename(file).partition(".")[0]


class Table:
    """A Parquet table partitioned by the string columns ``partition_by`` and sorted by ``cluster_by``.

    Each file holds a single value of ``period``, so updating one period does not rewrite the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        filesystem: FileSystem | None = None,
        period: Column | None = None,
    ) -> None:
        self.spark = spark
        self.fs = filesystem or FileSystem(spark, path)
        self.path = self.fs.qualified(path)
        self.partition_by = tuple(partition_by)
        self.cluster_by = tuple(cluster_by)
        self.period = period
        self._parent, name = posixpath.split(self.path)
        self.log = f"{self._parent}/_log/{name}"

    def files(self) -> dict[str, int]:
        """Return the size of each data file, keyed by its path relative to the table."""
        return self.fs.files(self.path)

    def schema(self) -> StructType | None:
        """Return the merged schema of all writes, or None if the table was never written."""
        schema_files = self.fs.entries(f"{self.log}/schema")
        if schema_files:
            return StructType.fromJson(
                json.loads(self.fs.read_text(f"{self.log}/schema/{max(schema_files)}"))
            )
        if not self.files():
            return None
        inferred_schema = (
            self.spark.read.option("mergeSchema", True).parquet(self.path).schema
        )
        fields = [
            field for field in inferred_schema if field.name not in self.partition_by
        ]
        return StructType(
            [*fields, *(StructField(name, StringType()) for name in self.partition_by)]
        )

    def read(
        self, schema: StructType | None = None, files: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given ``files``. With a ``schema``, an unwritten table reads as empty."""
        schema = schema or self.schema()
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        paths = (
            [self.path] if files is None else [f"{self.path}/{file}" for file in files]
        )
        if not paths or not self.fs.exists(self.path):
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` to the table. Passing a ``label`` makes the write idempotent."""
        self.recover()
        if not (label and self.has_published(label)):
            self.publish([self.stage(df)], label or "append")

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.recover()
        if not (label and self.has_published(label)):
            self.publish([self.stage(df)], label or "replace", replacing=self.files())

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
        label: str = "merge",
        absorbing: Collection[str] = (),
    ) -> None:
        """Upsert ``changes`` on ``keys``, which must be non-null, rewriting only the files that change.

        ``resolve`` receives the changes and the existing rows with matching keys, and returns one row per key.
        Unchanged rows trigger no write. The files in ``absorbing`` are removed in the same commit, so the
        caller must include any of their rows that should be retained in ``changes``.
        """
        self.recover()
        remaining_files = self.files().keys() - set(absorbing)
        if not remaining_files:
            self.publish([self.stage(resolve(changes))], label, absorbing)
            return
        changes = materialize(changes)
        n_changes, *partitions = changes.agg(
            count("*"), *map(collect_set, self.partition_by[:1])
        ).first()
        new_rows = resolve(changes)
        matched_files = []
        files_to_rewrite = []
        if n_changes:
            candidates = self._rows_near(
                changes, keys, partitions, remaining_files if absorbing else None
            )
            filter_changed = build_key_filter(
                candidates, changes.select(*keys), n_changes
            )
            matched_files = self._file_names(filter_changed(candidates, True))
        if matched_files:
            existing = filter_changed(
                with_row_positions(self.read(files=matched_files)), True
            )
            new_rows = materialize(
                _resolve_changed_rows(
                    existing.drop(SOURCE_ROW_COLUMN), changes, keys, resolve
                )
            )
            files_to_rewrite = self._file_names(
                new_rows.select(explode(SOURCE_FILE_COLUMN).alias(SOURCE_FILE_COLUMN))
            )
        if files_to_rewrite:
            replaced_keys = new_rows.where(size(SOURCE_FILE_COLUMN) > 0).select(*keys)
            filter_replaced = build_key_filter(existing, replaced_keys, n_changes)
            staged = self._stage_anew(
                files_to_rewrite,
                lambda df: filter_replaced(df, False),
                new_rows.drop(SOURCE_FILE_COLUMN),
            )
        elif absorbing or (not new_rows.isEmpty() if matched_files else n_changes):
            staged = [self.stage(new_rows.drop(SOURCE_FILE_COLUMN))]
        else:
            return
        self.publish(staged, label, [*files_to_rewrite, *absorbing])

    def consolidate(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
        row_filter: Callable[[DataFrame], DataFrame],
        label: str = "consolidate",
    ) -> None:
        """Rewrite the table from ``changes`` and the existing rows that pass ``row_filter``, deduplicated by key.

        ``resolve`` works as in ``merge``, but existing rows with a unique key bypass it and are copied unchanged.
        """
        self.recover()
        files = self.files()
        if not files:
            self.publish([self.stage(resolve(changes))], label)
            return
        existing = with_row_positions(self.read())
        counts = (
            existing.select(*keys)
            .union(changes.select(*keys))
            .groupBy(*keys)
            .agg(count("*").alias("_n_rows"))
        )
        filter_duplicates = build_key_filter(
            existing, counts.where(col("_n_rows") > 1).select(*keys)
        )
        versions = changes.unionByName(
            row_filter(
                filter_duplicates(existing, True).drop(
                    SOURCE_FILE_COLUMN, SOURCE_ROW_COLUMN
                )
            ),
            allowMissingColumns=True,
        )
        staged = self._stage_anew(
            files,
            lambda df: row_filter(filter_duplicates(df, False)),
            resolve(versions),
        )
        self.publish(staged, label, files)

    def files_holding(self, *conditions: Column) -> list[str]:
        """Return the files with a row matching any condition. Each condition gets its own scan to allow pruning."""
        df = with_row_positions(self.read())
        return self._file_names(
            reduce(DataFrame.union, (df.where(condition) for condition in conditions))
        )

    def stage(
        self, df: DataFrame, split_by: Sequence[str] = (), shuffle: bool = True
    ) -> str:
        """Write ``df`` to a new staging folder, with one subfolder per value of ``split_by``, and return its path.

        Range partitioning gives evenly sized files regardless of skew, each with a narrow range of the
        clustering columns, so that Parquet statistics let a filtered read skip nearly all of them. Timestamps
        are written as microseconds because Spark's default type for them carries no statistics.
        Rows read directly from the table's files are already clustered and need no ``shuffle``.
        """
        self._record_columns(
            [field for field in df.schema if field.name not in split_by]
        )
        folder = f"{self.log}/staged/{uuid.uuid4().hex}"
        partition_cols = [*split_by, *self.partition_by]
        if self.period is not None:
            df, partition_cols = df.withColumn(_PERIOD_COLUMN, self.period), [
                *partition_cols,
                _PERIOD_COLUMN,
            ]
        sort_cols = [*partition_cols, *self.cluster_by]
        if shuffle and sort_cols:
            df = df.withColumn(_INPUT_PART_COLUMN, spark_partition_id())
            df = df.repartitionByRange(*sort_cols, _INPUT_PART_COLUMN).drop(
                _INPUT_PART_COLUMN
            )
        elif shuffle:
            df = df.hint("rebalance")
        if sort_cols:
            df = df.sortWithinPartitions(*sort_cols)
        with session_setting(
            df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        ):
            df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(
                folder, partitionBy=partition_cols, compression=COMPRESSION
            )
        return folder

    def publish(
        self, staged: Sequence[str], label: str, replacing: Collection[str] = ()
    ) -> None:
        """Commit the files in the ``staged`` folders to the table and archive the files in ``replacing``."""
        commit_id = f"{label}.{uuid.uuid4().hex[:16]}"
        archive_moves = [
            (f"{self.path}/{file}", f"{self.log}/replaced/{commit_id}/{file}")
            for file in replacing
        ]
        publish_moves = []
        for folder in staged:
            for file in self.fs.files(folder):
                name = f"{commit_id}.{len(publish_moves):05d}.{COMPRESSION}.parquet"
                partition = file.split("/")[: len(self.partition_by)]
                publish_moves.append(
                    (f"{folder}/{file}", posixpath.join(self.path, *partition, name))
                )
        steps = [
            [[path.removeprefix(f"{self._parent}/") for path in move] for move in moves]
            for moves in (archive_moves, publish_moves)
        ]
        self.fs.write_text(f"{self.log}/pending/{commit_id}", json.dumps(steps))
        self._finish(commit_id, steps)

    def recover(self) -> list[str]:
        """Complete any commits left pending by an interrupted job and return their labels."""
        pending = list(self.fs.entries(f"{self.log}/pending"))
        for commit_id in pending:
            self._finish(
                commit_id,
                json.loads(self.fs.read_text(f"{self.log}/pending/{commit_id}")),
            )
        return [get_commit_label(commit_id) for commit_id in pending]

    def has_published(self, label: str) -> bool:
        return bool(self.fs.entries(f"{self.log}/done/{label}"))

    def published_labels(self) -> set[str]:
        return set(map(get_commit_label, self.fs.files(f"{self.log}/done")))

    def _stage_anew(
        self,
        files: Collection[str],
        row_filter: Callable[[DataFrame], DataFrame],
        new_rows: DataFrame,
    ) -> list[str]:
        """Stage ``new_rows`` and the rows of ``files`` that pass ``row_filter``, which can use their row positions."""

        def read_retained_rows(source_files: Collection[str]) -> DataFrame:
            return row_filter(with_row_positions(self.read(files=source_files))).drop(
                SOURCE_FILE_COLUMN, SOURCE_ROW_COLUMN
            )

        sizes = self.files() if files else {}
        large_files = [file for file in files if sizes[file] >= MIN_COPIED_BYTES]
        if small_files := [file for file in files if sizes[file] < MIN_COPIED_BYTES]:
            new_rows = read_retained_rows(small_files).unionByName(
                new_rows, allowMissingColumns=True
            )
        staged = [self.stage(new_rows)]
        if large_files:
            with session_setting(
                self.spark,
                "spark.sql.files.maxPartitionBytes",
                str(COPIED_BYTES_PER_TASK),
            ):
                staged.append(
                    self.stage(read_retained_rows(large_files), shuffle=False)
                )
        return staged

    def _file_names(self, df: DataFrame) -> list[str]:
        """Collect the distinct source files of ``df``: at most as many as Spark lists to plan a table scan."""
        depth = len(self.partition_by) + 1
        return [
            "/".join(unquote(file).split("/")[-depth:])
            for (file,) in df.select(SOURCE_FILE_COLUMN).distinct().collect()
        ]

    def _rows_near(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        partitions: Sequence[list],
        files: Collection[str] | None,
    ) -> DataFrame:
        """Return the existing rows that may match a key in ``changes``, with their row positions.

        The scan is pruned to the changed range of the last key column and to the changed ``partitions``. These
        are values of the first partition column, which must therefore be determined by the keys.
        """
        min_key, max_key = (
            changes.agg(agg_fn(keys[-1])).scalar() for agg_fn in (F.min, F.max)
        )
        candidates = with_row_positions(self.read(files=files)).where(
            col(keys[-1]).between(min_key, max_key)
        )
        for name, values in zip(self.partition_by, partitions):
            candidates = candidates.where(col(name).isin(values))
        return candidates

    def _finish(self, commit_id: str, steps: Sequence[Sequence[Sequence[str]]]) -> None:
        for moves in steps:
            self.fs.move_all(self._parent, moves)
        self.fs.move(
            f"{self.log}/pending/{commit_id}",
            f"{self.log}/done/{get_commit_label(commit_id)}/{commit_id}",
        )

    def _record_columns(self, incoming_fields: Sequence[StructField]) -> None:
        fields = {field.name.lower(): field for field in self.schema() or []}
        for field in incoming_fields:
            table_field = fields.setdefault(
                field.name.lower(), StructField(field.name, field.dataType)
            )
            if table_field.dataType.simpleString() != field.dataType.simpleString():
                raise ValueError(
                    f"{self.path} holds {table_field.simpleString()}, not {field.simpleString()}"
                )
        schema_path = f"{self.log}/schema/{len(fields):05d}.json"
        if not self.fs.exists(schema_path):
            self.fs.write_text(schema_path, StructType(list(fields.values())).json())


def _resolve_changed_rows(
    existing: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the resolved rows that would change the table, each with the files that contain its key."""
    resolved = resolve(
        existing.drop(SOURCE_FILE_COLUMN).unionByName(changes, allowMissingColumns=True)
    )
    combined = resolved.unionByName(existing, allowMissingColumns=True)
    columns = [
        quoted_col(name) for name in combined.columns if name != SOURCE_FILE_COLUMN
    ]
    versions = combined.groupBy(*columns).agg(
        count(SOURCE_FILE_COLUMN).alias("_n_stored"),
        bool_or(isnull(SOURCE_FILE_COLUMN)).alias("_won"),
        collect_set(SOURCE_FILE_COLUMN).alias(SOURCE_FILE_COLUMN),
    )
    key_window = Window.partitionBy(*keys)
    is_new = (count("*").over(key_window) > 1) | (col("_n_stored") != 1)
    flagged = versions.withColumns(
        {
            "_is_new": is_new,
            SOURCE_FILE_COLUMN: flatten(
                collect_set(SOURCE_FILE_COLUMN).over(key_window)
            ),
        }
    )
    return flagged.where(col("_won") & col("_is_new")).select(
        *columns, SOURCE_FILE_COLUMN
    )
