"""Read delivered CSV files: ``<freq>/.../<YYYYMMDD>/<name>.csv`` under a data directory.

Files are split into numbered *lines* that carry their file's parsed header, ready for ``records.parse_lines``.
Headers vary between files, and any number of different headers is handled in a single pass.

Executors list and read the files regardless of file name. Splitting into lines and fields runs in the JVM.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    left,
    lit,
    posexplode_outer,
    regexp_extract,
    sequence,
    split,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.functions.csv_text import extract_header, split_fields
from barloom.kernels.files import (
    CHUNKS_SCHEMA,
    LISTING_SCHEMA,
    count_lines,
    list_files,
    read_ranges,
)
from barloom.schema import DAILY, FOLDER_YEAR, FREQUENCIES, INTRADAY
from barloom.session import materialize
from barloom.sources.filesystem import FileSystem

DAY_FOLDER = "[0-9]{8}"
_DELIVERED_FILE = (
    rf"(?s)\A({'|'.join(FREQUENCIES)})/(?:.*/)?({DAY_FOLDER})/[^/]*\.csv\z"
)

# Files are read in byte ranges of this size, so a large file is split across tasks.
RANGE_BYTES = 16 << 20
BYTES_PER_TASK = 64 << 20
FILES_PER_TASK = 2_000
LINES_PER_CHUNK = 4_096


def find_day_folders(fs: FileSystem, data_dir: str, subdir: str) -> list[str]:
    """Find the outermost day directories at any depth under ``subdir``. All paths are relative to ``data_dir``."""
    day_folders = []
    for name, is_dir in fs.entries(f"{data_dir}/{subdir}", hidden=True).items():
        if is_dir:
            path = f"{subdir}/{name}"
            day_folders += (
                [path]
                if re.fullmatch(DAY_FOLDER, name)
                else find_day_folders(fs, data_dir, path)
            )
    return day_folders


def _list_tree(spark: SparkSession, data_dir: str, folders: Sequence[str]) -> DataFrame:
    folders_df = spark.createDataFrame(
        pa.table({"folder": pa.array(folders, pa.string())})
    )
    return folders_df.mapInArrow(
        partial(list_files, FileSystem(spark, data_dir).uri(data_dir)),
        from_arrow_schema(LISTING_SCHEMA),
    )


def delivered_files(
    spark: SparkSession, data_dir: str, day_folders: Sequence[str] | None = None
) -> DataFrame:
    """List the delivered files in ``day_folders`` (all by default), including empty files.

    The result has the columns path, size, modified_at, freq and folder_day.
    """
    if day_folders is None:
        fs = FileSystem(spark, data_dir)
        day_folders = [
            folder
            for freq in FREQUENCIES
            for folder in find_day_folders(fs, data_dir, freq)
        ]
    return delivered_only(_list_tree(spark, data_dir, day_folders))


def delivered_only(files: DataFrame) -> DataFrame:
    """Filter to rows whose ``path`` is a CSV file directly in a day directory, and add freq and folder_day."""
    return files.where(col("path").rlike(_DELIVERED_FILE)).withColumns(
        {
            "freq": regexp_extract("path", _DELIVERED_FILE, 1),
            "folder_day": regexp_extract("path", _DELIVERED_FILE, 2),
        }
    )


def folder_year() -> Column:
    return left("folder_day", lit(4)).alias(FOLDER_YEAR)


def folder_month_column() -> Column:
    return left("folder_day", lit(6)).alias("month")


def declared_column_names() -> Column:
    """Return an array of the column names in the schema for each row's ``freq``."""
    return when(col("freq") == INTRADAY.name, lit(INTRADAY.columns)).otherwise(
        lit(DAILY.columns)
    )


def _parse_header(df: DataFrame) -> DataFrame:
    """Parse ``header`` into column ``names``, the positions of ``declared`` columns, and the ``undeclared`` names.

    Empty or duplicate names are suffixed with their position so that no source column is lost.
    """
    header_names = col("names")

    def make_unique_name(name: Column, index: Column) -> Column:
        is_usable = (name != "") & (array_position(header_names, name) == index + 1)
        return when(is_usable, name).otherwise(concat_ws("_", name, index + 1))

    def find_position(name: Column) -> Column:
        return (array_position(header_names, name) - 1).cast("int")

    return (
        df.withColumn("names", split_fields(col("header")))
        .drop("header")
        .withColumn("names", transform(header_names, make_unique_name))
        .withColumns(
            {
                "declared": transform(declared_column_names(), find_position),
                "undeclared": array_except(header_names, declared_column_names()),
            }
        )
    )


def split_into_lines(files: DataFrame) -> DataFrame:
    """Split the delivered files in ``files`` (path, content) into numbered lines.

    Parsing a line is far more expensive than shuffling it, so files are chunked and repartitioned to keep
    a single task from parsing a very large file.
    """
    line_offset = col("skipped")
    chunks = (
        delivered_only(files.select("path", "content"))
        .withColumns(
            {
                "header": extract_header(col("content")),
                "content": split("content", "\n"),
            }
        )
        .withColumn(
            "skipped",
            explode(sequence(lit(0), F.size("content") - 1, lit(LINES_PER_CHUNK))),
        )
        .withColumn("content", F.slice("content", line_offset + 1, LINES_PER_CHUNK))
    )
    return _explode_numbered_lines(chunks.repartition("path", "skipped"))


def _explode_numbered_lines(chunks: DataFrame) -> DataFrame:
    """Explode each chunk's ``content`` into one row per line, with line numbers offset by ``skipped``."""
    return (
        _parse_header(chunks)
        .select("*", posexplode_outer("content").alias("line_no", "line"))
        .withColumn("line_no", col("line_no").cast("long") + col("skipped") + 1)
        .drop("content", "skipped")
    )


def _read_chunks(data_dir: str, files: DataFrame, range_bytes: int | None) -> DataFrame:
    """Read the listed files whole or by byte range. Only multi-range files are read twice, to count their lines."""
    spark = files.sparkSession
    size = col("size")
    start = col("start")
    uri = FileSystem(spark, data_dir).uri(data_dir)
    files = materialize(files.select("path", "size"))
    n_files, n_bytes, max_file_size = (
        value or 0 for value in files.agg(count("*"), F.sum(size), F.max(size)).first()
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_bytes / BYTES_PER_TASK + n_files / FILES_PER_TASK),
    )
    split_size = range_bytes or max_file_size + 1

    ranges = files.withColumn(
        "start", explode(sequence(lit(0), greatest(size - 1, lit(0)), lit(split_size)))
    )
    ranges = ranges.withColumns(
        {"end": least(start + split_size, size), "skipped": lit(0).cast("long")}
    )
    if max_file_size > split_size:
        large_file_ranges = (
            ranges.where(size > split_size)
            .select("path", "start", "end")
            .repartition(n_tasks, "path", "start")
        )
        line_counts = large_file_ranges.mapInArrow(
            partial(count_lines, uri), "path string, start long, end long, n_lines long"
        )
        line_offset = F.sum("n_lines").over(
            Window.partitionBy("path").orderBy(start)
        ) - col("n_lines")
        ranges = (
            ranges.where(size <= split_size)
            .drop("size")
            .union(line_counts.select("path", "start", "end", line_offset))
        )
    return ranges.repartition(n_tasks, "path", "start").mapInArrow(
        partial(read_ranges, uri), from_arrow_schema(CHUNKS_SCHEMA)
    )


def read_lines(
    data_dir: str, files: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read numbered lines from ``files`` (path, size), such as the ``delivered_files`` under ``data_dir``."""
    header, content = (col(name).cast("string") for name in ("header", "content"))
    chunks = delivered_only(_read_chunks(data_dir, files, range_bytes))
    return _explode_numbered_lines(
        chunks.withColumns(
            {"header": extract_header(header), "content": split(content, "\n")}
        )
    )


def read_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all files of both frequencies under ``data_dir`` as (path, content) rows for the delivery checks."""
    whole_files = _read_chunks(
        data_dir, _list_tree(spark, data_dir, list(FREQUENCIES)), range_bytes=None
    )
    return whole_files.select("path", col("content").cast("string"))
