"""Pre-ingestion checks on delivered files (path, content), loaded by ``read_tree`` or from an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    col,
    count,
    count_if,
    element_at,
    left,
    lit,
    octet_length,
    posexplode,
    size,
    split,
    when,
)

from barloom.functions.csv_text import extract_header
from barloom.functions.market_time import day_label, local_date
from barloom.schema import FREQUENCIES
from barloom.sources.deliveries import (
    DAY_FOLDER,
    declared_column_names,
    delivered_only,
    folder_month_column,
    split_into_lines,
)
from barloom.sources.records import filter_accepted, parse_lines


def folder_inventory(files: DataFrame) -> DataFrame:
    """Report the count and size of CSV files directly in each day folder, and the count of other files under it."""
    segments = col("segments")
    depth = col("depth")
    day_folder_files = (
        files.select(
            split("path", "/").alias("segments"), octet_length("content").alias("size")
        )
        .where(segments[0].isin(*FREQUENCIES))
        .select("*", posexplode(segments).alias("depth", "name"))
        .where((depth < size(segments) - 1) & col("name").rlike(rf"\A{DAY_FOLDER}\z"))
    )
    is_top_level_csv = (depth == size(segments) - 2) & element_at(
        segments, -1
    ).endswith(".csv")
    return day_folder_files.groupBy(
        array_join(F.slice(segments, 1, depth + 1), "/").alias("folder"),
        segments[0].alias("freq"),
        left("name", lit(4)).alias("year"),
        left("name", lit(6)).alias("month"),
    ).agg(
        count_if(is_top_level_csv).alias("n_csv_files"),
        F.sum(when(is_top_level_csv, col("size")).otherwise(0)).alias("csv_bytes"),
        count_if(~is_top_level_csv).alias("n_other_files"),
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Report file counts and schema drift from the declared columns, by frequency, month and header."""
    header_columns = split("header", ",")
    extra_columns = F.filter(
        header_columns, lambda name: ~array_contains(declared_column_names(), name)
    )
    return (
        delivered_only(files)
        .where(col("content") != "")
        .groupBy(
            "freq",
            folder_month_column(),
            extract_header(col("content")).alias("header"),
        )
        .agg(count("*").alias("n_files"))
        .withColumns(
            {
                "n_columns": size(header_columns),
                "missing_columns": array_join(
                    array_except(declared_column_names(), header_columns), ","
                ),
                "extra_columns": array_join(extra_columns, ","),
                "mixed_month": count("*").over(Window.partitionBy("freq", "month")) > 1,
            }
        )
    )


def find_misfiled_bars(files: DataFrame) -> DataFrame:
    """Find bars whose date differs from their folder's, with the coarsest mismatched part: year, month or day."""
    bar_day = day_label(local_date("bob"))
    folder_day = col("folder_day")
    mismatch = (
        when(bar_day.substr(1, 4) != folder_day.substr(1, 4), "year")
        .when(bar_day.substr(1, 6) != folder_day.substr(1, 6), "month")
        .otherwise("day")
    )
    return (
        filter_accepted(parse_lines(split_into_lines(files)))
        .where(bar_day != folder_day)
        .select(
            "path", "line_no", "symbol", "bob", "folder_day", mismatch.alias("mismatch")
        )
    )
