"""Stage intermediate tables in the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.session import new_scratch_dir, session_setting

ROW_GROUP_BYTES = 8 << 20
RELEASE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch directory and read it back.

    Like a checkpoint, this survives executor loss. It is also smaller, allows column pruning in later passes,
    and lets Spark clean up the upstream shuffle files immediately.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    with session_setting(spark, RELEASE_SHUFFLE_FILES, "true"):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def choose_group_count(spark: SparkSession, total: int | None, group_size: int) -> int:
    """Return enough hash groups to cap each at roughly ``group_size``, with at least four per shuffle partition."""
    return max(
        -(-(total or 0) // group_size),
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
