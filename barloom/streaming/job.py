"""Base class and helpers for streaming jobs: checkpointing, micro-batch labels, and replay of recorded feeds."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barloom.operators.skew import join_side_table
from barloom.schema import FEED_SCHEMA

MAX_LISTED_SYMBOLS = 100

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class StreamJob(ABC):
    """A streaming query that keeps tables up to date. Its checkpoint and tables are stored under ``folder``.

    On restart Spark retries the unfinished micro-batch, so ``process`` must be idempotent: it either
    upserts by key or writes with the batch's label, which a table commits only once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Run every ``trigger_interval`` (e.g. '1 minute') or, if it is None, process all available input and stop."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
            self.process(batch, f"batch-{query_id}-{batch_id}")

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def filter_to_batch_symbols(df: DataFrame, messages: DataFrame) -> DataFrame:
    """Filter ``df`` to the symbols in a micro-batch. Small symbol sets use an IN predicate to allow file skipping."""
    symbols = messages.select("symbol").distinct()
    collected_symbols = [symbol for (symbol,) in symbols.take(MAX_LISTED_SYMBOLS + 1)]
    if len(collected_symbols) <= MAX_LISTED_SYMBOLS:
        return df.where(col("symbol").isin(collected_symbols))
    return join_side_table(df, symbols, ["symbol"], "semi", at_most=messages.count())


def read_feed(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = FEED_SCHEMA,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream messages from the Parquet files that land in ``input_dir``, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir)


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, n_slices: int = 2
) -> Iterator[DataFrame]:
    """Split ``df`` by arrival time into at most ``n_slices`` slices of roughly equal size, oldest first."""
    arrival_time = col(arrival_col)
    quantiles = [i / n_slices for i in range(n_slices)]
    split_points = (
        df.agg(percentile_approx(unix_micros(arrival_time), quantiles)).first()[0] or []
    )
    bounds = [
        None,
        *(timestamp_micros(lit(micros)) for micros in sorted(set(split_points))[1:]),
        None,
    ]
    for start, end in zip(bounds, bounds[1:]):
        slice_df = df if start is None else df.where(arrival_time >= start)
        yield slice_df if end is None else slice_df.where(arrival_time < end)


def replay(job: StreamJob, recorded_feed: DataFrame, n_slices: int = 2) -> DataFrame:
    """Backfill a new job from a recorded feed and return its output.

    Splitting the feed bounds the size of a micro-batch. Each slice is one run of the job, which resumes
    from the previous run's checkpoint.
    """
    input_dir = f"{job.folder}/inbox"
    for slice_df in split_by_arrival_time(recorded_feed, "received_at", n_slices):
        slice_df.write.mode("append").parquet(input_dir)
        job.start(
            read_feed(job.spark, input_dir, recorded_feed.schema)
        ).awaitTermination()
    return job.read()
