"""Ingest CSV files as they land, whichever year they belong to."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from barloom.jobs.ingest import Delivery, cached_records, rejects_table
from barloom.schema import FREQUENCIES
from barloom.session import materialize, run_concurrently
from barloom.sources.deliveries import delivered_files, delivered_only, read_lines
from barloom.sources.store import BarStore
from barloom.sources.table import Table
from barloom.streaming.job import StreamJob

_CLAIMS_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("size", LongType()),
        StructField("batch", StringType()),
    ]
)


class FileIngest(StreamJob):
    """Append the files that land under ``data_dir`` to a bar store. Files must appear atomically, via a rename.

    Spark's file source skips empty and hidden files, so the stream serves only as a trigger. Each micro-batch
    lists the folder on the executors and records the new files in the claims table before reading them, so a
    retried batch processes the same files.

    Lines are accepted and quarantined as in the batch ingest. The result is a ledger with one row per file.
    """

    def __init__(self, store: BarStore, folder: str, data_dir: str) -> None:
        super().__init__(store.spark, folder)
        self.store = store
        self.data_dir = data_dir
        self.claims = Table(store.spark, f"{folder}/claims")
        self.ledger = Table(store.spark, f"{folder}/ledger")

    def watch(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Poll for new files every ``trigger_interval`` (e.g. '1 minute'), or once if it is None."""
        rate_reader = self.spark.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        return self.start(rate_reader.load(), trigger_interval)

    def process(self, batch: DataFrame, label: str) -> None:
        self.claims.recover()
        if not self.claims.has_published(label):
            source_files = delivered_files(self.spark, self.data_dir).select(
                "path", "size"
            )
            new_files = materialize(
                source_files.join(self.claims.read(_CLAIMS_SCHEMA), "path", "anti")
            )
            if new_files.isEmpty() and self.ledger.schema():
                return
            self.claims.append(new_files.withColumn("batch", lit(label)), label)
        files = delivered_only(
            self.claims.read(_CLAIMS_SCHEMA).where(col("batch") == label)
        )
        with cached_records(read_lines(self.data_dir, files)) as records:
            run_concurrently(
                self.spark,
                *(partial(self._store, records, freq, label) for freq in FREQUENCIES),
            )
            self.ledger.append(_build_ledger_rows(files, records), label)

    def read(self) -> DataFrame:
        return self.ledger.read()

    def _store(self, records: DataFrame, freq: str, label: str) -> None:
        delivery = Delivery.inspect(freq, records.where(col("freq") == freq))
        if delivery.n_rejected:
            rejects_table(self.store, freq).append(delivery.rejects(), label)
        if delivery.n_stored:
            delivery.announce(self.store)
            self.store.table(freq).append(delivery.bars(), label)


def _build_ledger_rows(files: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate ingest statistics per file. A placeholder row per file ensures files without data lines appear."""
    is_stored = col("line_no").isNotNull() & col("reason").isNull()
    return (
        records.unionByName(files.select("path", "freq"), allowMissingColumns=True)
        .groupBy("path", "freq")
        .agg(
            count_if(is_stored).alias("n_stored"),
            count("reason").alias("n_rejected"),
            F.sum(when(is_stored, col("volume"))).alias("total_volume"),
        )
    )
