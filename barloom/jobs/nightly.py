"""Nightly refresh that keeps the latest valid row for each bar, by arrival time.

The first run scans the whole store, but ranks only the bars that were delivered or have duplicates. Later
runs are incremental: they read only new or changed input files and the store files written by other jobs since
the last run, and rewrite only the files in which a bar changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
)

from barloom.functions.columns import quoted_col
from barloom.jobs.ingest import Delivery, cached_records, rejects_table
from barloom.jobs.maintenance import (
    INVALID_BARS,
    INVALID_UPDATES,
    bar_validation_errors,
)
from barloom.operators.indicators import (
    Atr,
    Ema,
    Indicator,
    Rsi,
    add_indicators,
    output_names,
)
from barloom.operators.skew import join_side_table
from barloom.operators.versions import (
    CLOSE_HIGH_LOW,
    deduplicate_by_rank,
    union_frequencies,
)
from barloom.schema import ARRIVAL_ORDER, BAR_KEY, FREQUENCIES, get_frequency
from barloom.session import materialize, run_concurrently
from barloom.sources.deliveries import delivered_files, read_lines
from barloom.sources.store import BarStore, resolve_bar_versions, partition_columns
from barloom.sources.table import Table, get_commit_label

REPORTED_INDICATORS = (Ema(), Rsi(), Atr())

# Small files produce many small partitions. Coalesce to about this many lines per task for downstream stages.
LINES_PER_TASK = 250_000

_LABEL = "refresh"
_LINE_KEY = ("path", "line_no")
_FULL_DATE_RANGE = ("0001-01-01", "9999-12-31")


def _quarantine_new_rows(quarantine: Table, rows: DataFrame) -> None:
    """Merge rows into the quarantine table, deduplicating by content hash so that reruns are idempotent."""
    row_json = to_json(
        struct("*"),
        {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"},
    )
    hashed_rows = rows.withColumn("digest", sha2(row_json, 256))
    quarantine.merge(hashed_rows, ["digest"], lambda df: df.dropDuplicates(["digest"]))


def _get_latest_versions(freq: str, versions: DataFrame) -> DataFrame:
    """Return the last received row per bar. Ties are broken as in compaction, then by any extra columns."""
    value_cols = sorted(
        (name for name in get_frequency(freq).columns if name not in BAR_KEY),
        key=lambda x: x != "sequence",
    )
    row = struct(
        *(quoted_col(name) for name in versions.columns if name not in BAR_KEY)
    )
    extra_fields = struct(
        *map(
            quoted_col,
            sorted(set(versions.columns) - {*BAR_KEY, *value_cols, "received_at"}),
        )
    )
    rank = struct("received_at", *value_cols, to_json(extra_fields))
    return resolve_bar_versions(versions, max_by(row, rank))


def _checked(freq: str, bars: DataFrame) -> DataFrame:
    return bars.withColumn("freq", lit(freq)).withColumn(
        "problems", bar_validation_errors()
    )


def _filter_valid_bars(freq: str, bars: DataFrame) -> DataFrame:
    return _checked(freq, bars).where(col("problems") == "").drop("freq", "problems")


def _refresh_frequency(
    store: BarStore,
    freq: str,
    records: DataFrame,
    arrivals: DataFrame,
    updates: DataFrame,
) -> None:
    schema_cols = get_frequency(freq).columns
    table = store.for_writing(freq)
    table.recover()
    delivery = Delivery.inspect(freq, records.where(col("freq") == freq))
    delivery.announce(store)
    arrivals = arrivals.where(col("path").startswith(f"{freq}/"))
    csv_bars = join_side_table(
        delivery.bars(also=[col("path")]), arrivals, ["path"]
    ).drop("path")
    csv_bars = csv_bars.coalesce(
        max(
            store.spark.sparkContext.defaultParallelism,
            delivery.n_stored // LINES_PER_TASK,
        )
    )
    feed_bars = updates.where(col("freq") == freq).select(*schema_cols, *ARRIVAL_ORDER)
    incoming_bars = materialize(
        feed_bars.withColumns(partition_columns(freq)).unionByName(
            csv_bars, allowMissingColumns=True
        )
    )

    files = table.files()
    unvalidated_files = [file for file in files if get_commit_label(file) != _LABEL]
    candidates = incoming_bars
    if unvalidated_files:
        candidates = incoming_bars.unionByName(
            table.read(files=unvalidated_files), allowMissingColumns=True
        )

    run_concurrently(
        store.spark,
        partial(
            rejects_table(store, freq).merge,
            delivery.rejects(),
            _LINE_KEY,
            partial(deduplicate_by_rank, keys=_LINE_KEY),
        ),
        partial(
            _quarantine_new_rows,
            unsound_bars(store, freq),
            _checked(freq, candidates).where(col("problems") != ""),
        ),
    )
    filter_valid = partial(_filter_valid_bars, freq)
    deduplicate = partial(_get_latest_versions, freq)
    if len(unvalidated_files) == len(files):
        table.consolidate(
            filter_valid(incoming_bars), BAR_KEY, deduplicate, filter_valid, _LABEL
        )
    else:
        table.merge(
            filter_valid(candidates),
            BAR_KEY,
            deduplicate,
            _LABEL,
            absorbing=unvalidated_files,
        )


def unsound_bars(store: BarStore, freq: str) -> Table:
    """Return the quarantine table of invalid bars rejected or removed by a refresh, with their ``problems``."""
    return store.quarantine(f"{INVALID_BARS}_{freq}")


def refresh(
    store: BarStore,
    data_dir: str,
    updates: DataFrame,
    landings: DataFrame | None = None,
) -> None:
    """Refresh both frequencies from the files under ``data_dir`` and the feed's ``updates``.

    Arrival time is the receive time for feed messages and the file modification time for CSV lines; ``landings``
    (path, modified_at) overrides the file times for a restored directory tree. Stored bars with no arrival time
    rank as oldest. Rejected lines, invalid bars and messages with an unsupported frequency are quarantined and
    never replace stored rows. The job is idempotent and can be safely interrupted and rerun.
    """
    spark = store.spark
    processed_files = Table(
        store.spark, f"{store.root}/_refresh/files", filesystem=store.fs
    )
    processed_files.recover()
    files = delivered_files(spark, data_dir).select("path", "size", "modified_at")
    files = materialize(
        files.join(processed_files.read(files.schema), files.columns, "anti")
    )
    arrivals = files.select("path", col("modified_at").alias("received_at"))
    if landings is not None:
        received_at = coalesce("modified_at", "received_at").alias("received_at")
        arrivals = arrivals.join(landings, "path", "left").select("path", received_at)

    invalid_freq_updates = updates.where(
        ~col("freq").isin(*FREQUENCIES).eqNullSafe(True)
    )
    with cached_records(read_lines(data_dir, files)) as records:
        run_concurrently(
            spark,
            partial(
                store.quarantine(INVALID_UPDATES).merge,
                invalid_freq_updates,
                ["update_id"],
                DataFrame.distinct,
            ),
            *(
                partial(_refresh_frequency, store, freq, records, arrivals, updates)
                for freq in FREQUENCIES
            ),
        )
    if not files.isEmpty():
        processed_files.append(files)


def symbol_report(
    store: BarStore, indicators: Sequence[Indicator] = REPORTED_INDICATORS
) -> DataFrame:
    """Summarize a refreshed store by frequency and symbol: total and delivered bars, volume and latest values."""

    def summarize_frequency(freq: str) -> DataFrame:
        bars = store.load(None, *_FULL_DATE_RANGE, freq, sort=False)
        bars = bars.select(*BAR_KEY, *CLOSE_HIGH_LOW, "volume", "received_at")
        return (
            add_indicators(bars, indicators, order_by=["bob"])
            .groupBy("symbol")
            .agg(
                count("*").alias("n_bars"),
                count("received_at").alias("n_delivered"),
                F.sum("volume").alias("total_volume"),
                F.max("bob").alias("last_bob"),
                *(
                    max_by(name, "bob").alias(name)
                    for name in ["close", *output_names(indicators)]
                ),
            )
        )

    return union_frequencies({freq: summarize_frequency(freq) for freq in FREQUENCIES})
