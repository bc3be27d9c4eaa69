"""Upsert, compaction and audit jobs for the bar store. Each can be safely interrupted and rerun."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, greatest, least, struct, when

from barloom.functions.columns import all_not_null
from barloom.functions.market_time import QUARTER_HOUR, add_micros
from barloom.operators.versions import union_frequencies
from barloom.schema import BAR_KEY, BAR_VALUES, FREQUENCIES, INTRADAY, PRICES
from barloom.session import materialize, run_concurrently
from barloom.sources.store import BarStore

# Quarantine table names.
INVALID_UPDATES = "unusable_updates"
NULL_KEY_BARS = "keyless_bars"
INVALID_BARS = "unsound_bars"


def apply_updates(store: BarStore, updates: DataFrame) -> None:
    """Upsert new, late and corrected bars into the store, rewriting only files that contain an updated bar.

    Updates without a symbol, a bob or a supported frequency go to the ``INVALID_UPDATES`` quarantine table.
    """
    is_valid = all_not_null("freq", *BAR_KEY) & col("freq").isin(*FREQUENCIES)
    valid_updates = updates.where(is_valid)
    invalid_updates = updates.where(~is_valid)
    quarantine = store.quarantine(INVALID_UPDATES)
    run_concurrently(
        store.spark,
        partial(
            quarantine.merge, invalid_updates, ["update_id"], lambda df: df.distinct()
        ),
        *(
            partial(store.merge, freq, valid_updates.where(col("freq") == freq))
            for freq in FREQUENCIES
        ),
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the row with the highest sequence per (freq, symbol, bob), breaking ties on the other columns in order.

    ``n_rows`` and ``n_versions`` are the total and distinct input row counts for each bar.
    """
    key_cols = ["freq", *BAR_KEY]
    rank_cols = sorted(
        (name for name in bars.columns if name not in key_cols),
        key=lambda name: name != "sequence",
    )
    return (
        bars.groupBy(*bars.columns)
        .count()
        .groupBy(*key_cols)
        .agg(
            F.max(struct(*rank_cols)).alias("kept"),
            F.sum("count").alias("n_rows"),
            count("*").alias("n_versions"),
        )
        .select(
            *(name if name in key_cols else f"kept.{name}" for name in bars.columns),
            "n_rows",
            "n_versions",
        )
    )


def _write_with_quarantine(
    target: BarStore,
    freqs: list[str],
    kept: DataFrame,
    rejected: DataFrame,
    quarantine_name: str,
) -> None:
    run_concurrently(
        target.spark,
        partial(target.quarantine(quarantine_name).replace, rejected),
        *(
            partial(target.replace, freq, kept.where(col("freq") == freq))
            for freq in freqs
        ),
    )


def _select_source_columns(
    bars: Mapping[str, DataFrame], target: BarStore
) -> DataFrame:
    """Union the schema columns of all frequencies. Reject in-place rewrites, which would drop any extra columns."""
    target_root = f"{urlsplit(target.fs.uri(target.root)).path}/"
    input_files = (
        urlsplit(file).path for df in bars.values() for file in df.inputFiles()
    )
    if any(unquote(file).startswith(unquote(target_root)) for file in input_files):
        raise ValueError(
            f"the bars are read from {target.root}; write them to another store"
        )
    return union_frequencies(
        {freq: df.select(*FREQUENCIES[freq].columns) for freq, df in bars.items()}
    )


def compact(bars: Mapping[str, DataFrame], target: BarStore) -> DataFrame:
    """Overwrite ``target`` with the output of ``deduplicate_bars`` and return that output.

    ``target`` must not be the source store. Rows with a null symbol or bob are quarantined in ``NULL_KEY_BARS``.
    """
    source_bars = _select_source_columns(bars, target)
    has_key = all_not_null(*BAR_KEY)
    deduplicated_bars = materialize(deduplicate_bars(source_bars.where(has_key)))
    _write_with_quarantine(
        target,
        list(bars),
        deduplicated_bars,
        source_bars.where(~has_key),
        NULL_KEY_BARS,
    )
    return deduplicated_bars


def bar_validation_errors() -> Column:
    """Return the comma-separated names of the rules a bar fails, empty if valid. Requires a ``freq`` column."""
    open_, close, high, low = map(col, PRICES)
    has_invalid_duration = (col("freq") == INTRADAY.name) & (
        col("eob") != add_micros("bob", QUARTER_HOUR)
    )
    rules = {
        "null_key": ~all_not_null(*BAR_KEY, "eob"),
        "null_value": ~all_not_null(*BAR_VALUES),
        "bad_price": least(*PRICES) <= 0,
        "bad_range": (greatest(open_, close, low) > high) | (least(open_, close) < low),
        "negative_size": least("volume", "amount") < 0,
        "bad_span": (col("eob") <= col("bob")) | has_invalid_duration,
    }
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )


def audit(bars: Mapping[str, DataFrame], target: BarStore) -> DataFrame:
    """Overwrite ``target``, which must not be the source store, with the valid bars and return the invalid ones.

    Invalid bars are written to its ``INVALID_BARS`` quarantine table with a ``problems`` column.
    """
    checked_bars = _select_source_columns(bars, target).withColumn(
        "problems", bar_validation_errors()
    )
    is_valid = col("problems") == ""
    _write_with_quarantine(
        target,
        list(bars),
        checked_bars.where(is_valid),
        checked_bars.where(~is_valid),
        INVALID_BARS,
    )
    return target.quarantine(INVALID_BARS).read()
