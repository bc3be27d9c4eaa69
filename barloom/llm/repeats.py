"""Remove byte sequences that already occur in an earlier document (suffix-array deduplication).

Repeats are found by merging Burrows-Wheeler transforms (BWTs). A corpus-wide merge would need one shuffle per
byte of the minimum match length, so the corpus is first partitioned losslessly into groups that fit in a task:

1. Assign each window an anchor. Skip windows whose anchor occurs in no other text, as they cannot be repeats.
2. Extract the remaining windows as fragments and group them by anchor to co-locate identical windows.
3. Within each group, build a BWT per shard of fragments and merge them. An interval of rows with a long enough
   common prefix is one repeated substring, owned by the document with the smallest id.

Only the earliest copy of each text is processed, and each distinct fragment is transformed once. Anchors are
used only for partitioning: a collision adds a little work but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from barloom.llm.kernels.anchors import anchor_runs, compare_owners
from barloom.llm.kernels.arrays import (
    flatten_bytes,
    run_starts,
    text_slices,
    ragged_indices,
)
from barloom.llm.kernels.bwt import smallest_owners
from barloom.llm.rows import MAX_ID, id_or_max, unpack_row
from barloom.llm.spans import merge_spans, replace_runs
from barloom.llm.staging import choose_group_count, stage
from barloom.operators.skew import join_side_table
from barloom.session import materialize

COMBINED_TEXT_BYTES = 4 << 20
BUCKET_TEXT_BYTES = 8 << 20
GROUP_BYTES = 1 << 20
MAX_LENGTH = 10_000

_OCCURRENCE_COLUMNS = ("tags", "text_hashes", "are_shared")
_OCCURRENCES_SCHEMA = (
    "bucket long, tags array<int>, text_hashes array<long>, are_shared array<boolean>"
)
_SPAN_COLUMNS = ("owner", "text_hash", "start", "end")
_SPANS_SCHEMA = "owner long, text_hash long, start long, end long"
_FRAGMENTS_SCHEMA = f"{_SPANS_SCHEMA}, tag int, fragment binary"

Batches = Iterator[pa.RecordBatch]


def _bucket_anchors(length: int, n_buckets: int, batches: Batches) -> Batches:
    """Hash-partition the anchors of distinct texts into buckets.

    One representative occurrence goes to the anchor's own bucket. If the anchor is already known to be shared,
    its other occurrences are salted with their text hash so that common passages do not cause skew.
    """
    for batch in batches:
        texts = batch.take(
            np.unique(batch["text_hash"].to_numpy(), return_index=True)[1]
        )
        for chunk in text_slices(texts["bytes"], COMBINED_TEXT_BYTES):
            runs = anchor_runs(texts["bytes"][chunk], length)
            hashes = texts["text_hash"][chunk].to_numpy()[runs.row]
            is_shared, is_representative = compare_owners(runs.anchor, hashes)
            buckets = (
                (runs.anchor >> 32).view(np.int64)
                ^ np.where(is_representative, 0, hashes)
            ) % n_buckets
            indices = np.flatnonzero(is_shared | is_representative)
            indices = indices[
                np.argsort(
                    buckets[indices].astype(np.min_scalar_type(n_buckets)),
                    kind="stable",
                )
            ]
            starts = np.flatnonzero(run_starts(buckets[indices]))
            offsets = pa.array(np.append(starts, len(indices)), pa.int32())
            columns = (
                pa.ListArray.from_arrays(offsets, values[indices])
                for values in (runs.tag, hashes, is_shared)
            )
            yield pa.record_batch(
                [buckets[indices[starts]], *columns], ["bucket", *_OCCURRENCE_COLUMNS]
            )


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return the tags of each text's shared anchors. The bucket accounts for the anchor bits missing from the tag."""
    tag, text_hash, is_shared = (
        pc.list_flatten(bucket[name]).to_numpy() for name in _OCCURRENCE_COLUMNS
    )
    tags = pa.table({"text_hash": text_hash, "tag": tag}).filter(
        is_shared | compare_owners(tag, text_hash)[0]
    )
    by_text = tags.group_by("text_hash", use_threads=False).aggregate(
        [("tag", "distinct")]
    )
    return by_text.rename_columns(["text_hash", "tags"])


def _distinct_fragments(
    fragments: pa.Array, owners: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct fragments, the minimum owner id of each, and each row's dictionary index."""
    encoded = fragments.dictionary_encode()
    indices = encoded.indices.to_numpy()
    min_owners = np.full(len(encoded.dictionary), MAX_ID)
    np.minimum.at(min_owners, indices, owners)
    return encoded.dictionary, min_owners, indices


def _deduplicate_within_batches(batches: Batches) -> Batches:
    """Null out fragments that also occur under a smaller owner id in the batch, to avoid shuffling known repeats."""
    for batch in batches:
        owners = batch["owner"].to_numpy()
        _, min_owners, indices = _distinct_fragments(batch["fragment"], owners)
        deduplicated = pc.if_else(
            pa.array(owners > min_owners[indices]), None, batch["fragment"]
        )
        yield batch.drop_columns("fragment").append_column("fragment", deduplicated)


def _extract_fragments(length: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in text_slices(batch["bytes"], COMBINED_TEXT_BYTES):
            docs = batch[chunk]
            runs = anchor_runs(docs["bytes"], length)
            shared_indices = np.flatnonzero(
                pc.is_in(pa.array(runs.tag), docs["tags"].flatten())
            )
            row, start, end = (
                runs.row[shared_indices],
                runs.start[shared_indices],
                runs.end[shared_indices],
            )
            texts = docs["bytes"].to_pylist()
            fragments = (
                texts[i][a:b]
                for i, a, b in zip(row.tolist(), start.tolist(), end.tolist())
            )
            columns = [
                docs["owner"].take(row),
                docs["text_hash"].take(row),
                start,
                end,
                runs.tag[shared_indices],
            ]
            yield pa.record_batch(
                [*columns, pa.array(fragments, pa.binary())],
                [*_SPAN_COLUMNS, "tag", "fragment"],
            )


def _find_repeated_spans(length: int, group: pa.Table) -> pa.Table:
    """For each fragment, return the span covering its windows that also occur under a smaller owner id."""
    owners = group["owner"].to_numpy()
    starts = group["start"].to_numpy()
    distinct, min_owners, indices = _distinct_fragments(
        group["fragment"].combine_chunks(), owners
    )
    data, offsets = flatten_bytes(distinct)
    first_owners = smallest_owners(data, offsets, min_owners, length)
    row, position = ragged_indices(np.diff(offsets)[indices] - length + 1)
    is_repeat = first_owners[offsets[indices][row] + position] < owners[row]
    row = row[is_repeat]
    position = position[is_repeat]
    is_first = run_starts(row)
    hits = row[is_first]
    first = position[is_first]
    last = position[np.roll(is_first, -1)]
    spans = group.select(["owner", "text_hash"]).take(hits)
    return spans.append_column("start", [starts[hits] + first]).append_column(
        "end", [starts[hits] + last + length]
    )


def _flag_duplicates(texts: DataFrame) -> DataFrame:
    """Return (owner, text_hash, n_bytes) per text, with ``is_copy`` set if a smaller owner id has the same text."""
    metadata_columns = [
        F.length("bytes").cast("long").alias("n_bytes"),
        unhex(sha2("bytes", 256)).alias("digest"),
    ]
    metadata = stage(
        texts.select("owner", "text_hash", *metadata_columns).distinct(), "texts"
    )
    digest_stats = metadata.groupBy("digest").agg(
        F.min("owner").alias("first"), count("*").alias("n_copies")
    )
    joined = join_side_table(
        metadata, digest_stats.where(col("n_copies") > 1), ["digest"], "left"
    )
    is_duplicate = col("owner") > coalesce("first", "owner")
    return joined.select("owner", "text_hash", "n_bytes", is_duplicate.alias("is_copy"))


def _find_candidate_fragments(
    texts: DataFrame, originals: DataFrame, length: int
) -> DataFrame:
    """Extract fragments of ``originals`` covering every window whose anchor occurs in multiple distinct texts."""
    n_bytes = originals.agg(F.sum("n_bytes")).first()[0]
    bucketize = partial(
        _bucket_anchors,
        length,
        choose_group_count(texts.sparkSession, n_bytes, BUCKET_TEXT_BYTES),
    )
    occurrences = texts.select("text_hash", "bytes").mapInArrow(
        bucketize, _OCCURRENCES_SCHEMA
    )
    shared = occurrences.groupBy("bucket").applyInArrow(
        _find_shared_anchors, "text_hash long, tags array<int>"
    )
    tags = shared.groupBy("text_hash").agg(flatten(collect_list("tags")).alias("tags"))
    tags = stage(
        tags.join(originals.select("owner", "text_hash"), "text_hash"), "anchors"
    )
    tagged = texts.join(tags.hint("shuffle_hash"), ["owner", "text_hash"])
    fragments = tagged.mapInArrow(
        lambda batches: _deduplicate_within_batches(
            _extract_fragments(length, batches)
        ),
        _FRAGMENTS_SCHEMA,
    )
    return stage(fragments, "fragments")


def _deduplicate_across_batches(fragments: DataFrame) -> DataFrame:
    """Deduplicate like ``_deduplicate_within_batches`` but globally, for repetitive texts that fill whole batches."""
    stats = fragments.groupBy("fragment").agg(
        F.min("owner").alias("smallest"), count("*").alias("copies")
    )
    duplicates = stage(
        stats.where(col("copies") > 1).drop("copies"), "copied-fragments"
    )
    deduplicated = when(col("owner") > col("smallest"), None).otherwise(col("fragment"))
    return (
        fragments.join(duplicates, "fragment", "left")
        .withColumn("fragment", deduplicated)
        .select(fragments.columns)
    )


def _split_into_windows(length: int, fragments: DataFrame) -> DataFrame:
    """Explode fragments into individual windows, using each window as its own anchor."""
    exploded = fragments.withColumn(
        "shift", explode(sequence(lit(0), F.length("fragment") - length))
    )
    start = col("start") + col("shift")
    window = substring("fragment", col("shift") + 1, length)
    windows = exploded.withColumns(
        {
            "start": start,
            "end": start + length,
            "tag": F.hash(window),
            "fragment": window,
        }
    )
    return windows.drop("shift").mapInArrow(
        _deduplicate_within_batches, _FRAGMENTS_SCHEMA
    )


def _mitigate_anchor_skew(
    fragments: DataFrame, limit: int, *strategies: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply each strategy in turn to the hot anchors that still have more than ``limit`` fragments."""
    if not strategies:
        return fragments
    pending = fragments.where(col("fragment").isNotNull())
    hot_tags = materialize(
        pending.groupBy("tag").count().where(col("count") > limit).select("tag")
    )
    if not (n_hot := hot_tags.count()):
        return fragments
    skewed, unskewed = (
        join_side_table(pending, hot_tags, ["tag"], how, n_hot)[fragments.columns]
        for how in ("semi", "anti")
    )
    rebalanced = _mitigate_anchor_skew(
        stage(strategies[0](skewed), "hot-fragments"), limit, *strategies[1:]
    )
    return fragments.where(col("fragment").isNull()).union(unskewed).union(rebalanced)


def _find_repeated_runs(
    fragments: DataFrame, duplicates: DataFrame, length: int, group_size: int
) -> DataFrame:
    pending = fragments.where(col("fragment").isNotNull())
    n_groups = choose_group_count(fragments.sparkSession, pending.count(), group_size)
    groups = pending.select(
        "owner",
        "text_hash",
        "start",
        "fragment",
        pmod("tag", lit(n_groups)).alias("group"),
    )
    matches = groups.groupBy("group").applyInArrow(
        lambda group: _find_repeated_spans(length, group), _SPANS_SCHEMA
    )
    spans = matches.unionByName(
        fragments.where(col("fragment").isNull()).select(*_SPAN_COLUMNS)
    )
    spans = spans.union(duplicates.select("owner", "text_hash", lit(0), "n_bytes"))
    by_text = spans.repartition("owner", "text_hash").groupBy("owner", "text_hash")
    return stage(
        by_text.agg(merge_spans(collect_list(struct("start", "end"))).alias("removed")),
        "repeats",
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Add ``removed``, the maximal (start, end) spans of repeated UTF-8 bytes, and ``kept``, the remaining bytes.

    A byte is removed if it is part of a substring of ``min_bytes`` that also occurs in a document with a smaller
    doc_id. Matches use the original input and never cross documents. A span can end mid-character, so ``kept``
    is binary. ``group_bytes`` controls the amount of work per merge and does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Null ids sort last. Rows with the same id,
    including duplicate rows, are not deduplicated against each other. Empty input returns no rows. Existing
    columns with the same names as the added ones are overwritten.
    """
    if not 1 <= min_bytes <= MAX_LENGTH:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_LENGTH}")
    owner = id_or_max().alias("owner")
    text_hash = xxhash64("text").alias("text_hash")
    texts = docs.select(owner, text_hash, col("text").cast("binary").alias("bytes"))
    texts = texts.where(F.length("bytes") >= min_bytes)
    flagged = _flag_duplicates(texts)
    fragments = _find_candidate_fragments(
        texts, flagged.where(~col("is_copy")), min_bytes
    )
    group_size = group_bytes // min_bytes + 1
    strategies = _deduplicate_across_batches, partial(_split_into_windows, min_bytes)
    fragments = _mitigate_anchor_skew(fragments, group_size // 2, *strategies)
    runs = _find_repeated_runs(
        fragments, flagged.where("is_copy"), min_bytes, group_size
    )

    rows = docs.select(owner, text_hash, struct("*").alias("row"))
    rows = rows.join(runs.hint("shuffle_hash"), ["owner", "text_hash"], "left")
    removed_spans = coalesce("removed", array())
    remaining_bytes = replace_runs(
        coalesce("row.text", lit("")).cast("binary"), removed_spans, ""
    ).cast("binary")
    return unpack_row(rows, {"removed": removed_spans, "kept": remaining_bytes})
