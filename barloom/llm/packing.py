"""Pack tokenized documents into full training sequences that each match the target source mixture.

Each source is a queue of its documents' tokens, ordered by document id. Deficit round-robin merges the queues
into one stream, which is split into sequences. A document's position in the stream depends on its token offset
in its queue, so the work is parallelized by document regardless of source size.

Tasks hold the quanta for a bounded number of queues. Any remaining sources are interleaved in one shared queue
by a second deficit round-robin, computed from a table of their totals so it scales to any number of sources.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from barloom.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    text_slices,
    ragged_indices,
)
from barloom.llm.kernels.round_robin import WeightedRoundRobin
from barloom.llm.kernels.tokens import TEXT_BATCH_BYTES, Encoder, can_encode_by_word
from barloom.llm.prefix_sums import prefix_sums
from barloom.llm.staging import stage
from barloom.operators.skew import top_n_rows

MAX_QUEUES = 256
_ID_BATCH_BYTES = 2 << 20
_PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"

Batches = Iterator[pa.RecordBatch]


def _encode(
    definition: Broadcast, by_word: bool, end_id: int, dtype: str, batches: Batches
) -> Batches:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(definition.value, by_word, end_id, dtype)
        for batch_slice in text_slices(batch["text"], TEXT_BATCH_BYTES):
            yield batch[batch_slice].drop_columns("text").append_column(
                "ids", encoder.encode(batch["text"][batch_slice])
            )
            # Otherwise Arrow's pool retains memory from freed word tables for the lifetime of the Spark worker.
            pa.default_memory_pool().release_unused()


def _tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int
) -> tuple[DataFrame, str]:
    """Tokenize and stage the documents using the narrowest dtype that fits. Return the DataFrame and dtype."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else "<u4"
    )
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    encode = partial(
        _encode, broadcast_definition, can_encode_by_word(definition), end_id, dtype
    )
    source = coalesce(col("source").cast("string"), lit("")).alias("source")
    texts = docs.select(col("doc_id").cast("long"), source, "text")
    tokenized = texts.mapInArrow(encode, "doc_id long, source string, ids binary")
    n_tokens = (F.length("ids") / np.dtype(dtype).itemsize).cast("long")
    metadata_cols = {
        "doc_tokens": n_tokens,
        "digest": xxhash64("ids"),
        "row_id": monotonically_increasing_id(),
    }
    return stage(tokenized.withColumns(metadata_cols), "tokens"), dtype


def _plan_queues(
    tokenized: DataFrame,
    weights: Mapping[str, float],
    tokens_per_round: int,
    max_queues: int,
) -> tuple[Column, WeightedRoundRobin]:
    """Return the queue index column and round-robin schedule. Sources beyond ``max_queues`` share an extra queue."""
    source_totals = tokenized.rollup("source").agg(F.sum("doc_tokens").alias("tokens"))
    priority = [
        col("source").isNotNull(),
        ~col("source").isin(list(weights)),
        desc("tokens"),
        "source",
    ]
    token_counts = dict(
        top_n_rows(
            source_totals, max(max_queues, len(weights)) + 1, *priority
        ).collect()
    )
    total_tokens = token_counts.pop(None, 0)
    sources = sorted(token_counts)
    token_counts[None] = total_tokens - sum(token_counts.values())

    remaining_share = max(1 - sum(weights.get(name, 0) for name in sources), 0)
    unweighted_tokens = (
        sum(n for name, n in token_counts.items() if name not in weights) or 1
    )
    shares = [
        weights.get(name, remaining_share * token_counts[name] / unweighted_tokens)
        for name in [*sources, None]
    ]
    queue_totals = [token_counts[name] for name in [*sources, None]]
    rounds = WeightedRoundRobin(
        queue_totals, shares if any(shares) else [1] * len(shares), tokens_per_round
    )
    position = array_position(lit(sources).cast("array<string>"), col("source"))
    return pmod(position - 1, lit(len(sources) + 1)), rounds


def _make_segment(start: Column, queue_offset: Column, length: Column) -> Column:
    """Build a struct for a token range that is contiguous in both its document and its queue."""
    return struct(
        start.cast("long").alias("start"),
        queue_offset.alias("before"),
        length.alias("length"),
    )


def _interleave_sources(docs: DataFrame, rounds: WeightedRoundRobin) -> DataFrame:
    """Interleave the shared queue's sources and return (row_id, queue, stretches) for each document.

    ``docs`` must have ``before`` offsets computed in source order. Each source is credited an equal fraction of
    its tokens in every round of the queue. Initial deficits are staggered by hash; otherwise small sources of
    equal size would all emit in the same rounds and crowd out the others.
    """
    n_rounds = lit(int(rounds.n_rounds[-1])).cast("long")
    source_totals = docs.groupBy("source").agg(
        F.min("before").alias("base"), F.sum("doc_tokens").alias("total")
    )
    docs = docs.join(
        stage(source_totals, "source-totals").hint("shuffle_hash"), "source"
    )
    doc_offset = col("before") - col("base")
    size = col("doc_tokens")
    total = col("total")
    deficit = pmod(xxhash64("source"), n_rounds)

    def get_round(token_idx: Column) -> Column:
        return call_function(
            "div",
            (doc_offset + token_idx + 1).cast("decimal(19)") * n_rounds - deficit - 1,
            total,
        )

    def get_round_offset(round_idx: Column) -> Column:
        return (
            call_function(
                "div", round_idx.cast("decimal(19)") * total + deficit, n_rounds
            )
            - doc_offset
        )

    # A source with less than one token per round skips most rounds, so derive its rounds from its tokens.
    token_rounds = transform(sequence(lit(0), size - 1), get_round)
    active_rounds = when(total < n_rounds, token_rounds).otherwise(
        sequence(get_round(lit(0)), get_round(size - 1))
    )
    start = greatest(get_round_offset(col("round")), lit(0))
    end = least(get_round_offset(col("round") + 1), size)
    segments = docs.withColumn("round", explode(active_rounds))
    segments = segments.select(
        "row_id",
        "queue",
        "round",
        "before",
        start.alias("start"),
        (end - start).alias("length"),
    )
    segment_offsets = prefix_sums(segments, ["round", "before"], col("length"))
    segment = _make_segment(
        col("row.start"), col("before") + int(rounds.totals[:-1].sum()), col("weight")
    )
    return segment_offsets.groupBy("row.row_id", "row.queue").agg(
        sort_array(collect_list(segment)).alias("stretches")
    )


def _assign_queue_offsets(
    tokenized: DataFrame, queue: Column, rounds: WeightedRoundRobin
) -> DataFrame:
    """Return (row_id, queue, stretches) with each document's token offsets in the concatenated queues."""
    is_shared = col("queue") == len(rounds.totals) - 1
    doc_sizes = tokenized.select(
        "row_id", queue.alias("queue"), "source", "doc_id", "digest", "doc_tokens"
    )
    doc_sizes = doc_sizes.withColumn("source", when(is_shared, col("source")))
    offsets = prefix_sums(
        doc_sizes, ["queue", "source", "doc_id", "digest", "row_id"], col("doc_tokens")
    )
    offsets = offsets.select(
        "row.row_id", "row.queue", "row.source", "row.doc_tokens", "before"
    )
    single_segment = array(
        _make_segment(lit(0), col("before"), col("doc_tokens"))
    ).alias("stretches")
    dedicated = offsets.where(~is_shared).select("row_id", "queue", single_segment)
    return (
        dedicated.unionByName(_interleave_sources(offsets.where(is_shared), rounds))
        if rounds.totals[-1]
        else dedicated
    )


def _split_into_pieces(
    rounds: WeightedRoundRobin, window: int, dtype: str, batches: Batches
) -> Batches:
    for batch in batches:
        for batch_slice in text_slices(batch["ids"], _ID_BATCH_BYTES):
            docs = batch[batch_slice]
            doc_idx, _ = ragged_indices(docs["stretches"].value_lengths().to_numpy())
            segment_starts, offsets, lengths = (
                field.to_numpy() for field in docs["stretches"].flatten().flatten()
            )
            queue = docs["queue"].to_numpy()[doc_idx]
            pieces = rounds.place(
                queue, offsets - sizes_to_offsets(rounds.totals)[queue], lengths
            ).cut_at_multiples(window)
            ids = binary_array(
                flatten_bytes(docs["ids"])[0].view(dtype).astype("<u4"),
                sizes_to_offsets(pieces.length),
            )
            metadata = docs.select(["doc_id", "source", "doc_tokens"]).take(
                doc_idx[pieces.doc]
            )
            piece_starts = segment_starts[pieces.doc] + pieces.start
            columns = [
                *metadata.columns,
                piece_starts,
                pieces.length,
                *np.divmod(pieces.position, window),
                ids,
            ]
            yield pa.record_batch(
                columns,
                [
                    *metadata.column_names,
                    "start",
                    "length",
                    "sequence_id",
                    "offset",
                    "ids",
                ],
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 2048,
    end_id: int = 1,
    weights: Mapping[str, float] | None = None,
    windows_per_round: int = 1,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Tokenize (doc_id, source, text) rows and split them into pieces that fill sequences of ``window`` tokens.

    Each text is encoded with the given ``tokenizers`` file and terminated by ``end_id``. Every token belongs to
    exactly one piece: (doc_id, source, doc_tokens, start in the document, length, sequence_id, offset in the
    sequence, ids as little-endian 32-bit integers). Only the last sequence may be short.

    ``weights`` sets each source's share of a sequence. Unweighted sources split the remainder by size, so without
    weights every sequence matches the corpus mixture to within one token per queue. An exhausted source's share
    is redistributed to the rest. Setting ``windows_per_round`` above 1 makes pieces proportionally longer, and
    the mixture then holds over that many sequences. The ``max_queues`` weighted or largest sources get dedicated
    queues. All others are interleaved in one extra queue, where each emits its share of every round to within one
    token. Their rounding errors accumulate, so these rounds align only approximately with sequence boundaries.

    A null text is treated as empty (one token long) and a null source as the empty string. Long texts are not
    truncated. Null ids sort first, and rows sharing an id are not deduplicated, even if identical. Other columns
    are ignored, and empty input returns no rows.
    """
    weights = dict(weights or {})
    if min(window, windows_per_round, max_queues) < 1 or not all(
        weight > 0 for weight in weights.values()
    ):
        raise ValueError(
            "window, windows_per_round, max_queues and all weights must be positive"
        )
    tokenized, dtype = _tokenize(docs, tokenizer_file, end_id)
    queue, rounds = _plan_queues(
        tokenized, weights, window * windows_per_round, max_queues
    )
    with_offsets = tokenized.join(
        _assign_queue_offsets(tokenized, queue, rounds).hint("shuffle_hash"), "row_id"
    )
    return with_offsets.drop("row_id", "digest").mapInArrow(
        partial(_split_into_pieces, rounds, window, dtype), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_to: int = 0, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into (sequence_id, ids, piece_lengths) training rows.

    Sequences shorter than ``pad_to`` tokens are right-padded with ``pad_id``; longer ones are not truncated.
    Any tokens beyond the sum of ``piece_lengths`` are padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces).withColumn("ids", ids)
    pad_bytes = pad_id.to_bytes(4, "little")
    padded_ids = rpad(
        "ids", greatest(F.length("ids"), lit(pad_to * len(pad_bytes))), lit(pad_bytes)
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )
