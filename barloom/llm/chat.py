"""Render conversations with a chat template and validate the output with a round-trip parse."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.kernels.chat_grammar import GrammarError, parse, render, unescape
from barloom.operators.skew import find_hot_groups

MAX_PART_CHARS = 1 << 18
TRAINED_ROLE = "assistant"

_BATCH_ROWS = 256
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "formatted": pa.string(),
        "loss_spans": _SPANS_TYPE,
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_PARTIAL_DIGESTS_SCHEMA = pa.schema(
    [*_PARTS_SCHEMA, ("digest", pa.struct(_DIGESTS_SCHEMA))]
)

Batches = Iterator[pa.RecordBatch]


def _iter_conversations(
    batches: Batches,
) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """Lazily group consecutive rows by conv_id, without buffering an entire conversation."""
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )


def _as_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    return (
        pa.record_batch(list(zip(*chunk)), schema)
        for chunk in batched(rows, _BATCH_ROWS)
    )


def _checked(
    source_turns: list[tuple[str, str]], rendered: list[str]
) -> tuple[str, list[tuple[int, int]]]:
    """Concatenate rendered turns, check that they parse back to the source, and return the text and its loss spans."""
    formatted = "".join(rendered)
    parsed_turns = parse(formatted)
    if [(turn.role, turn.text) for turn in parsed_turns] != source_turns:
        raise GrammarError("turns that read back alone do not read back together")
    return formatted, [
        (turn.start, turn.end) for turn in parsed_turns if turn.role == TRAINED_ROLE
    ]


def _parts(
    conv_id: int | None, rows: Iterator[dict], max_chars: int
) -> Iterator[tuple]:
    source_turns = []
    rendered = []
    n_chars = 0
    is_whole = True
    for row in rows:
        if n_chars >= max_chars:
            yield conv_id, row["place"] - 1, False, *_checked(source_turns, rendered)
            source_turns = []
            rendered = []
            n_chars = 0
            is_whole = False
        source_turns.append((row["role"], row["text"]))
        rendered.append(render(*source_turns[-1]))
        n_chars += len(rendered[-1])
    yield conv_id, row["place"], is_whole and not row["is_spread"], *_checked(
        source_turns, rendered
    )


def _format_batches(max_chars: int, batches: Batches) -> Batches:
    parts = (
        part
        for conv_id, rows in _iter_conversations(batches)
        for part in _parts(conv_id, rows, max_chars)
    )
    return _as_batches(parts, _PARTS_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    n_chars = 0
    for part in parts:
        for turn in parse(part["formatted"]):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        loss_text = "".join(
            unescape(part["formatted"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        n_chars += len(part["formatted"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
    )


def _digest_single_part_conversations(batches: Batches) -> Batches:
    def digest_if_whole(part: dict) -> tuple:
        if part["is_whole"]:
            return (
                part["conv_id"],
                part["part"],
                True,
                "",
                [],
                _digest_conversation(part["conv_id"], [part]),
            )
        return *part.values(), None

    return _as_batches(
        (digest_if_whole(part) for batch in batches for part in batch.to_pylist()),
        _PARTIAL_DIGESTS_SCHEMA,
    )


def _finalize_digests(batches: Batches) -> Batches:
    def finalize_digest(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        first = next(parts)
        return (
            tuple(first["digest"].values())
            if first["is_whole"]
            else _digest_conversation(conv_id, chain([first], parts))
        )

    return _as_batches(
        (
            finalize_digest(*conversation)
            for conversation in _iter_conversations(batches)
        ),
        _DIGESTS_SCHEMA,
    )


def format_conversations(
    turns: DataFrame, max_part_chars: int = MAX_PART_CHARS
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, is_whole, formatted, loss_spans).

    Each turn is rendered, reparsed and escaped further until it round-trips. ``loss_spans`` are the code point
    ranges of ``formatted`` that contain assistant text. Most conversations produce one row, with ``is_whole`` set.
    Those that exceed ``max_part_chars`` are split at turn boundaries into rows ordered by ``part``, and those with
    too many turns for one task are range-partitioned across several. Memory use depends only on
    ``max_part_chars`` and the longest turn.

    A null role or text is treated as empty, and null conv_ids form one conversation. Rows are ordered by turn
    (nulls last), then by role and text; duplicate rows are kept as separate turns. Other columns are ignored,
    and empty input returns no rows.
    """
    if max_part_chars < 1:
        raise ValueError("max_part_chars must be at least 1")
    filled_columns = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(col("conv_id").cast("long"), "turn", *filled_columns)
    sort_keys = ["conv_id", asc_nulls_last("turn"), "role", "text"]

    def format_partitions(partitioned_df: DataFrame, is_spread: bool) -> DataFrame:
        helper_columns = {
            "place": monotonically_increasing_id(),
            "is_spread": lit(is_spread),
        }
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumns(
            helper_columns
        )
        return sorted_df.mapInArrow(
            partial(_format_batches, max_part_chars), from_arrow_schema(_PARTS_SCHEMA)
        )

    hot_groups = find_hot_groups(rows, ["conv_id"])
    if hot_groups is None:
        return format_partitions(rows.repartition("conv_id"), False)
    skewed_df = format_partitions(
        rows.where(hot_groups.condition).repartitionByRange(
            hot_groups.n_tasks, *sort_keys
        ),
        True,
    )
    return format_partitions(
        rows.where(~hot_groups.condition).repartition("conv_id"), False
    ).union(skewed_df)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and hash their content, for comparison with the source or another copy.

    Returns one row per conv_id with ``n_turns``, ``turns_sha256`` (of each role and text, each followed by a
    newline), ``loss_chars`` and ``loss_sha256`` (of the unescaped text under the loss mask) and ``formatted_chars``.
    Text is shuffled only for multi-part conversations. SHA-256 cannot be parallelized, so each of those is
    streamed through a single task, one part at a time.
    """
    partial_digests = formatted.select(_PARTS_SCHEMA.names).mapInArrow(
        _digest_single_part_conversations, from_arrow_schema(_PARTIAL_DIGESTS_SCHEMA)
    )
    sorted_df = partial_digests.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(_finalize_digests, from_arrow_schema(_DIGESTS_SCHEMA))
