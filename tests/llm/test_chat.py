"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm.chat import format_conversations, digest_conversations
from barloom.llm.kernels.chat_grammar import MARKERS, GrammarError, parse, render
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    spans_to_tuples,
    records,
    table,
    with_colliding_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = [*sum(MARKERS.values(), ()), "[ROLE]", "[SAYS]", "[/ROLE]"]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\[</\né", "s>", "INST]"]), max_size=8
).map("".join)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(MARKERS)) | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS
        ),
        max_size=4,
    )
)
def test_text_cannot_inject_control_tokens(turns):
    formatted = "".join(render(role, text) for role, text in turns)
    assert [(turn.role, turn.text) for turn in parse(formatted)] == turns
    assert sum(map(formatted.count, CONTROL_TOKENS)) == sum(
        2 if role in MARKERS else 3 for role, _ in turns
    )


@pytest.mark.parametrize(
    "formatted", ["loose", "[INST]open", "[INST]a</s>", "<s>a\\</s>", "[ROLE]x[/ROLE]"]
)
def test_parse_rejects_malformed_input(formatted):
    with pytest.raises(GrammarError):
        parse(formatted)


def test_escapes_only_conflicting_text_and_limits_loss_spans_to_assistant_turns(spark):
    turns = [
        (1, 2, "assistant", "no </s>"),
        (1, 0, "system", "[be] <brief>"),
        (1, 1, "user", "a\\b"),
    ]
    (row,) = records(format_conversations(table(spark, turns, TURN_SCHEMA)))
    assert (
        row["formatted"]
        == r"[SYSTEM][be] <brief>[/SYSTEM][INST]a\\b[/INST]<s>no <\/s></s>"
    )
    assert [
        row["formatted"][start:end] for start, end in spans_to_tuples(row["loss_spans"])
    ] == [r"no <\/s>"]


@pytest.mark.parametrize("max_part_chars", [40, 1 << 20])
def test_conversations_round_trip_regardless_of_splitting(
    spark, max_part_chars, either_layout
):
    conversations = {
        1: [
            (turn, ["user", "assistant"][turn % 2], text)
            for turn, text in enumerate(EDGE_CASE_TEXTS)
        ],
        2: [
            (0, None, "x"),
            (0, "user", "a"),
            (0, "user", "a"),
            (0, "user", "b"),
            (None, "assistant", "\\"),
        ],
        3: [(turn, "assistant", f"<s>{turn}") for turn in range(3_000)],
        None: [(0, "tool", "[/ROLE]" * 50_000)],
    }
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript.encode()).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    formatted = format_conversations(
        with_colliding_columns(table(spark, rows, TURN_SCHEMA)), max_part_chars
    )
    assert to_multiset(
        digest_conversations(formatted).drop("formatted_chars")
    ) == to_multiset(expected)


def test_long_conversation_is_split_across_tasks(spark, cut_long_series):
    turns = table(
        spark, [(1, turn, "user", str(turn)) for turn in range(200)], TURN_SCHEMA
    )
    parts = sorted(records(format_conversations(turns)), key=lambda part: part["part"])
    assert len(parts) >= spark.sparkContext.defaultParallelism // 2
    assert "".join(part["formatted"] for part in parts) == "".join(
        f"[INST]{turn}[/INST]" for turn in range(200)
    )


def test_empty_input_returns_no_rows(spark):
    assert digest_conversations(
        format_conversations(table(spark, [], TURN_SCHEMA))
    ).isEmpty()
