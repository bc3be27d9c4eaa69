r"""A chat template and a deterministic parser for its grammar.

    conversation = turn*
    turn         = "[SYSTEM]" text "[/SYSTEM]" | "[INST]" text "[/INST]" | "<s>" text "</s>"
                 | "[ROLE]" text "[SAYS]" text "[/ROLE]"
    text         = (a backslash and any character | any other character that does not start a marker)*

The [ROLE] form encodes any other role by name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
END_ROLE = "[/ROLE]"

_MARKER = re.compile(
    "|".join(map(re.escape, sum(MARKERS.values(), (ROLE, SAYS, END_ROLE))))
)
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)
_TOKEN = re.compile(rf"\\.|({_MARKER.pattern})", re.DOTALL)
_OPENING_MARKER_LOOKUP = {
    opening: (role, closing) for role, (opening, closing) in MARKERS.items()
}


class GrammarError(ValueError):
    """Raised when text does not conform to the chat template grammar."""


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` are the offsets of its escaped text in the input string."""

    role: str
    text: str
    start: int
    end: int


def unescape(text: str) -> str:
    return _ESCAPE.sub(r"\1", text)


def _expect_marker(formatted: str, start: int, expected: str) -> int:
    """Return the offset of the next marker. Raise ``GrammarError`` if it is missing or is not ``expected``."""
    marker = next(
        (token for token in _TOKEN.finditer(formatted, start) if token[1]), None
    )
    if marker is None or marker[1] != expected:
        raise GrammarError(f"expected {expected} after offset {start}")
    return marker.start()


def parse(formatted: str) -> list[Turn]:
    turns, position = [], 0
    while position < len(formatted):
        opening = _MARKER.match(formatted, position)
        if opening and opening[0] in _OPENING_MARKER_LOOKUP:
            (role, closing), start = _OPENING_MARKER_LOOKUP[opening[0]], opening.end()
        elif opening and opening[0] == ROLE:
            role_end = _expect_marker(formatted, opening.end(), SAYS)
            role = unescape(formatted[opening.end() : role_end])
            closing = END_ROLE
            start = role_end + len(SAYS)
        else:
            raise GrammarError(f"expected a turn at offset {position}")
        end = _expect_marker(formatted, start, closing)
        turns.append(Turn(role, unescape(formatted[start:end]), start, end))
        position = end + len(closing)
    return turns


def is_round_trip_safe(formatted: str, turns: Sequence[tuple[str, str]]) -> bool:
    """Return whether parsing ``formatted`` recovers exactly the (role, text) pairs in ``turns``."""
    try:
        return [(turn.role, turn.text) for turn in parse(formatted)] == list(turns)
    except GrammarError:
        return False


def _escape_markers(text: str) -> str:
    """Insert a backslash inside each marker so that tokenizers do not recognize it either."""
    return _MARKER.sub(lambda marker: f"{marker[0][0]}\\{marker[0][1:]}", text)


def _escape_fully(text: str) -> str:
    return _escape_markers(text.replace("\\", "\\\\"))


def render(role: str, text: str) -> str:
    """Render one turn with the minimum escaping needed to round-trip through the parser."""
    for escape in (str, _escape_markers, _escape_fully):
        opening, closing = MARKERS.get(role) or (ROLE + escape(role) + SAYS, END_ROLE)
        if is_round_trip_safe(
            rendered := opening + escape(text) + closing, [(role, text)]
        ):
            return rendered
    raise GrammarError("the template's markers overlap, so no escaping is enough")
