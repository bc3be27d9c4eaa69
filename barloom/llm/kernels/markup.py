"""Split HTML into lines of text and classify each line by its markup. Malformed HTML is tolerated."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Zones assigned to lines based on their markup: unclassified, inside the article, article body text, and
# site boilerplate.
UNMARKED, IN_ARTICLE, PROSE, FURNITURE = range(4)

INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
EMPTY_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dt figcaption li p pre td th".split()
)

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related share sidebar social sponsor sponsored subscribe".split()
)

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<closing>/?)(?P<name>[a-z][^\s/<>]*+)(?P<attributes>{_ATTRIBUTES})>"
    r"|<[!?][^<>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_CLASS_ID_ROLE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Keep names like "has-sidebar" as one token: they describe the surrounding layout, not the element itself.
_WORD = re.compile(r"(?:has|with|no)[-_][\w-]+|[a-z]+")
# On an article, a class like "tag-cookies" indicates the topic, not boilerplate.
_TAXONOMY_CLASS = re.compile(r"(?<![\w-])(?:category|tag)-[\w-]+", re.IGNORECASE)

# Inside an article's own header, only the headings are content.
_ARTICLE_HEADER = FURNITURE + 1


def _classify_zone(name: str, attributes: str, parent_zone: int) -> int:
    if name == "main":
        return IN_ARTICLE
    if parent_zone == FURNITURE or name in BOILERPLATE_TAGS:
        return FURNITURE
    if name == "article":
        attributes = _TAXONOMY_CLASS.sub("", attributes)
    is_root = name in ("html", "body")
    words = (
        set(_WORD.findall(" ".join(_CLASS_ID_ROLE.findall(attributes.lower()))))
        if attributes and not is_root
        else ()
    )
    if not BOILERPLATE_WORDS.isdisjoint(words):
        return FURNITURE
    if name == "header" or "header" in words:
        return FURNITURE if parent_zone == UNMARKED else _ARTICLE_HEADER
    if (parent_zone == IN_ARTICLE and name in PROSE_TAGS) or (
        parent_zone == _ARTICLE_HEADER and name in HEADING_TAGS
    ):
        return PROSE
    return IN_ARTICLE if name == "article" else parent_zone


class _TextBlockParser:
    """Collects lines from text and tag events in document order, tracking the stack of open elements."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.zones = bytearray()
        self._open: list[tuple[str, int]] = [("", UNMARKED)]
        self._n_open: Counter = Counter()
        self._text: list[str] = []
        self._line_zone = UNMARKED

    def text(self, text: str) -> None:
        """Append text to the current line, skipping inline boilerplate within content without splitting the line."""
        if text and (self._open[-1][1] != FURNITURE or self._line_zone == FURNITURE):
            self._text.append(unescape(text))

    def end_line(self) -> None:
        if self._text and (line := " ".join("".join(self._text).split())):
            self.lines.append(line)
            self.zones.append(min(self._line_zone, FURNITURE))
        self._text.clear()

    def tag(self, name: str, attributes: str, is_closing: bool) -> None:
        if is_closing or (name in OPTIONAL_END_TAGS and self._open[-1][0] == name):
            self._close(name)
        if (
            not is_closing
            and name not in EMPTY_TAGS
            and not (name == "svg" and attributes.endswith("/"))
        ):
            self._open.append(
                (name, _classify_zone(name, attributes, self._open[-1][1]))
            )
            self._n_open[name] += 1
        if name not in INLINE_TAGS:
            self.end_line()
            self._line_zone = self._open[-1][1]

    def _close(self, name: str) -> None:
        """Close the innermost ``name`` element and its unclosed descendants. Unmatched end tags are ignored."""
        closed_tag = None
        while closed_tag != name and self._n_open[name]:
            closed_tag, _ = self._open.pop()
            self._n_open[closed_tag] -= 1


def text_lines(html: str) -> tuple[list[str], bytes]:
    """Return the page's text blocks and their zones, with entities decoded and whitespace collapsed."""
    parser, position = _TextBlockParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.text(html[position : markup.start()])
        position = markup.end()
        if markup["name"]:
            parser.tag(
                markup["name"].lower(), markup["attributes"], bool(markup["closing"])
            )
    parser.text(html[position:])
    parser.end_line()
    return parser.lines, bytes(parser.zones)
