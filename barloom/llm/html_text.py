"""Extract the main text of web pages by removing boilerplate shared with neighbouring pages.

Pages with adjacent URLs on a site usually share a template. Each page is paired with the two pages on its host
with the nearest paths, skipping duplicates, near-duplicates and pages that have no line in common with it.
Lines are aligned by longest common subsequence (LCS), and those that align in both pairings are removed.
Requiring both matches prevents a coincidental match from removing article content.

Diffing misses boilerplate that varies between pages, such as adverts and comments, and would remove sentences
that articles legitimately share. Markup rules therefore override the diff: paragraphs inside <article> or
<main> are kept, while content outside them or labelled as boilerplate is removed.

Pairing uses only line hashes and runs in blocks of consecutive URLs, regardless of host size. The text itself
is compressed and shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lower,
    regexp_extract,
    struct,
    trim,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh64_intdigest

from barloom.llm.kernels.alignment import lcs_positions
from barloom.llm.kernels.markup import (
    FURNITURE,
    IN_ARTICLE,
    PROSE,
    UNMARKED,
    text_lines,
)
from barloom.llm.page_partners import pair_pages
from barloom.llm.staging import stage

BLOCK_PAGES = 256

_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*?)(?::[0-9]*)?(?:([/?][^#]*)|#|$)"
_OUTLINE_TYPE = pa.struct(
    {"hashes": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32())}
)
_PACKED_PAGE_TYPE = pa.struct({"lines": pa.binary(), "zones": pa.binary()})
_MAIN_TEXT_TYPE = pa.struct(
    {"text": pa.string(), "n_shared_lines": pa.int64(), "n_marked_lines": pa.int64()}
)


def _parse_pages(pages: pa.Array) -> Iterator[tuple[list[str], bytes]]:
    return (text_lines(html.as_py() or "") for html in pages)


def _hash_lines(lines: list[str]) -> list[int]:
    return [xxh64_intdigest(line.encode()) >> 1 for line in lines]


def _outline_pages(pages: pa.Array) -> pa.Array:
    outlines = (
        (
            _hash_lines(lines),
            [0 if zone == FURNITURE else len(line) for line, zone in zip(lines, zones)],
        )
        for lines, zones in _parse_pages(pages)
    )
    return pa.array(outlines, _OUTLINE_TYPE)


def _pack_pages(pages: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor().compress
    return pa.array(
        (
            (compress("\n".join(lines).encode()), zones)
            for lines, zones in _parse_pages(pages)
        ),
        _PACKED_PAGE_TYPE,
    )


def _shared_line_indices(
    lines: list[str], pairings: list[list[int]] | None
) -> set[int]:
    """Return the indices of the lines that align in all of a page's pairings."""
    if not pairings:
        return set()
    hashes = _hash_lines(lines)
    return set.intersection(
        *(
            set(lcs_positions(hashes, shared_hashes))
            for shared_hashes in set(map(tuple, pairings))
        )
    )


def _main_text(packed: pa.Array, pairings: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    results = []
    for page, page_pairings in zip(packed.to_pylist(), pairings.to_pylist()):
        lines, zones = decompress(page["lines"]).decode().split("\n"), page["zones"]
        shared_indices = _shared_line_indices(lines, page_pairings)
        remaining = [
            i
            for i, zone in enumerate(zones)
            if i not in shared_indices or zone == PROSE
        ]
        content_zones = {IN_ARTICLE, PROSE}.intersection(zones) or {UNMARKED}
        content_lines = [lines[i] for i in remaining if zones[i] in content_zones]
        results.append(
            (
                "\n".join(content_lines),
                len(zones) - len(remaining),
                len(remaining) - len(content_lines),
            )
        )
    return pa.array(results, _MAIN_TEXT_TYPE)


def _find_shared_line_hashes(
    pages: DataFrame, key: Column, block_pages: int
) -> DataFrame:
    """Return (key, pairings) with the hashes of the lines a page shares with each paired page."""
    host, path = (regexp_extract(trim("url"), _URL_PATTERN, group) for group in (1, 2))
    outline = arrow_udf(_outline_pages, from_arrow_type(_OUTLINE_TYPE))("html").alias(
        "outline"
    )
    outlines = pages.where(host != "").select(
        lower(host).alias("host"), path.alias("path"), key, outline
    )
    outlines = stage(
        outlines.select("host", "path", "key", "outline.*").distinct(), "outlines"
    )
    return pair_pages(outlines, block_pages)


def extract_main_text(pages: DataFrame, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """Return (page_id, url, text, n_shared_lines, n_marked_lines) for each (page_id, url, html) row.

    ``text`` holds the remaining text blocks in page order, one per line, with character references decoded and
    whitespace collapsed. ``n_shared_lines`` counts the lines removed by diffing, and ``n_marked_lines`` those then
    removed by markup rules. ``block_pages`` sets the size of a unit of work and does not affect the result.

    Two pages on a host are near-duplicates if their shared lines make up at least 90% of each page's
    non-boilerplate text. They are diffed against each other only if the host has no other pairing candidate.

    Null HTML or HTML without text yields an empty string. Long pages are parsed and aligned without truncation.
    A page with no host, or no other pages on its host, is filtered by markup alone. Pages with equal URLs are
    ordered by id. Duplicate rows count as one page, but each produces an output row. Other columns are ignored,
    and empty input returns no rows.
    """
    digest = xxhash64("url", "html").alias("digest")
    key = struct(col("page_id").cast("long").alias("page_id"), digest).alias("key")
    packed = pages.select(
        key,
        "url",
        arrow_udf(_pack_pages, from_arrow_type(_PACKED_PAGE_TYPE))("html").alias(
            "packed"
        ),
    )
    joined = packed.join(
        _find_shared_line_hashes(pages, key, block_pages).hint("shuffle_hash"),
        "key",
        "left",
    )
    main_text = arrow_udf(_main_text, from_arrow_type(_MAIN_TEXT_TYPE))(
        "packed", "pairings"
    )
    return joined.select("key.page_id", "url", main_text.alias("main")).select(
        "page_id", "url", "main.*"
    )
