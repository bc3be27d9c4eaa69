"""Find each web page's partners: the nearest pages on its host that share its template but not its content.

Duplicates within a host are collapsed into one page, as is each run of near-duplicates in URL order, so a large
group needs only one search. The search starts with nearby pages, then expands to more of the blocks that share a
line with the page until the result is final or the host is exhausted, so distant partners are still found.

An outline is (host, path, key, hashes, sizes): the hash and length of each line, with length 0 for boilerplate.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from heapq import merge
from itertools import islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.kernels.alignment import lcs_positions
from barloom.llm.prefix_sums import prefix_sums
from barloom.llm.rows import MAX_ID
from barloom.llm.staging import stage

N_PARTNERS = 2
NEAR_DUPLICATE_THRESHOLD = 0.9
# Radius of the first search pass, in ranks. It affects how work is split between passes, but not the result.
INITIAL_SEARCH_RADIUS = 32

# Candidates sort nearest first. A candidate with null lines is a sentinel marking the boundary of a search pass.
_CANDIDATE_TYPE = pa.struct(
    {"remoteness": pa.list_(pa.int64()), "lines": pa.list_(pa.int64())}
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"rank": pa.int64(), "found": pa.list_(_CANDIDATE_TYPE)}
)
_RUN_STARTS_SCHEMA = pa.schema({"rank": pa.int64(), "starts_run": pa.bool_()})

DuplicatePredicate = Callable[[dict, dict, list[int]], bool]


def _is_fully_aligned(page: dict, other: dict, aligned: list[int]) -> bool:
    return sum(page["sizes"][i] for i in aligned) == sum(page["sizes"])


def _is_near_duplicate(page: dict, other: dict, aligned: list[int]) -> bool:
    return sum(page["sizes"][i] for i in aligned) >= NEAR_DUPLICATE_THRESHOLD * max(
        sum(page["sizes"]), sum(other["sizes"])
    )


def _is_variant(page: dict, other: dict, aligned: list[int]) -> bool:
    """Check whether the pages are near-duplicates or one contains all the text of the other."""
    shared_hashes = {page["hashes"][i] for i in aligned}
    is_excerpt = all(
        line_hash in shared_hashes
        for line_hash, size in zip(other["hashes"], other["sizes"])
        if size
    )
    return (
        is_excerpt
        or _is_fully_aligned(page, other, aligned)
        or _is_near_duplicate(page, other, aligned)
    )


def _mark_run_starts(block: pa.Table) -> pa.Table:
    def continues_run(page: dict, other: dict | None) -> bool:
        is_same_host = other is not None and other["host"] == page["host"]
        return is_same_host and _is_near_duplicate(
            page, other, lcs_positions(page["hashes"], other["hashes"])
        )

    pages = block.sort_by("rank").to_pylist()
    run_flags = [
        {"rank": page["rank"], "starts_run": not continues_run(page, previous)}
        for previous, page in zip([None, *pages], pages)
        if page["is_own"]
    ]
    return pa.Table.from_pylist(run_flags, _RUN_STARTS_SCHEMA)


def _iter_candidates(
    page: dict,
    pages: dict[int, dict],
    ranks_by_line: dict[int, list],
    is_duplicate: DuplicatePredicate,
) -> Iterator[dict]:
    """Yield candidates ranked ``low`` to ``high``, nearest first. Distance is monotonic on each side of the page."""

    def get_distance(rank: int) -> list[int]:
        return [
            -len(commonprefix([page["path"], pages[rank]["path"]])),
            abs(rank - page["rank"]),
            rank,
        ]

    boundaries = {
        rank
        for rank in (page["low"], page["high"])
        if rank in pages and pages[rank]["host"] == page["host"]
    }
    ranks = sorted(
        boundaries.union(
            *(
                ranks_by_line[line_hash]
                for line_hash in ranks_by_line.keys() & page["hashes"]
            )
        )
    )
    preceding = ranks[
        bisect_left(ranks, page["low"]) : bisect_left(ranks, page["rank"])
    ]
    following = ranks[
        bisect_right(ranks, page["rank"]) : bisect_right(ranks, page["high"])
    ]
    for rank in merge(reversed(preceding), following, key=get_distance):
        aligned = lcs_positions(page["hashes"], pages[rank]["hashes"])
        if aligned and not is_duplicate(page, pages[rank], aligned):
            yield {
                "remoteness": get_distance(rank),
                "lines": [page["hashes"][i] for i in aligned],
            }
        if rank in boundaries:
            yield {"remoteness": [*get_distance(rank), 1], "lines": None}


def _search_block(is_duplicate: DuplicatePredicate, block: pa.Table) -> pa.Table:
    rows = block.to_pylist()
    pages = {page["rank"]: page for page in rows if page["is_own"]}
    inverted_index = defaultdict(lambda: defaultdict(list))
    for rank, page in pages.items():
        for line_hash in page["hashes"]:
            inverted_index[page["host"]][line_hash].append(rank)
    results = []
    for page in rows:
        if not page["is_own"]:
            candidates = _iter_candidates(
                page, pages, inverted_index[page["host"]], is_duplicate
            )
            results.append(
                {"rank": page["rank"], "found": list(islice(candidates, N_PARTNERS))}
            )
    return pa.Table.from_pylist(results, _SEARCH_RESULT_SCHEMA)


def _block_id(pages_per_block: int, rank_offset: int = 0) -> Column:
    return floor((col("rank") + rank_offset) / pages_per_block)


def _replicate_to_candidate_blocks(
    query_pages: DataFrame, pages: DataFrame, n_blocks: int, pages_per_block: int
) -> DataFrame:
    """Replicate each query page to its own block and the nearest ``n_blocks`` per side that share a line with it."""
    line_hash = explode(
        transform("hashes", lambda line_hash: xxhash64("host", line_hash))
    ).alias("line")
    query_block = _block_id(pages_per_block)
    blocks = col("blocks")

    def attach_neighbors(block: Column, i: Column) -> Column:
        neighbors = F.slice(
            blocks, greatest(i - n_blocks, lit(0)) + 1, 2 * n_blocks + 1
        )
        return struct(block.alias("block"), neighbors.alias("near"))

    inverted_index = (
        pages.select("block", line_hash)
        .groupBy("line")
        .agg(sort_array(collect_set("block")).alias("blocks"))
    )
    inverted_index = inverted_index.where(F.size(blocks) > 1).select(
        "line", inline(transform(blocks, attach_neighbors))
    )
    candidates = query_pages.select("rank", query_block.alias("block"), line_hash).join(
        inverted_index.hint("shuffle_hash"), ["line", "block"]
    )
    candidates = candidates.groupBy("rank").agg(
        array_distinct(flatten(collect_set("near"))).alias("blocks")
    )
    probes = query_pages.join(candidates, "rank", "left").withColumn(
        "blocks", sort_array(coalesce(blocks, array(query_block)))
    )
    first_block = try_element_at(
        F.filter(blocks, lambda block: block < query_block), lit(-n_blocks)
    )
    last_block = try_element_at(
        F.filter(blocks, lambda block: block > query_block), lit(n_blocks)
    )
    low = coalesce(first_block * pages_per_block, lit(-1))
    high = coalesce((last_block + 1) * pages_per_block - 1, lit(MAX_ID))
    probes = (
        probes.withColumns({"low": low, "high": high})
        .withColumn("block", explode(blocks))
        .drop("blocks")
    )
    return probes.where(
        (col("block") * pages_per_block).between(col("low"), col("high"))
    )


def _find_partners(
    query_pages: DataFrame,
    pages: DataFrame,
    is_duplicate: DuplicatePredicate,
    pages_per_block: int,
) -> DataFrame:
    """Return (rank, pairings) for each ranked outline in ``query_pages`` that has a partner in ``pages``."""
    pages = pages.withColumns(
        {"block": _block_id(pages_per_block), "is_own": lit(True)}
    )

    def search_block(block: pa.Table) -> pa.Table:
        return _search_block(is_duplicate, block)

    def run_search_pass(probes: DataFrame) -> DataFrame:
        blocks = pages.unionByName(probes, allowMissingColumns=True).groupBy("block")
        results = blocks.applyInArrow(
            search_block, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
        )
        nearest = F.slice(sort_array(flatten(collect_list("found"))), 1, N_PARTNERS)
        return stage(
            results.groupBy("rank").agg(nearest["lines"].alias("pairings")), "pairings"
        )

    nearby_blocks = sequence(
        _block_id(pages_per_block, -INITIAL_SEARCH_RADIUS),
        _block_id(pages_per_block, INITIAL_SEARCH_RADIUS),
    )
    rank_bounds = {
        "low": col("rank") - INITIAL_SEARCH_RADIUS,
        "high": col("rank") + INITIAL_SEARCH_RADIUS,
    }
    results, n_blocks = (
        run_search_pass(
            query_pages.withColumns(rank_bounds).withColumn(
                "block", explode(nearby_blocks)
            )
        ),
        N_PARTNERS,
    )
    is_unresolved = exists("pairings", lambda lines: lines.isNull())
    while not results.where(is_unresolved).isEmpty():
        probes = _replicate_to_candidate_blocks(
            query_pages.join(results.where(is_unresolved), "rank", "left_semi"),
            pages,
            n_blocks,
            pages_per_block,
        )
        results, n_blocks = (
            results.where(~is_unresolved).unionByName(run_search_pass(probes)),
            16 * n_blocks,
        )
    return results.where(F.size("pairings") > 0)


def pair_pages(outlines: DataFrame, pages_per_block: int) -> DataFrame:
    """Return (key, pairings) for outlines with partners, where ``pairings`` lists the aligned line hashes per partner.

    If a host has only near-duplicates, they are used as fallback partners, since they are indistinguishable from
    short texts in a large template.
    """
    body_hash = xxhash64("host", F.filter("hashes", lambda _, i: col("sizes")[i] > 0))
    fingerprints = stage(
        outlines.select("host", "path", "key", body_hash.alias("body")), "copies"
    )
    canonical_pages = fingerprints.groupBy("host", "body").agg(
        F.min(struct("path", "key")).alias("first")
    )
    ranked = prefix_sums(
        canonical_pages.select("host", "body", "first.*"),
        ["host", "path", "key"],
        lit(1),
    )
    deduplicated = stage(
        outlines.join(ranked.select("row.key", "row.body", "rank"), "key").drop("key"),
        "distinct-pages",
    )
    pages = deduplicated.drop("body")

    blocks = pages.withColumn(
        "block",
        explode(sequence(_block_id(pages_per_block), _block_id(pages_per_block, 1))),
    )
    blocks = (
        blocks.drop("path")
        .withColumn("is_own", col("block") == _block_id(pages_per_block))
        .groupBy("block")
    )
    run_flags = stage(
        blocks.applyInArrow(_mark_run_starts, from_arrow_schema(_RUN_STARTS_SCHEMA)),
        "run-starts",
    )
    runs = prefix_sums(run_flags, ["rank"], col("starts_run").cast("long"))
    runs = stage(
        runs.select("row.*", (col("before") + col("weight") - 1).alias("run")), "runs"
    )

    run_heads = (
        pages.join(runs.where("starts_run"), "rank")
        .withColumn("rank", col("run"))
        .select(*pages.columns)
    )
    run_pairings = _find_partners(
        run_heads, run_heads, _is_variant, pages_per_block
    ).withColumnRenamed("rank", "run")
    paired = runs.join(run_pairings, "run").select("rank", "pairings")
    unpaired = runs.join(run_pairings, "run", "left_anti")
    if not unpaired.isEmpty():
        query_pages = pages.join(unpaired, "rank", "left_semi")
        same_host_pages = pages.join(
            query_pages.select("host").distinct(), "host", "left_semi"
        )
        paired = paired.unionByName(
            _find_partners(
                query_pages, same_host_pages, _is_fully_aligned, pages_per_block
            )
        )
    body_pairings = deduplicated.select("host", "body", "rank").join(
        paired.hint("shuffle_hash"), "rank"
    )
    return stage(
        fingerprints.join(body_pairings.hint("shuffle_hash"), ["host", "body"]).select(
            "key", "pairings"
        ),
        "shared-lines",
    )
