"""Find and redact credentials using only built-in expressions, without shuffling document text.

Three regex patterns detect secrets with known formats. Any other long token is treated as a key unless the
randomness tests show that it is not random.
"""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    explode_outer,
    flatten,
    floor,
    greatest,
    inline,
    length,
    lit,
    log10,
    log2,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from barloom.llm.randomness import randomness_tests
from barloom.llm.rows import rewrite_text
from barloom.llm.spans import bind, find_matches, merge_spans, replace_runs

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ASSIGNED_VALUE = rf"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{{{MIN_ASSIGNED_LENGTH}}}"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_KEY = "[0-9a-f]{24,}"

# Java uses a lookup table for listed characters but checks ranges one by one. The lookbehind avoids rescanning words.
TOKEN_CHARACTER = f"[{ascii_letters}{digits}+/_-]"
LONG_TOKEN = f"(?<!{TOKEN_CHARACTER}){TOKEN_CHARACTER}{{20,}}"

# P-values are binned on a log scale: at level l, p is at most 10 ** (-l / LEVELS_PER_DECADE).
LEVELS_PER_DECADE = 16
SMALLEST_P = 1e-20


def _score_token(token: Column) -> Column:
    """Return a token's ``family`` (encoding and log-scale length bucket) and ``level`` (p-value bin)."""
    length_bucket = floor(2 * log2(length(token)))

    def build_score(results: Column) -> Column:
        level = floor(
            -LEVELS_PER_DECADE * log10(greatest(results["p"], lit(SMALLEST_P)))
        )
        return struct(
            concat_ws(":", results["encoding"], length_bucket).alias("family"),
            level.alias("level"),
        )

    return bind(randomness_tests(token), build_score)


def compute_fdr_thresholds(docs: DataFrame, fdr: float) -> dict[str, int]:
    """Return, for each token family, the minimum level at which a token is classified as non-random.

    Applies the Benjamini-Hochberg procedure to the distinct tokens in the corpus, so the expected share of random
    tokens among those classified as non-random is at most ``fdr``. Duplicate tokens add no evidence. Test power
    increases with length, so each family gets its own threshold. At most 62 rows per encoding are collected.
    """
    if not 0 < fdr < 1:
        raise ValueError("the false discovery rate must lie between 0 and 1")
    tokens = docs.select(
        explode_outer(regexp_extract_all("text", lit(LONG_TOKEN), 0)).alias("token")
    )
    scored = (
        tokens.dropna().distinct().select(inline(array(_score_token(col("token")))))
    )
    by_family = Window.partitionBy("family")
    tail_fraction = F.sum("count").over(by_family.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(by_family)
    is_significant = (
        F.pow(10.0, -col("level") / LEVELS_PER_DECADE) <= fdr * tail_fraction
    )
    histogram = (
        scored.groupBy("family", "level")
        .count()
        .withColumn("is_significant", is_significant)
    )
    return dict(
        histogram.where("is_significant")
        .groupBy("family")
        .agg(F.min("level"))
        .collect()
    )


def _may_contain_secrets(text: Column) -> Column:
    """Prefilter texts with no false negatives: every secret contains an assigned value or is part of a long token."""
    return text.rlike(ASSIGNED_VALUE) | text.rlike(LONG_TOKEN)


def _find_secrets(text: Column, min_levels: dict[str, int]) -> Column:
    thresholds = map_from_arrays(
        lit(list(min_levels)).cast("array<string>"),
        lit(list(min_levels.values())).cast("array<long>"),
    )

    def is_random(match: Column) -> Column:
        is_non_random = bind(
            _score_token(match["value"]),
            lambda x: x["level"] >= thresholds[x["family"]],
        )
        return ~coalesce(is_non_random, lit(False))

    def is_long_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], ASSIGNMENT, 2)) >= MIN_ASSIGNED_LENGTH
        )

    matches_by_kind = array(
        F.filter(find_matches(text, ASSIGNMENT), is_long_enough),
        find_matches(text, ACCESS_KEY),
        find_matches(text, HEX_KEY),
        F.filter(find_matches(text, LONG_TOKEN), is_random),
    )

    def to_sortable_spans(matches: Column, kind_index: Column) -> Column:
        return transform(
            matches,
            lambda x: struct(
                x["start"].alias("start"),
                kind_index.alias("kind"),
                x["end"].alias("end"),
            ),
        )

    sorted_spans = sort_array(flatten(transform(matches_by_kind, to_sortable_spans)))
    labeled_spans = transform(
        sorted_spans, lambda x: x.withField("kind", lit(list(KINDS))[x["kind"]])
    )
    return when(_may_contain_secrets(text), labeled_spans).otherwise(array())


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Add ``secrets``, the (start, kind, end) span of each suspected credential in ``text``.

    Offsets are zero-based, end-exclusive and in code points. Spans are sorted by start, then in ``KINDS`` order,
    and spans of different kinds may overlap. An assignment's span includes the variable name.

    Null or empty text has no spans, and long texts are scanned in full. Duplicate rows get identical spans, and
    empty input returns no rows. An existing ``secrets`` column is overwritten.
    """
    return docs.withColumn(
        "secrets",
        _find_secrets(col("text"), compute_fdr_thresholds(docs, false_discovery_rate)),
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    false_discovery_rate: float = 0.01,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the spans of ``text`` that ``scan_secrets`` detects with ``mask``, merging any that touch or overlap.

    ``length_column`` is updated for rows whose text changed. All other values, including nulls, are preserved.
    """
    runs = merge_spans(
        _find_secrets(col("text"), compute_fdr_thresholds(docs, false_discovery_rate))
    )
    rows = docs.select(struct("*").alias("row"), "text")
    return rewrite_text(rows, replace_runs(col("text"), runs, mask), length_column)
