"""A battery of tests, in built-in expressions, of whether a token was drawn at random from its alphabet."""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    cbrt,
    coalesce,
    concat,
    exp,
    instr,
    least,
    lit,
    octet_length,
    regexp_count,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from barloom.llm.spans import array_sum, bind

# The alphabets in which keys are written, narrowest first.
ONE_CASE_ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
}
MIXED_CASE_ALPHABETS = {
    "base62": ascii_uppercase + digits + ascii_lowercase,
    "base64": ascii_uppercase + digits + "+/" + ascii_lowercase,
}
CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/]")

# Polynomial fit of the complementary error function (Abramowitz and Stegun, 7.1.26).
_ERFC_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def two_sided_tail(z: Column) -> Column:
    """The chance that a standard normal value lies further from zero than ``z``."""

    def erfc(x: Column) -> Column:
        t = 1 / (1 + _ERFC_SCALE * x)
        return reduce(
            lambda total, c: (total + c) * t, reversed(_ERFC_COEFFICIENTS), 0.0
        ) * exp(-x * x)

    return bind(F.abs(z) / math.sqrt(2), erfc)


def chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """The chance of a larger chi-squared value, by the cube-root approximation of Wilson and Hilferty."""
    z = bind(
        freedom, lambda k: (cbrt(statistic / k) - 1 + 2 / (9 * k)) / sqrt(2 / (9 * k))
    )
    return bind(
        z,
        lambda x: bind(
            two_sided_tail(x) / 2, lambda p: when(x > 0, p).otherwise(1 - p)
        ),
    )


def _infer_encoding(token: Column) -> Column:
    """(name, alphabet) of the narrowest encoding that holds the token.

    A plain word or number is no evidence of a one-case encoding. Held against the mixed-case alphabet, it
    shows at once that it uses only a corner of it.
    """
    is_mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    choices = []
    for name, alphabet in (ONE_CASE_ALPHABETS | MIXED_CASE_ALPHABETS).items():
        fits = ~token.rlike(f"[^{alphabet}]") & (
            is_mixed | lit(name in MIXED_CASE_ALPHABETS)
        )
        choices.append(
            when(fits, struct(lit(name).alias("name"), lit(alphabet).alias("alphabet")))
        )
    return coalesce(*choices)


def _contingency_cell(observed: Column, expected: Column) -> Column:
    return struct(observed.alias("observed"), expected.alias("expected"))


def _uniformity_test(cells: Column) -> Column:
    """Pearson's test of the cells that are expected to hold anything."""

    def test(used: Column) -> Column:
        deviations = transform(
            used,
            lambda cell: F.pow(cell["observed"] - cell["expected"], 2)
            / cell["expected"],
        )
        return chi_squared_tail(array_sum(deviations, "double"), size(used) - 1)

    return bind(F.filter(cells, lambda cell: cell["expected"] > 0), test)


def _autocorrelation_test(scores: Column) -> Column:
    """Test that neighbouring scores, each of mean 0 and variance 1 under chance, are uncorrelated."""
    n_pairs = size(scores) - 1
    products = zip_with(
        F.slice(scores, 1, n_pairs), F.slice(scores, 2, n_pairs), lambda a, b: a * b
    )
    return two_sided_tail(array_sum(products, "double") / sqrt(n_pairs))


def _p_values(token: Column, alphabet: Column) -> Column:
    n = octet_length(token)
    k = octet_length(alphabet)
    symbols = transform(
        split(alphabet, ""),
        lambda c: _contingency_cell(n - octet_length(replace(token, c)), n / k),
    )
    classes = (
        _contingency_cell(
            regexp_count(token, pattern), n / k * regexp_count(alphabet, pattern)
        )
        for pattern in map(lit, CHARACTER_CLASSES)
    )
    scores = transform(
        split(token, ""),
        lambda c: (instr(alphabet, c) - (k + 1) / 2) / sqrt((k * k - 1) / 12),
    )
    # Every change of sign ends a run, so the lag test of the signs is the runs test about the median.
    series = bind(scores, lambda x: array(transform(x, lambda score: signum(score)), x))
    return concat(
        transform(array(symbols, array(*classes)), _uniformity_test),
        transform(series, _autocorrelation_test),
    )


def randomness_tests(token: Column) -> Column:
    """Test a token of two or more base64 or URL-safe base64 characters.

    Gives its ``encoding``; the p-values of chi-squared uniformity over ``symbols`` and over character
    ``classes``, of the ``runs`` test and of ``serial`` correlation; and ``p``, Bonferroni's combination of the
    four, which holds however they depend on each other. A small ``p`` means that the token is not random.
    """

    def report(encoding: Column, p_values: Column) -> Column:
        names = ("symbols", "classes", "runs", "serial")
        combined = least(array_min(p_values) * len(names), lit(1.0))
        each = (p_values[i].alias(name) for i, name in enumerate(names))
        return struct(encoding["name"].alias("encoding"), *each, combined.alias("p"))

    def run(standard: Column) -> Column:
        return bind(
            _infer_encoding(standard),
            lambda encoding: bind(
                _p_values(standard, encoding["alphabet"]), lambda p: report(encoding, p)
            ),
        )

    return bind(translate(token, "-_", "+/"), run)
