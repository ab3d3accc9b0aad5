"""Statistical randomness tests for tokens, implemented as Column expressions.

These are the classic tests from Knuth, "The Art of Computer Programming", volume 2, section 3.3.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyforce.llm.expressions import array_sum, let

# Alphabet of each encoding, narrowest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
}
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/]")


def infer_encoding(token: Column) -> Column:
    """Return the narrowest encoding that could have produced the token.

    Letter-only and digit-only tokens are treated as base62, so words and numbers fail the tests.
    """
    is_word_or_number = token.rlike("^([A-Za-z]+|[0-9]+)$")
    return reduce(
        lambda acc, name: acc.when(token.rlike(f"^[{ALPHABETS[name]}]+$"), name),
        ALPHABETS,
        F.when(is_word_or_number, "base62"),
    ).otherwise("base64")


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return the p-values of four tests that the token's symbols are uniform and independent.

    The struct fields are ``symbols`` and ``classes`` (chi-squared tests on symbol and character
    class frequencies), ``runs`` (runs above and below the alphabet's midpoint) and ``serial``
    (serial correlation of adjacent symbols).
    """
    alphabets = F.create_map(
        *(F.lit(text) for entry in ALPHABETS.items() for text in entry)
    )

    def compute_p_values(inputs: Column) -> Column:
        text = inputs["text"]
        alphabet = inputs["alphabet"]
        mean = (F.length(alphabet) + 1) / 2
        stddev = F.sqrt((F.length(alphabet) ** 2 - 1) / 12)
        scores = F.transform(
            F.split(text, ""), lambda c: (F.instr(alphabet, c) - mean) / stddev
        )
        return let(
            let(scores, _adjacent_products),
            lambda products: F.struct(
                _symbol_test(text, alphabet).alias("symbols"),
                _class_test(text, alphabet).alias("classes"),
                _zero_mean_test(F.transform(products, lambda p: F.signum(p))).alias(
                    "runs"
                ),
                _zero_mean_test(products).alias("serial"),
            ),
        )

    normalized = F.translate(token, "-_", "+/")
    return let(
        F.struct(normalized.alias("text"), alphabets[encoding].alias("alphabet")),
        compute_p_values,
    )


def combined_p_value(p_values: Column) -> Column:
    """Combine ``run_randomness_tests`` p-values by Simes' method, which allows correlated tests."""
    names = ("symbols", "classes", "runs", "serial")
    sorted_p = let(
        p_values, lambda results: F.sort_array(F.array(*(results[n] for n in names)))
    )
    return F.array_min(F.transform(sorted_p, lambda p, i: p * len(names) / (i + 1)))


def _adjacent_products(scores: Column) -> Column:
    return F.transform(
        F.slice(scores, 2, F.size(scores)), lambda score, i: score * scores[i]
    )


def _symbol_test(text: Column, alphabet: Column) -> Column:
    expected = F.length(text) / F.length(alphabet)

    def chi_squared_term(symbol: Column) -> Column:
        return (
            F.length(text) - F.length(F.replace(text, symbol)) - expected
        ) ** 2 / expected

    return _chi_squared_tail(F.transform(F.split(alphabet, ""), chi_squared_term))


def _class_test(text: Column, alphabet: Column) -> Column:
    def chi_squared_term(pattern: Column) -> Column:
        expected = F.length(text) * (
            F.regexp_count(alphabet, pattern) / F.length(alphabet)
        )
        return (F.regexp_count(text, pattern) - expected) ** 2 / expected

    classes = F.filter(
        F.lit(list(_CHARACTER_CLASSES)), lambda pattern: F.rlike(alphabet, pattern)
    )
    return _chi_squared_tail(F.transform(classes, chi_squared_term))


def _zero_mean_test(terms: Column) -> Column:
    """Return the two-sided z-test p-value, assuming uncorrelated terms with unit variance."""
    return 2 * _normal_tail(F.abs(array_sum(terms, "double")) / F.sqrt(F.size(terms)))


def _chi_squared_tail(terms: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transform."""

    def z_score(cells: Column) -> Column:
        dof = F.size(cells) - 1
        variance = 2 / (9 * dof)
        return (F.cbrt(array_sum(cells, "double") / dof) - 1 + variance) / F.sqrt(
            variance
        )

    return _normal_tail(let(terms, z_score))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the normal upper tail to within 0.0002 with Page's (1977) logistic formula."""
    return let(z_score, lambda z: 1 / (1 + F.exp(1.5976 * z + 0.070566 * z**3)))
