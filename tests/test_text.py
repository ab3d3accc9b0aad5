"""Tests for case- and accent-insensitive text matching. The mojibake samples are synthetic."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.support import fold, table
from tidyforce.functions import text


def evaluate(spark, values, expression):
    df = table(spark, "value string", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_match_key_agrees_with_unicode_decomposition(spark):
    latin_greek_cyrillic = [*range(0x20, 0x530), *range(0x1E00, 0x2000)]
    letters = [
        c
        for c in map(chr, latin_greek_cyrillic)
        if unicodedata.category(c) in ("Ll", "Lu")
    ]
    values = [f"{letter}x" for letter in letters if letter != "ς"]
    values += [unicodedata.normalize("NFD", value) for value in values]
    assert evaluate(spark, values, text.match_key("value")) == list(map(fold, values))
    assert list(map(text.literal_key, values)) == list(map(fold, values))


def test_canonically_equivalent_east_asian_text_has_same_match_key(spark):
    code_points = [
        *range(0xAC00, 0xD7A4),
        *range(0xF900, 0xFA6E),
        *range(0x2F800, 0x2FA1E),
    ]
    values = ["É " + "".join(map(chr, code_points[start::40])) for start in range(40)]
    values += [unicodedata.normalize("NFD", value) for value in values]
    assert evaluate(spark, values, text.match_key("value")) == list(map(fold, values))
    assert list(map(text.literal_key, values)) == list(map(fold, values))


def test_normalize_for_display_matches_lowercase_decomposition(spark):
    values = [None, "", "Ολυμπιακός", "ΟΔΟΣ", "삼성", "İÅ"]
    assert evaluate(spark, values, text.normalize_for_display("value")) == list(
        map(fold, values)
    )


def test_match_key_preserves_whitespace_nulls_and_other_scripts(spark):
    values = [None, "", " A\t ", "商会😀", "ΟΔΟΣ", "οδός"]
    expected = [None, "", " a\t ", "商会😀", "οδοσ", "οδοσ"]
    assert evaluate(spark, values, text.match_key("value")) == expected


def test_match_key_groups_like_the_accent_insensitive_collation(spark):
    values = [
        "Malmö",
        "MALMO",
        "Malmo\u0308",
        "Malmo ",
        "Группа",
        "группа",
        "MalmÃ¶",
        "",
        None,
    ]
    df = table(spark, "value string", [(value,) for value in values])

    def collect_groups(key):
        grouped_df = df.groupBy(key).agg(F.collect_set("value"))
        return {frozenset(row[1]) for row in grouped_df.collect()}

    assert collect_groups(text.match_key("value")) == collect_groups(
        F.collate("value", "UNICODE_CI_AI")
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("Malm%", [True, False, False, None]),
        ("%SELDÖRF", [False, False, True, None]),
        ("_alm_", [True, False, False, None]),
        ("%alm%", [True, True, False, None]),
    ],
)
def test_like_ignores_case_and_accents(spark, pattern, expected):
    values = ["MÁLMÖ", " Malmo", "Düsseldorf", None]
    assert evaluate(spark, values, text.like("value", pattern)) == expected


def test_locate_normalized_counts_code_points_in_original_text(spark):
    positions = {"Ann": 1, "DÁN": 2, "Jo\u0308a\u0301n": 4, "😀an": 2, "x\nan": 3}
    positions |= {"a n": 0, "": 0, None: None}
    assert evaluate(spark, positions, text.locate_normalized("value", "An")) == list(
        positions.values()
    )


def test_without_trailing_strips_repeated_characters_only_at_end(spark):
    stripped = evaluate(
        spark, [".U.S...", "U.S. ", "..."], text.without_trailing("value", ".")
    )
    assert stripped == [".U.S", "U.S. ", ""]


def test_repair_mojibake_repairs_only_misdecoded_text(spark):
    garbled = ["Malmö".encode().decode("latin-1"), "Ürümqi".encode().decode("cp1252")]
    valid = ["Malmö", "Oslo", "商会", "", None]
    repaired = evaluate(spark, garbled + valid, text.repair_mojibake("value"))
    assert repaired == ["Malmö", "Ürümqi"] + [None] * len(valid)
