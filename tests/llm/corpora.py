"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names of the operators' internal columns, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "doc",
        "id",
        "count",
        "pos",
        "col",
        "host",
        "digest",
        "words",
        "term",
        "subset",
    ),
    *(
        "width",
        "rank",
        "draw",
        "weight",
        "tilt",
        "verdict",
        "token",
        "shard",
        "payload",
        "copy",
    ),
    *("_key_hash", "_salt", "_slice", "_origin", "a.b"),
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return tokenize((text or "").translate(_ASCII_LOWER))


def generate_text(seed, length, vocabulary=3000):
    """Generate a text of ``length`` synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu".split()
    word_ids = (int(vocabulary ** rng.random()) for _ in range(length))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


LONG_TEXT = "\n".join(f"{generate_text(line, 30)}." for line in range(1000))

# Covers nulls in every column, blank texts, a long text, ties, and duplicate rows and ids.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "Word", "web"),
    (5, "word", "books"),
    (6, "İÉ ß x \U0001f600 y \x00 é ﻿", "books"),
    (7, LONG_TEXT, "web"),
    (8, generate_text("twin", 40), "web"),
    (8, generate_text("twin", 40), "web"),
    (9, generate_text("twin", 40), None),
    (10, "an earlier text under this id", "web"),
    (10, "the greatest text under this id", "web"),
    (None, "a text without any id at all", "web"),
    (-(2**63), "the least id", "é"),
    (2**63 - 1, "the greatest id", ""),
]


def documents(spark, rows):
    """Build a documents DataFrame from texts (assigned ids from 0) or (id, text, source) tuples."""
    rows = [
        row if isinstance(row, tuple) else (n, row, "web") for n, row in enumerate(rows)
    ]
    records = [
        (n, text, None, source, text and len(text) or None) for n, text, source in rows
    ]
    return table(spark, DOCUMENTS_SCHEMA, records)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def get_max_text_by_id(rows):
    """Return the lexicographically largest text for each non-null id."""
    id_text_pairs = [
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None
    ]
    return dict(sorted(id_text_pairs))


def assert_passes_columns_through(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
