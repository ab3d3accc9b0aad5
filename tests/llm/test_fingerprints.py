"""Tests that compare I-Match fingerprints with their underlying term sets."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import table
from tidyforce.llm import fingerprints
from tidyforce.llm.fingerprints import (
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
)

TEXTS = [generate_text(seed, 150) for seed in range(100)]
IDF_RANGE = {"min_idf": math.log(100 / 20), "max_idf": math.log(100 / 2)}


@pytest.fixture
def lexicon(spark):
    return build_lexicon(documents(spark, TEXTS), **IDF_RANGE)


@pytest.fixture
def subset_of(spark, lexicon):
    words = table(
        spark, "word string", {(word,) for text in TEXTS for word in text.split()}
    )
    return dict(
        words.join(lexicon, F.xxhash64("word") == lexicon.term).drop("term").collect()
    )


def test_lexicon_contains_terms_in_inclusive_idf_range(subset_of):
    doc_frequencies = Counter(word for text in TEXTS for word in set(text.split()))
    assert set(subset_of) == {
        word for word, count in doc_frequencies.items() if 2 <= count <= 20
    }
    sizes = Counter(subset // 8 for subset in subset_of.values())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[4]


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_similarity_is_fraction_of_matching_subsets(
    spark, lexicon, subset_of, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", broadcast_limit)
    original = TEXTS[0]
    reworded = ", ".join(reversed(original.upper().split() * 2)) + " de unheardof"
    variants = [
        original,
        reworded,
        original[:-80],
        original[:-250] + TEXTS[1][:250],
        TEXTS[1],
    ]
    signatures = dict(fingerprint_texts(documents(spark, variants), lexicon).collect())
    pairs = table(
        spark, "a string, b string", [(signatures[0], signatures[n]) for n in range(5)]
    )
    actual = [
        score for (score,) in pairs.select(fingerprint_similarity("a", "b")).collect()
    ]

    def expected_similarity(text):
        left, right = (
            subset_of.keys() & re.findall(r"\w+", t.lower()) for t in (original, text)
        )
        nonempty, differing = (
            {subset_of[w] for w in words} for words in (left | right, left ^ right)
        )
        return 1 - len(differing) / len(nonempty)

    assert actual == pytest.approx(list(map(expected_similarity, variants)))
    assert signatures[0] == signatures[1] and 1 > actual[2] > actual[3] > actual[4]


def test_handles_edge_case_documents(odd_docs, no_docs):
    signatures = dict(
        fingerprint_texts(odd_docs, build_lexicon(odd_docs, min_idf=1)).collect()
    )
    assert set(signatures) == {doc_id for doc_id, *_ in EDGE_CASE_ROWS}
    assert (
        signatures[1] == signatures[2]
        and signatures[4] == signatures[5]
        and signatures[8] == signatures[9]
    )
    assert len(set(signatures.values())) == len(signatures) - 3

    empty_lexicon = build_lexicon(no_docs)
    fallbacks = dict(fingerprint_texts(odd_docs, empty_lexicon).collect())
    assert fallbacks[8] == fallbacks[9] and fallbacks[4] != fallbacks[5]
    assert fingerprint_texts(no_docs, empty_lexicon).collect() == []
