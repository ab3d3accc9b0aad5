"""Tests that compare the Jaccard similarity join with a brute-force all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_max_text_by_id,
    documents,
    tokenize_lowercase,
    generate_text,
)
from tests.support import to_multiset, find_components_brute_force
from tidyforce.llm import jaccard
from tidyforce.llm.shingles import shingle_sets


def shingles_of(text, width=5):
    words = tokenize_lowercase(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def expected_components(texts, threshold=0.75, width=5):
    sets = {doc_id: shingles_of(text, width) for doc_id, text in texts.items()}
    components = find_components_brute_force(
        sets, lambda a, b: meets_jaccard_threshold(sets[a], sets[b], threshold)
    )
    return [
        (doc_id, len(sets[doc_id]), min(component))
        for component in components
        for doc_id in component
    ]


def generate_near_duplicates(seed, families, members):
    """Generate texts by editing and truncating a few originals, so many pairs are borderline."""
    rng, texts = random.Random(seed), []
    for family in range(families):
        variants = [
            generate_text(f"{seed}/{family}", rng.choice([6, 20, 36, 70, 135])).split()
        ]
        for _ in range(members):
            words = list(rng.choice(variants))
            words[rng.randrange(len(words))] = f"x{rng.randrange(4)}"
            variants.append(
                words[: len(words) - rng.choice([0, 0, 1, len(words) // 5])] or ["x"]
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "width", "tile_size"), [(0.75, 5, 512), (0.7, 3, 4)]
)
def test_components_match_brute_force_across_tile_sizes(
    spark, threshold, width, tile_size
):
    texts = generate_near_duplicates(2, families=10, members=40)
    actual = jaccard.similar_components(
        documents(spark, texts), threshold=threshold, width=width, tile_size=tile_size
    )
    assert to_multiset(actual) == to_multiset(
        expected_components(dict(enumerate(texts)), threshold, width)
    )


def test_similar_pairs_lists_each_distinct_pair_and_exact_duplicate_once(spark):
    texts = generate_near_duplicates(3, families=6, members=40)
    sets = list(map(shingles_of, texts))
    canonical_ids = [
        doc for doc, shingles in enumerate(sets) if sets.index(shingles) == doc
    ]
    exact_pairs = [
        (sets.index(sets[doc]), doc, True)
        for doc in range(len(sets))
        if doc not in canonical_ids
    ]
    candidates = combinations(canonical_ids, 2)
    near_pairs = [
        (a, b, False)
        for a, b in candidates
        if meets_jaccard_threshold(sets[a], sets[b], 0.75)
    ]
    assert exact_pairs and near_pairs
    assert to_multiset(
        jaccard.similar_pairs(documents(spark, texts), tile_size=8)
    ) == to_multiset(exact_pairs + near_pairs)


def test_handles_edge_case_documents_and_similarity_at_threshold(
    spark, odd_docs, as_if_large
):
    boundary_rows = [
        (20, "a b c d e f g h", ""),
        (21, "A b c d e f g", ""),
        (22, "a b c d e f", ""),
    ]
    docs = odd_docs.unionByName(
        documents(spark, boundary_rows), allowMissingColumns=True
    )
    actual = jaccard.similar_components(docs).collect()
    assert to_multiset(actual) == to_multiset(
        expected_components(get_max_text_by_id(EDGE_CASE_ROWS + boundary_rows))
    )
    assert {(5, 1, 4), (21, 3, 20), (22, 2, 22), (2, 0, 2)} <= set(actual)


def test_handles_empty_input(no_docs):
    assert jaccard.similar_components(no_docs).collect() == []


def test_connects_large_duplicate_cluster_without_verifying_all_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = jaccard._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    original = generate_text("flood", 120)
    texts = [f"{original} mirror {n}" for n in range(1500)] + [original] * 1500
    actual = jaccard.similar_components(documents(spark, texts), tile_size=64)
    assert to_multiset(actual.select("component_id")) == {(0,): 3000}
    assert sum(pair_counts) < 2 * len(texts)
