"""Tests for source targets, exponentially tilted sampling rates and rounding to copy counts."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, assert_passes_columns_through, tokenize
from tests.support import to_multiset, table
from tidyforce.llm.expressions import word_count
from tidyforce.llm.mixing import plan_mixture, repeat_rows, with_copy_counts
from tidyforce.llm.queries import mixed_sources, read_corpus_table

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            name for name, weight in weights.items() if weight * scale > 3 * sizes[name]
        ]
        if not capped:
            return targets | {name: weight * scale for name, weight in weights.items()}
        for name in capped:
            targets[name] = 3 * sizes[name]
            del weights[name]


def assert_targets(rows_by_source):
    sizes = {
        name: sum(row["size"] for row in rows) for name, rows in rows_by_source.items()
    }
    assert {name: rows[0].source_size for name, rows in rows_by_source.items()} == sizes
    assert {
        name: rows[0].target for name, rows in rows_by_source.items()
    } == pytest.approx(expected_targets(sizes))


def test_exponentially_tilted_rates_and_copy_counts_meet_targets(spark, as_if_large):
    rng = random.Random(1)
    counts = {"B": 3, "a": 200, "b": 1500, "c": 500, "é": 60, None: 300}
    names = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (n, name, 1 + int(rng.lognormvariate(4, 1.2))) for n, name in enumerate(names)
    ]
    docs = table(spark, DOC_SIZES_SCHEMA, rows)
    mixed = with_copy_counts(docs, plan_mixture(docs, (5, 2, 1))).collect()
    assert_targets(rows_by_source := group_by_source(mixed))
    assert {row.copies for row in rows_by_source["B"]} == {3}
    for rows in rows_by_source.values():
        assert sum(row.rate * row["size"] for row in rows) == pytest.approx(
            rows[0].target, 2e-4
        )
        assert sum(row.copies * row["size"] for row in rows) == pytest.approx(
            rows[0].target, 0.01
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        tilts = [math.log(row.rate) / row["size"] for row in rows if 0 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_plan_is_independent_of_row_order(spark):
    rows = [(n, "ab"[n % 2], n * n % 97) for n in range(300)] + [(300, "unwanted", 5)]
    weights = table(
        spark, "source string, weight double", [("a", 3.0), ("b", 1.0), ("z", 9.0)]
    )
    docs, reversed_docs = (
        table(spark, DOC_SIZES_SCHEMA, data) for data in (rows, rows[::-1])
    )
    plan = plan_mixture(docs, weights, share=0.5)
    assert sorted(plan.collect()) == sorted(
        plan_mixture(reversed_docs, weights, share=0.5).collect()
    )
    budget = sum(size for *_, size in rows) / 2
    targets = dict(plan.select("source", "target").collect())
    assert targets == pytest.approx(
        {"a": 0.75 * budget, "b": 0.25 * budget, "unwanted": 0}
    )


def test_handles_edge_case_documents(odd_docs, no_docs):
    docs = odd_docs.withColumns({"size": word_count("text"), "copies": F.lit("old")})
    mixed = with_copy_counts(docs, plan_mixture(docs, (5, 2, 1)))
    assert_targets(group_by_source(rows := mixed.collect()))
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row.copies for row in rows if row["size"] == 0} == {1}
    assert len({row.copies for row in rows if row.doc_id == 8}) == 1
    repeated = repeat_rows(mixed).collect()
    assert to_multiset(repeated) == to_multiset(
        [row for row in rows for _ in range(row.copies)]
    )
    assert_passes_columns_through(repeated)

    empty_docs = no_docs.withColumn("size", F.lit(None))
    assert (
        with_copy_counts(empty_docs, plan_mixture(empty_docs, (5, 2, 1))).collect()
        == []
    )


def test_sample_sources_meet_targets_within_tolerance(spark, medium_folder):
    docs = read_corpus_table(spark, medium_folder)
    mixed = mixed_sources(spark, medium_folder).join(docs, "doc_id").collect()
    assert len(mixed) == docs.count()
    assert all(
        row.taken <= 3 * row["size"] == 3 * len(tokenize(row.text)) for row in mixed
    )
    assert_targets(rows_by_source := group_by_source(mixed))
    for rows in rows_by_source.values():
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, 0.03)
