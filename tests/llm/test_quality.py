"""Tests for text statistics and per-host boilerplate line removal."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_passes_columns_through,
    documents,
    generate_text,
    tokenize,
)
from tests.support import to_multiset
from tidyforce.llm.quality import (
    BoilerplateThresholds,
    remove_frequent_lines,
    with_text_statistics,
)
from tidyforce.llm.queries import quality_verdicts, read_corpus_table

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def statistics_of(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(2)
    parts = ["a ", "a ", "b ", "A\t", "<é>\n", "a\n", "\n", " \r\n"]
    texts = ["".join(rng.choices(parts, k=n % 50)) for n in range(400)] + [
        "no " * 100_000
    ]
    actual = (
        with_text_statistics(documents(spark, texts))
        .select(*STATISTIC_COLUMNS)
        .collect()
    )
    assert actual == list(map(statistics_of, texts))


@pytest.mark.usefixtures("at_any_size")
def test_removes_only_lines_above_per_host_distinct_text_threshold(spark):
    bodies = [generate_text(seed, 30) for seed in range(20)]
    footer = "Copyright 2026 The Made-Up Gazette"
    cases = [
        ("news", f"{bodies[0]}\n\n{footer}\n---", f"{bodies[0]}\n\n---", False),
        (
            "news",
            f"copyright 1999,  the made up gazette!\n{bodies[1]}\n{footer}",
            bodies[1],
            False,
        ),
        ("news", f"{footer}\nHi\n---", "Hi\n---", True),
        *(("at the limit", f"{bodies[n]}\n{footer}", None, False) for n in (2, 3)),
        *(("mirror", f"{bodies[4]}\n{footer}", None, False) for _ in range(6)),
        *((None, f"{bodies[n]}\n{footer}", bodies[n], False) for n in (5, 6, 7, 7)),
        *(("large", f"{bodies[n]}\n{footer}", bodies[n], False) for n in range(8, 11)),
        *(("large", f"{bodies[n]}\n", None, False) for n in range(11, 20)),
    ]
    docs = documents(
        spark, [(n, text, host) for n, (host, text, *_) in enumerate(cases)]
    )
    cleaned_df = remove_frequent_lines(
        docs, limits=BoilerplateThresholds(max_documents=2)
    )
    actual = [
        (row.clean_text, row.depleted) for row in cleaned_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (clean_text or text, depleted) for _, text, clean_text, depleted in cases
    ]


def test_default_threshold_is_independent_of_host_size(spark):
    licence = "Shared under the licence of the Made-Up Gazette"
    # Line matching ignores differences in numbers, so encode each id as letters.
    unique_line = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    lines_by_count = {36: licence, 6: "Just over the limit", 5: "At the limit"}
    text = F.concat_ws(
        "\n",
        unique_line,
        *(F.when(F.col("id") < n, line) for n, line in lines_by_count.items()),
    )
    small_df, large_df = (
        spark.range(size).select(F.lit(host).alias("source"), text.alias("text"))
        for host, size in {"small": 50, "large": 100_000}.items()
    )
    cleaned_df = remove_frequent_lines(small_df.union(large_df)).where(
        "n_removed_lines > 0"
    )
    actual = (
        cleaned_df.groupBy("source", "n_removed_lines", "depleted").count().collect()
    )
    expected_per_host = [(1, True, 30), (2, True, 6)]
    assert to_multiset(actual) == to_multiset(
        [(host, *row) for host in ("small", "large") for row in expected_per_host]
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    docs = odd_docs.withColumns({"n_words": F.lit("old"), "Depleted": F.lit("old")})
    rows = remove_frequent_lines(with_text_statistics(docs)).collect()
    actual = [
        [row[name] for name in ("clean_text", "depleted", *STATISTIC_COLUMNS)]
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(
        [(text or "", False, *statistics_of(text)) for _, text, _ in EDGE_CASE_ROWS]
    )
    assert_passes_columns_through(rows)
    assert remove_frequent_lines(with_text_statistics(no_docs)).collect() == []


def test_keeps_high_quality_sample_documents(spark, medium_folder):
    texts = dict(
        read_corpus_table(spark, medium_folder).select("doc_id", "text").collect()
    )
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, medium_folder).collect()
    }
    for doc_id, text in texts.items():
        n_words, *_, n_repeat_words = stats = statistics_of(text)
        failed = n_words < 10 or 100 * n_repeat_words > 20 * n_words
        assert verdicts[doc_id][1:7] == (*stats, failed)
        assert not (failed and verdicts[doc_id].kept)
    high_quality_rows = (
        read_corpus_table(spark, medium_folder, "labels").where("quality = 1").collect()
    )
    assert sum(verdicts[row.doc_id].kept for row in high_quality_rows) > 0.9 * len(
        high_quality_rows
    )
