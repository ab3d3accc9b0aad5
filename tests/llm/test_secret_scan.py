"""Tests for secret scanning. All passwords, keys and tokens here are fake test values."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_passes_columns_through,
    documents,
    generate_text,
)
from tests.support import table
from tidyforce.llm import randomness, secret_scan
from tidyforce.llm.queries import read_corpus_table, secret_spans

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KEY_ID = "AKIA" + "EXAMPLE0" * 2


def expected_spans(text):
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def generate_random_token(encoding, length, seed):
    return "".join(
        random.Random(seed).choices(randomness.ALPHABETS[encoding], k=length)
    )


def scan(spark, texts, **options):
    scanned_df = secret_scan.find_secrets(documents(spark, texts), **options)
    redacted_col = secret_scan.redacted(F.col("text"), F.col("secrets"), "#")
    return scanned_df.select("secrets", redacted_col).collect()


def test_known_patterns_match_reference_regexes_and_are_redacted(spark):
    rng = random.Random(5)
    parts = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "﻿",
        "abc",
    ]
    parts += ["0123456789ab", "AKIA", "EXAMPLE0", KEY_ID, "\n"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts += ["secret: token = abcdefgh", "😀 token=abcdef; " * 20_000]
    for text, (spans, redacted) in zip(texts, scan(spark, texts)):
        assert [span for span in spans if span.kind != "random"] == expected_spans(text)
        secret_offsets = {i for span in spans for i in range(span.start, span.end)}
        masked = "".join(
            "#" if i in secret_offsets else char for i, char in enumerate(text)
        )
        assert redacted == re.sub("#+", "#", masked)


def test_detects_random_tokens_in_all_encodings_and_ignores_benign_tokens(spark):
    secrets = [
        generate_random_token(encoding, 40, seed)
        for encoding in randomness.ALPHABETS
        for seed in range(30)
    ]
    benign_tokens = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "docs/user_guide/getting-started/index",
        "A1A1A1A1A1A1A1A1A1A1A1A1",
        "2027010712000012345678",
        "-" * 60,
    ]
    detected = [
        bool(spans)
        for spans, _ in scan(spark, [f"see {t}." for t in secrets + benign_tokens])
    ]
    assert sum(detected[: len(secrets)]) >= 0.97 * len(secrets)
    assert not any(detected[len(secrets) :])


def test_redacts_short_keys_and_keys_with_prefix_or_path(spark):
    # The keys are randomly generated for this test and are not real credentials.
    key_formats = [
        ("key-{}", "base36", 32),
        ("key_{}", "upper_hex", 32),
        ("https://example.org/api/hooks/services/{}", "base62", 24),
        ("{}", "base62", 16),
    ]
    cases = [
        (template, generate_random_token(encoding, n, seed))
        for template, encoding, n in key_formats
        for seed in range(100)
    ]
    results = scan(
        spark, [f"😀 see {template.format(key)}." for template, key in cases]
    )
    redacted_counts = Counter(
        template
        for (template, _), (_, redacted) in zip(cases, results)
        if redacted.endswith("#.")
    )
    assert all(
        redacted_counts[template] >= 97 for template, *_ in key_formats
    ), redacted_counts
    assert all(len(spans) <= 1 for spans, _ in results)


def test_each_token_segment_is_calibrated_and_reported_once_at_its_offset(spark):
    # The keys are randomly generated for this test and are not real credentials.
    keys = [
        generate_random_token("base36", 32, 1),
        generate_random_token("hex", 32, 2),
        generate_random_token("upper_hex", 32, 3),
    ]
    text = "😀 old/deploy_key-{}/commit_{}--{}/index".format(*keys)
    assert {"base36/10", "upper_hex/10"} <= set(
        secret_scan.calibrate_cutoffs(documents(spark, [text]))
    )
    ((spans, redacted),) = scan(spark, [text], cutoffs={})
    assert [span.kind for span in spans] == ["random", "hex", "random"]
    assert redacted == "😀 old/deploy_key-#/commit_#--#/index"


@pytest.mark.parametrize(
    ("token", "failed"),
    [
        ("".join(random.Random(1).choices("05af9", k=96)), {"symbols"}),
        ("".join(sorted("0123456789abcdef" * 6)), {"runs", "serial"}),
        ("0f1e2d3c4b5a6978" * 6, {"runs", "serial"}),
        (generate_random_token("hex", 96, 3), set()),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(spark, token, failed):
    p_values_col = randomness.run_randomness_tests(
        F.col("token"), randomness.infer_encoding(F.col("token"))
    )
    (p_values,) = table(spark, "token string", [(token,)]).select(p_values_col).first()
    assert {name for name, p in p_values.asDict().items() if p < 0.001} == failed


def test_cutoff_increases_only_for_length_with_many_false_positives(spark):
    identifiers = [
        generate_text(n, 12).title().replace(" ", "")[:18] + f"{n % 100:02}"
        for n in range(3000)
    ]
    keys = [
        generate_random_token("base62", length, seed)
        for length in (20, 64)
        for seed in range(60)
    ]
    cutoffs = secret_scan.calibrate_cutoffs(
        documents(spark, [" ".join(identifiers + keys)] * 2)
    )
    assert cutoffs["base62/8"] > cutoffs["base62/12"] == secret_scan.P_VALUE_CUTOFFS[0]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    scanned_df = secret_scan.find_secrets(odd_docs.withColumn("secrets", F.lit(0)))
    rows = scanned_df.withColumn(
        "clean", secret_scan.redacted(scanned_df.text, scanned_df.secrets)
    ).collect()
    assert [(row.secrets, row.clean) for row in rows] == [
        ([], text) for _, text, _ in EDGE_CASE_ROWS
    ]
    assert_passes_columns_through(rows)
    assert secret_scan.find_secrets(no_docs).collect() == []


def test_secret_spans_match_reference_on_sample_corpus(spark, medium_folder):
    texts = dict(
        read_corpus_table(spark, medium_folder).select("doc_id", "text").collect()
    )
    result = secret_spans(spark, medium_folder).collect()
    assert len(result) == len(texts) and any(row.spans for row in result)
    for row in result:
        spans = [":".join(map(str, span)) for span in expected_spans(texts[row.doc_id])]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
