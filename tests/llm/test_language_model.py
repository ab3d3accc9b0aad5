"""Tests for Elias-Fano encoding, the trie, and the sharded model against a dict-based reference."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_max_text_by_id,
    documents,
    tokenize_lowercase,
    generate_text,
)
from tidyforce.llm.elias_fano import EliasFano, encode
from tidyforce.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from tidyforce.llm.ngram_trie import LOG_STEP, Trie, build_levels, encode_trigram_keys
from tidyforce.llm.queries import language_model_scores, read_corpus_table

END_TOKEN = " "


def extract_trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *tokenize_lowercase(text), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    def __init__(self, texts):
        trigram_counts = Counter(
            trigram for text in texts for trigram in extract_trigrams(text)
        )
        self.counts = Counter()
        self.after = defaultdict(Counter)
        for (prev2, prev1, word), count in trigram_counts.items():
            self.counts[word] += count
            self.after[prev1,][word] += 1
            self.after[prev2, prev1][word] += count
        self.total = self.counts.total() + len(self.counts) + 1

    def base_figures(self, text):
        counts = [self.counts[word] for *_, word in extract_trigrams(text)]
        base_score = sum(math.log10((count + 1) / self.total) for count in counts)
        return len(counts), np.count_nonzero(counts), pytest.approx(base_score)

    def score(self, text):
        return sum(
            math.log10(self.probability(*trigram)) for trigram in extract_trigrams(text)
        )

    def probability(self, prev2, prev1, word):
        prob = (self.counts[word] + 1) / self.total
        for counts in filter(None, (self.after[prev1,], self.after[prev2, prev1])):
            prob = (
                max(counts[word] - 0.9, 0) + 0.9 * len(counts) * prob
            ) / counts.total()
        return prob * max(self.counts[word], 1) / (self.counts[word] + 1)


@pytest.mark.parametrize(
    ("count", "bound"), [(0, 1), (1, 1), (500, 20), (500, 10**4), (64, 2**60)]
)
def test_elias_fano_round_trips_and_finds_successors(count, bound):
    rng = np.random.default_rng(count)
    values = np.sort(rng.integers(0, bound, count) >> rng.integers(0, 3, count) * 4)
    encoded = encode(values)
    assert len(encoded) <= 40 + count * (3 + math.log2(1 + bound / max(count, 1))) / 8
    sequence = EliasFano(encoded)
    assert (sequence[np.arange(count)] == values).all()
    targets = np.concatenate([values, rng.integers(0, 2 * bound, 300)])
    starts, ends = np.sort(rng.integers(0, count + 1, (2, len(targets))), axis=0)
    expected = np.clip(np.searchsorted(values, targets), starts, ends)
    assert (sequence.successor(targets, starts, ends) == expected).all()


def test_probabilities_sum_to_one_for_any_context():
    ids = np.random.default_rng(1).zipf(1.5, (3, 4000)) % 30
    unigram = np.full(40, 1 / 40)
    words = np.arange(40)
    trie = Trie(
        build_levels(
            *np.unique(encode_trigram_keys(*ids), return_counts=True), unigram, 0.9
        )
    )
    for prev2, prev1 in [(1, 1), (0, 2), (29, 29), (35, 1), (1, 35)]:
        keys = encode_trigram_keys(np.full(40, prev2), np.full(40, prev1), words)
        assert np.sum(10 ** trie.log_probabilities(keys, unigram)) == pytest.approx(
            1, abs=0.08
        )


def test_reloaded_model_matches_reference_within_quantization_error(spark, output):
    texts = [generate_text(seed, seed % 9, vocabulary=40) for seed in range(400)] + [
        "quite unknown de"
    ]
    train_language_model(documents(spark, texts[:300]), output, block_bytes=500)
    scores = score_texts(
        documents(spark, texts), load_language_model(spark, output)
    ).collect()
    reference = ReferenceModel(texts[:300])
    assert len(scores) == len(texts)
    for doc_id, *metrics, score in scores:
        assert tuple(metrics) == reference.base_figures(texts[doc_id])
        assert score == pytest.approx(
            reference.score(texts[doc_id]), abs=metrics[0] * LOG_STEP
        )


def test_skewed_word_is_distributed_across_shards(spark, tmp_path):
    texts = [" the ".join(f"w{n}x{pos % 50}" for pos in range(100)) for n in range(100)]
    docs = documents(spark, texts)
    model = train_language_model(docs, str(tmp_path), shard_tokens=2000)
    shard_sizes = [file.stat().st_size for file in tmp_path.rglob("*.arrow")]
    assert len(shard_sizes) >= 10 and max(shard_sizes) < sum(shard_sizes) / 5
    reference = ReferenceModel(texts)
    for doc_id, *metrics, score in score_texts(docs, model).collect():
        assert tuple(metrics) == reference.base_figures(texts[doc_id])
        assert metrics[2] < score < 0


def test_handles_edge_case_documents(odd_docs, no_docs, output):
    reference = ReferenceModel(text for _, text, _ in EDGE_CASE_ROWS)
    texts = get_max_text_by_id(EDGE_CASE_ROWS)
    model = train_language_model(odd_docs, output)
    actual = {row.doc_id: row[1:4] for row in score_texts(odd_docs, model).collect()}
    assert actual == {
        doc_id: reference.base_figures(text) for doc_id, text in texts.items()
    }
    assert score_texts(no_docs, model).collect() == []

    empty_model_scores = score_texts(
        odd_docs, train_language_model(no_docs, output)
    ).collect()
    assert len(empty_model_scores) == len(texts) and {
        row[2:] for row in empty_model_scores
    } == {(0, 0.0, 0.0)}


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_folder):
    texts = dict(
        read_corpus_table(spark, medium_folder).select("doc_id", "text").collect()
    )
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    rows = language_model_scores(spark, medium_folder).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out
    assert {row.train_tokens for row in rows} == {reference.counts.total()}
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == reference.base_figures(
            texts[row.doc_id]
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8
