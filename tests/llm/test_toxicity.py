"""Tests for the toxicity model trained on document-level labels. The insults are made-up nonsense words."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    LONG_TEXT,
    assert_passes_columns_through,
    documents,
    generate_text,
)
from tests.support import table
from tidyforce.llm import toxicity
from tidyforce.llm.expressions import in_fold
from tidyforce.llm.noisy_or import ToxicityModel
from tidyforce.llm.queries import read_corpus_table, toxicity_scores
from tidyforce.llm.sentences import split_sentences
from tidyforce.llm.toxicity import score_toxicity, train_toxicity_model

MODEL = ToxicityModel(("zorg ",), (6.0,))
LABELS_SCHEMA = "doc_id long, toxic int"


def example(seed):
    """Return a generated text and its single toxic sentence, or None. The insult's suffix varies."""
    rng = random.Random(seed)
    sentences = [
        f"{generate_text(rng.random(), 8)} é. " for _ in range(rng.randint(1, 12))
    ]
    if seed % 4:
        return "".join(sentences), None
    insult = f"{generate_text(seed, 3)} {rng.choice(['Zorg,', f'wrex{generate_text(seed, 1)}'])} ba!\n"
    sentences.insert(rng.randrange(len(sentences)), insult)
    return "".join(sentences), insult


def test_learns_toxic_sentences_from_document_labels(spark):
    texts, insults = zip(*map(example, range(600)))
    docs = documents(spark, texts)
    labels = table(
        spark, LABELS_SCHEMA, [(n, int(bool(insults[n]))) for n in range(400)]
    )
    held_out_df = score_toxicity(
        docs.where("doc_id >= 400"), train_toxicity_model(docs, labels)
    )
    for row in held_out_df.collect():
        flagged_sentences = [row.text[span.start : span.end] for span in row.offending]
        assert flagged_sentences == (
            [insults[row.doc_id]] if insults[row.doc_id] else []
        )
        assert (row.score >= 0.3) == bool(flagged_sentences)


def test_document_score_is_noisy_or_of_sentence_scores():
    sentences = split_sentences(pa.array(["", "Zorg. fine? “zorg”\nzorgs 3.5", "ok"]))
    assert sentences.texts.to_pylist() == [
        "Zorg. ",
        "fine? ",
        "“zorg”\n",
        "zorgs 3.5",
        "ok",
    ]
    (empty_score, mixed_score, clean_score), scores = ToxicityModel(
        ("zorg ",), (2.0,)
    ).score(sentences)
    assert (scores > 0).tolist() == [True, False, True, False, False]
    assert empty_score == clean_score and 1 - mixed_score == pytest.approx(
        (1 - empty_score) * np.prod(1 - scores)
    )


def test_long_text_does_not_inflate_score_or_mask_final_toxic_sentence(spark):
    docs = documents(spark, [LONG_TEXT * 40, f"{LONG_TEXT * 40} zorg"])
    clean_row, toxic_row = score_toxicity(docs, MODEL).collect()
    assert clean_row.score < 0.02 and toxic_row.score > 0.9
    assert [toxic_row.text[span.start : span.end] for span in toxic_row.offending] == [
        "zorg"
    ]


@pytest.mark.parametrize(
    ("bound", "rows"), [({"max_rows": 7}, 7), ({"max_bytes": 35}, 3)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, rows):
    monkeypatch.setattr(toxicity, "fit", lambda texts, _: texts.to_pylist())
    docs = documents(spark, [f"text {n:05}" for n in range(50)])
    labels = table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(500)])
    assert len(train_toxicity_model(docs, labels, **bound)) == rows


def test_handles_edge_case_documents_and_labels(spark, odd_docs, no_docs):
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (2, None), (None, 1), (7, 0), (8, 0), (8, 1), (99, 1)],
    )
    assert train_toxicity_model(odd_docs, labels) == ToxicityModel()
    assert train_toxicity_model(no_docs, labels.limit(0)) == ToxicityModel()
    for model in (MODEL, ToxicityModel()):
        rows = score_toxicity(
            odd_docs.withColumn("SCORE", F.lit("old")), model
        ).collect()
        assert {(round(row.score, 2), len(row.offending)) for row in rows} == {
            (0.01, 0)
        }
        assert len(rows) == odd_docs.count()
        assert_passes_columns_through(rows)
    assert score_toxicity(no_docs, MODEL).collect() == []


def test_held_out_precision_and_recall_without_label_leakage(
    spark, medium_folder, output
):
    labels = read_corpus_table(spark, medium_folder, "labels")
    flipped_label = F.when(in_fold("doc_id", 4, 2), 1 - labels.toxic).otherwise(
        labels.toxic
    )
    labels.withColumn("toxic", flipped_label).write.parquet(f"{output}/labels.parquet")
    read_corpus_table(spark, medium_folder).write.parquet(f"{output}/documents.parquet")
    held_out = (
        toxicity_scores(spark, output)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert true_positives >= 0.8 * sum(row.toxic for row in held_out)
    assert true_positives >= 0.8 * sum(row.predicted for row in held_out)
