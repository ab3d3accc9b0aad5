"""Five-stage pipeline that turns raw documents into token ids packed into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
but the last preserve their input columns. See the operators' docstrings for how nulls, empty and
long texts, ties and duplicate rows are handled; every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyforce.cli import main
from tidyforce.llm import jaccard, mixing, secret_scan, toxicity
from tidyforce.llm.expressions import word_count
from tidyforce.llm.frames import nest_rows, unnest_rows
from tidyforce.llm.queries import (
    SOURCE_WEIGHTS,
    TOXIC_SCORE,
    pack_documents,
    read_corpus_table,
)
from tidyforce.sources.workspace import scratch_scope, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep null texts."""
    model = toxicity.train_toxicity_model(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    scored = toxicity.score_toxicity(nest_rows(docs, text=F.col("text")), model)
    return unnest_rows(scored.where(F.col("score") < TOXIC_SCORE))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Drop rows with a null id."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Other rows are unchanged."""
    scanned = secret_scan.find_secrets(nest_rows(docs, text=F.col("text")))
    redacted = scanned.withColumn(
        "clean", secret_scan.redacted(F.col("text"), F.col("secrets"))
    )
    row, clean_text = F.col("row"), F.col("clean")
    n_chars = F.when(clean_text != row["text"], F.length(clean_text)).otherwise(
        row["n_chars"]
    )
    updated_row = row.withField("text", clean_text).withField("n_chars", n_chars)
    return unnest_rows(redacted.withColumn("row", updated_row))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each row appears up to three times and keeps its id."""
    sized = nest_rows(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=word_count("text")
    )
    plan = mixing.plan_mixture(sized, SOURCE_WEIGHTS)
    return unnest_rows(mixing.repeat_rows(mixing.with_copy_counts(sized, plan)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the pieces into 2,048-token sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed to the shared directory as Parquet, so losing an executor
    requires recomputing at most one stage. Only the final output is retained.
    """
    docs = read_corpus_table(spark, sf_dir)
    with scratch_scope():
        for _, stage in STAGES:
            with scratch_scope():
                docs = store(stage(spark, docs, sf_dir), outlive_scope=True)
        return store(docs, outlive_scope=True)


if __name__ == "__main__":
    main(queries={"run": run})
