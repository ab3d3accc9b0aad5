"""Queries that run each corpus operator with its production settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyforce.llm import (
    block_training,
    extraction,
    fingerprints,
    jaccard,
    language_model,
    mixing,
    packing,
    quality,
    secret_scan,
    tokens,
    toxicity,
    warc,
)
from tidyforce.llm.expressions import in_fold, word_count
from tidyforce.operators.joins import lookup
from tidyforce.operators.keys import Exact
from tidyforce.sources.workspace import generate_scratch_path, store

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_SCORE = 0.3
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``labels`` table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text without boilerplate, training on pages that mark it up."""
    raw_pages = read_corpus_table(spark, sf_dir, "pages")
    pages = extraction.extract_main_text(
        raw_pages, unmarked=block_training.train_block_weights(raw_pages)
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's position, checksum and optionally ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokens.tokenize_and_split(
        docs, tokenizer_path, end_id=END_ID, max_length=SEQUENCE_LENGTH, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    ids_columns = ["ids"] if with_ids else []
    projected_df = pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *ids_columns
    )
    packed_df = packing.pack_pieces(projected_df, SEQUENCE_LENGTH)
    return packed_df.select(*packed_df.drop("ids").columns, *ids_columns)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 2,048-token sequences."""
    return pack_documents(read_corpus_table(spark, sf_dir))


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents (Jaccard similarity >= 0.75 on five-word shingles)."""
    return jaccard.similar_components(read_corpus_table(spark, sf_dir))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""
    secrets = F.col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return secret_scan.find_secrets(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(secrets).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the whole corpus."""
    docs = read_corpus_table(spark, sf_dir)
    return fingerprints.fingerprint_texts(docs, fingerprints.build_lexicon(docs))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and locate toxicity in each document, holding out one of four folds from training."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = in_fold("doc_id", 4, 2)
    labels = read_corpus_table(spark, sf_dir, "labels").where(~held_out)
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.to_json("offending").alias("offending"),
    )


def language_model_scores(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on six of seven folds."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = in_fold("doc_id", 7, 2)
    model = language_model.train_language_model(
        docs.where(~held_out), output or generate_scratch_path(spark)
    )
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    archives = warc.write_archives(pages, output or generate_scratch_path(spark))
    fields = F.col("fields")
    records = store(
        warc.read_archives(archives).select(
            fields[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            warc.payload_digest("payload").alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses = records.where("record_type = 'response'")
    revisits = lookup(
        records.where("record_type = 'revisit'").select(
            "page_id", "record_type", "response"
        ),
        responses.withColumnRenamed("page_id", "refers_to").drop("record_type"),
        [Exact("response")],
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document in a mixture whose source weights cycle 5, 2, 1."""
    docs = read_corpus_table(spark, sf_dir)
    sizes_df = store(docs.select("doc_id", "source", word_count("text").alias("size")))
    mixture_df = mixing.with_copy_counts(
        sizes_df, mixing.plan_mixture(sizes_df, SOURCE_WEIGHTS)
    )
    n_sampled = (F.col("size") * F.col("copies")).alias("taken")
    return mixture_df.select(
        "doc_id", "size", "source_size", "target", n_sampled, "rate", "copies"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the documents that pass the length, repetition and per-source boilerplate filters."""
    stats_df = quality.with_text_statistics(read_corpus_table(spark, sf_dir))
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    return quality.remove_frequent_lines(stats_df, host="source").select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        "n_removed_lines",
    )
