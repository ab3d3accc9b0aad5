"""Train a toxicity model on document-level labels and flag toxic sentences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyforce.llm.batches import lengths_to_bounds, bounds_to_run_ids, text_ranges
from tidyforce.llm.expressions import null_to_empty
from tidyforce.llm.frames import nest_rows, unnest_rows
from tidyforce.llm.noisy_or import ToxicityModel, fit
from tidyforce.llm.sentences import split_sentences
from tidyforce.sources.workspace import scratch_scope, store

_VERDICT = "score double, offending array<struct<start:long,end:long,score:double>>"


@scratch_scope()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 12_000,
    max_bytes: int = 32 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Training uses at most ``max_rows`` untruncated texts, sampled by id hash and totalling at most
    ``max_bytes``. Text is the only feature. Null ids and null labels are dropped, and null text is
    treated as empty. Identical texts and repeated rows are deduplicated and count as toxic if any
    of their labels is. With no toxic examples (e.g. empty input), the model flags nothing.
    """
    doc_id = F.col(id_column).alias("doc")
    texts = docs.select(doc_id, null_to_empty(text_column).alias("text"))
    valid_labels = labels.select(doc_id, F.col("toxic").cast("boolean")).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc").distinct(), "doc", "left_semi")
        .withColumn("draw", F.xxhash64("doc"))
        .orderBy("draw")
        .limit(max_rows)
    )
    sample = store(
        texts.join(F.broadcast(sampled_labels), "doc")
        .where(F.octet_length("text") <= max_bytes)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("draw").alias("draw"))
    )
    # An unpartitioned window is safe here: it only processes the sizes of up to max_rows texts.
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("draw"))
    sizes = sample.select("draw", F.octet_length("text").alias("bytes"))
    within_limit = sizes.withColumn("through", cumulative_bytes).where(
        F.col("through") <= max_bytes
    )
    cutoff_hash = within_limit.agg(F.max("draw")).first()[0]
    training_data = (
        sample.where(F.col("draw") <= F.lit(cutoff_hash)).toArrow().sort_by("draw")
    )
    return fit(
        training_data["text"].combine_chunks(), np.asarray(training_data["toxic"], bool)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.2,
) -> DataFrame:
    """Add each document's toxicity ``score``, from 0 to 1, and its ``offending`` sentences.

    ``offending`` holds the ``start``, exclusive ``end`` (in code points) and ``score`` of each
    sentence scoring at least ``threshold``. Rows are scored independently with no shuffle, so
    identical texts get the same score and duplicates are preserved. Null and empty texts get the
    minimum score, about 0.01. Other columns pass through unless an output column of the same name
    replaces them. Empty input produces empty output.
    """

    @F.arrow_udf(_VERDICT)
    def score_texts(texts: pa.Array) -> pa.Array:
        results = (
            _verdicts(texts[row_slice], model, threshold)
            for row_slice in text_ranges(texts)
        )
        return pa.concat_arrays(list(results))

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on the score.
    score_udf = score_texts.asNondeterministic()
    scored = nest_rows(docs, verdict=score_udf(null_to_empty(text_column)))
    return unnest_rows(
        scored, score=F.col("verdict.score"), offending=F.col("verdict.offending")
    )


def _verdicts(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    sentences = split_sentences(texts)
    text_scores, sentence_scores = model.score(sentences)
    flagged = np.flatnonzero(sentence_scores >= threshold)
    positions = lengths_to_bounds(pc.utf8_length(sentences.texts).to_numpy())
    doc_starts = positions[
        sentences.bounds[bounds_to_run_ids(sentences.bounds)[flagged]]
    ]
    spans = pa.StructArray.from_arrays(
        [
            positions[flagged] - doc_starts,
            positions[flagged + 1] - doc_starts,
            sentence_scores[flagged],
        ],
        ["start", "end", "score"],
    )
    offsets = np.searchsorted(flagged, sentences.bounds).astype(np.int32)
    return pa.StructArray.from_arrays(
        [text_scores, pa.ListArray.from_arrays(offsets, spans)], ["score", "offending"]
    )
