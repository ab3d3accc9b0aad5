"""Tokenise documents and split them into chunks that fit the maximum sequence length."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidyforce.llm.batches import (
    Batches,
    lengths_to_bounds,
    bounds_to_run_ids,
    slice_batches,
    split_words,
)
from tidyforce.llm.expressions import null_to_empty

TOKEN_DTYPE = np.dtype("<u4")

# Limits worker memory. Frequent words are cached early, and cache misses are simply re-encoded.
_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 500


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    max_length: int,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split into chunks of up to ``max_length`` tokens.

    Each chunk has its document id, ``start`` (token offset), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian unsigned 32-bit). ``by_word`` encodes each distinct word once, which
    is several times faster but only correct for tokenizers that discard whitespace.

    Null and empty texts produce one chunk containing only ``end_id``. Duplicate rows produce
    duplicate chunks, null ids are preserved, and other columns are ignored. Empty input produces
    empty output.
    """
    # Workers reuse a broadcast across tasks, so the word cache inside it persists too.
    encoder_state = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_path).read_text("utf-8"), {})
    )

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or _Encoder(*encoder_state.value, end_id)
            encode = encoder.by_word if by_word else encoder.by_text
            yield _pieces(batch["id"], *encode(batch["text"]), max_length)

    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        null_to_empty(text_column).alias("text"),
    )
    chunks = texts.mapInArrow(
        tokenize_partition,
        "id long, start long, length long, doc_tokens long, ids binary",
    )
    return chunks.withColumnRenamed("id", id_column)


class _Encoder:
    """Encodes texts into a flat buffer of token ids and each text's offsets within it."""

    def __init__(
        self, tokenizer_json: str, word_cache: dict[str, bytes], end_id: int
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._known = end_id, word_cache
        word_cache[" "] = np.array([end_id], TOKEN_DTYPE).tobytes()

    def by_text(self, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
        encodings = (
            self._tokenizer.encode(t.as_py(), add_special_tokens=False) for t in texts
        )
        ids = [
            np.array([*encoding.ids, self._end_id], TOKEN_DTYPE)
            for encoding in encodings
        ]
        return pa.py_buffer(np.concatenate(ids)), lengths_to_bounds(
            np.array(list(map(len, ids)))
        )

    def by_word(self, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
        words = split_words(texts).with_ends()
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        ids = np.array(list(map(self._known.get, vocabulary)), object)
        cache_misses = np.flatnonzero(np.equal(ids, None))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            ids[indices] = np.array(
                self._encode_words(vocabulary[indices].tolist()), object
            )
        _, offsets, data = (
            pa.array(ids, pa.large_binary()).take(words.indices).buffers()
        )
        return (
            data,
            np.frombuffer(offsets, np.int64)[words.bounds] // TOKEN_DTYPE.itemsize,
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        data = np.array(encoding.ids, TOKEN_DTYPE).tobytes()
        word_starts = lengths_to_bounds(np.array(list(map(len, words))) + 1)
        token_starts = np.array([start for start, _ in encoding.offsets], np.int64)
        bounds = TOKEN_DTYPE.itemsize * np.searchsorted(token_starts, word_starts)
        ids = [data[start:end] for start, end in pairwise(bounds.tolist())]
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known.update(zip(words, ids))
        return ids


def _pieces(
    doc_ids: pa.Array, token_buffer: pa.Buffer, bounds: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(bounds)
    chunk_bounds = lengths_to_bounds(-(-doc_tokens // max_length))
    doc_indices = bounds_to_run_ids(chunk_bounds)
    start = (np.arange(len(doc_indices)) - chunk_bounds[doc_indices]) * max_length
    length = np.minimum(doc_tokens[doc_indices] - start, max_length)
    offsets = pa.py_buffer(lengths_to_bounds(length) * TOKEN_DTYPE.itemsize)
    ids = pa.Array.from_buffers(
        pa.large_binary(), len(doc_indices), [None, offsets, token_buffer]
    )
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": ids.cast(pa.binary()),
        }
    )
