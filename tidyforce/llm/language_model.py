"""A corpus-wide trigram language model, sharded to limit per-task memory.

Words are hashed into a fixed number of classes, and each class's id is its frequency rank. The trie
predicts classes, and a word's probability within its class comes from exact counts (Brown et al.,
1992). Only the class table is collected or broadcast, regardless of vocabulary size.

Trigrams are sharded by their middle word. A hot key such as "the" is split across shards by the
preceding word, and each shard smooths its own bigrams. Training shuffles counts to the shards;
scoring sends them lookup requests and sums the responses for each block of documents. All payloads
are compressed arrays, with one message per block and shard.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyforce.llm.batches import (
    Batches,
    TokenizedTexts,
    lengths_to_bounds,
    bounds_to_run_ids,
    pack,
    iter_rows,
    find_run_bounds,
    slice_batches,
    split_words,
    unpack,
)
from tidyforce.llm.counters import COUNTER_SCHEMA, partition_counters, sum_counters
from tidyforce.llm.elias_fano import EliasFano, encode
from tidyforce.llm.expressions import null_to_empty
from tidyforce.llm.frames import SHUFFLE_CLEANUP_CONF, select_texts_by_id
from tidyforce.llm.ngram_trie import (
    ID_BITS,
    ID_MASK,
    Trie,
    build_levels,
    encode_trigram_keys,
)
from tidyforce.llm.shared_files import new_file, open_file
from tidyforce.operators.sizing import get_shuffle_partitions
from tidyforce.session import using
from tidyforce.sources.files import Folder
from tidyforce.sources.releases import Release, get_latest_release, create_release

_NUM_CLASSES = 1 << ID_BITS
_COUNTS_SCHEMA = (
    "shard int, grams binary, gram_counts binary, words binary, word_counts binary"
)
_REQUESTS_SCHEMA = (
    "shard int, block binary, doc_ids binary, grams binary, gram_docs binary, "
    "words binary, word_counts binary, word_docs binary"
)
_RESPONSES_SCHEMA = "block binary, doc_ids binary, docs binary, sums binary"
_SUM_COLUMNS = ("n_tokens", "n_unknown", "log_counts", "cost")

# Logarithms are summed in these fixed-point units, so totals do not depend on response order.
_COUNT_UNIT, _COST_UNIT = 2.0**-30, 2.0**-14


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's shard files and its corpus counts of ``tokens`` and distinct ``words``."""

    shards: DataFrame
    layout: Broadcast
    tokens: int
    words: int


def train_language_model(
    docs: DataFrame,
    output: str,
    text_column: str = "text",
    *,
    discount: float = 0.9,
    shard_tokens: int = 1_500_000,
    block_bytes: int = 8 << 20,
) -> LanguageModel:
    """Count all trigrams in the untruncated texts and publish the model to ``output``.

    Tokens are ASCII-lowercased words, plus an end token after each text. No n-grams are pruned. A
    task needs about 150 bytes per shard token and 20 per block byte. Scale ``shard_tokens`` and
    ``block_bytes`` with executor memory to avoid fragmenting a large corpus into tiny messages.

    All rows are counted, including duplicates. A null or empty text contains only the end token.
    Other columns are ignored. A model trained on empty input gives the unknown word probability 1.
    """
    spark = docs.sparkSession
    texts = docs.select(null_to_empty(text_column).alias("text"))
    class_counts = sum_counters(
        texts.mapInArrow(_count_classes, COUNTER_SCHEMA), _NUM_CLASSES
    )
    sharding = {
        "shard_tokens": shard_tokens,
        "min_shards": get_shuffle_partitions(docs),
    }
    layout = _ShardLayout.of(class_counts, **sharding)
    broadcast_layout = spark.sparkContext.broadcast(tuple(layout))
    release = create_release(spark, output)
    folder = Folder(spark, release.path("tries")).location

    def count_ngrams(batches: Batches) -> Batches:
        for batch in slice_batches(batches, block_bytes):
            yield _build_message_batch(
                _count_block_ngrams(batch, _ShardLayout(*broadcast_layout.value)),
                _COUNTS_SCHEMA,
            )

    def write_shards(batches: Batches) -> Batches:
        for shard, messages in itertools.groupby(iter_rows(batches), itemgetter(0)):
            buffers = _build_shard(
                messages, _ShardLayout(*broadcast_layout.value), discount, shard_tokens
            )
            levels = pa.record_batch({name: [data] for name, data in buffers.items()})
            with new_file(folder, f"shard-{shard}", ".arrow") as (path, stream):
                with pa.ipc.new_file(stream, levels.schema) as writer:
                    writer.write(levels)
            num_words = len(np.frombuffer(buffers["words"], np.uint64))
            yield pa.record_batch(
                {"shard": [shard], "path": [path], "words": [num_words]}
            )

    counts = texts.mapInArrow(count_ngrams, _COUNTS_SCHEMA).repartitionById(
        layout.shards, "shard"
    )
    with using(spark, SHUFFLE_CLEANUP_CONF):
        release.write(
            shards=counts.mapInArrow(
                write_shards, "shard long, path string, words long"
            ),
            classes=spark.createDataFrame(pa.table(partition_counters(class_counts))),
        )
    vocab_size = release.read("shards").agg(F.sum("words")).first()[0] or 0
    release.publish(tokens=int(class_counts.sum()), words=vocab_size, sharding=sharding)
    return _load_from_release(release, broadcast_layout)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the latest model that ``train_language_model`` published to ``folder``."""
    release = get_latest_release(spark, folder)
    if release is None:
        raise FileNotFoundError(f"no language model is published under {folder}")
    class_counts = sum_counters(release.read("classes"), _NUM_CLASSES)
    layout = _ShardLayout.of(class_counts, **release.notes["sharding"])
    return _load_from_release(release, spark.sparkContext.broadcast(tuple(layout)))


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each document's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the full text and its end token. ``base_score`` is the
    equivalent under a unigram model with add-one smoothing. A null or empty text contains only the
    end token. Identical texts get identical scores. Rows with a null id are dropped, duplicate ids
    keep the maximum text, and other columns are ignored. Empty input produces an empty result.
    """
    broadcast_layout = model.layout

    def build_requests(batches: Batches) -> Batches:
        for batch in slice_batches(batches, block_bytes):
            yield _build_message_batch(
                _build_block_requests(batch, _ShardLayout(*broadcast_layout.value)),
                _REQUESTS_SCHEMA,
            )

    def process_requests(batches: Batches) -> Batches:
        for path, messages in itertools.groupby(iter_rows(batches), itemgetter(-1)):
            shard = _Shard(path, _ShardLayout(*broadcast_layout.value))
            for _, block, doc_ids, *payload, _ in messages:
                doc_indices, sums = map(pack, shard.answer(*map(unpack, payload)))
                yield pa.record_batch(
                    [[block], [doc_ids], [doc_indices], [sums]],
                    _parse_column_names(_RESPONSES_SCHEMA),
                )

    # Multiple tasks can memory-map the same file, so a skewed shard's requests can be split.
    totals = (
        select_texts_by_id(docs, id_column, text_column)
        .mapInArrow(build_requests, _REQUESTS_SCHEMA)
        .join(model.shards.select("shard", "path"), "shard", "left")
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(process_requests, _RESPONSES_SCHEMA)
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(
            _aggregate_responses,
            ", ".join(f"{name} long" for name in ("doc", *_SUM_COLUMNS)),
        )
    )
    n_tokens = F.col("n_tokens")
    log_total = math.log10(model.tokens + model.words + 1)
    return totals.select(
        F.col("doc").alias(id_column),
        n_tokens,
        (n_tokens - F.col("n_unknown")).alias("n_known"),
        (F.col("log_counts") * _COUNT_UNIT - n_tokens * log_total).alias("base_score"),
        (-F.col("cost") * _COST_UNIT).alias("score"),
    )


def _load_from_release(release: Release, layout: Broadcast) -> LanguageModel:
    metadata = release.notes
    return LanguageModel(
        release.read("shards"), layout, metadata["tokens"], metadata["words"]
    )


class _ShardLayout(NamedTuple):
    """Maps classes to ids, and ids to probabilities and shards. Unseen classes share one id."""

    ids: np.ndarray
    unigram: np.ndarray
    first_shard: np.ndarray
    spread: np.ndarray
    shards: int
    total: int

    @classmethod
    def of(
        cls, class_counts: np.ndarray, shard_tokens: int, min_shards: int
    ) -> _ShardLayout:
        seen = np.flatnonzero(class_counts)
        seen = seen[np.argsort(-class_counts[seen], kind="stable")]
        ids = np.full(_NUM_CLASSES, len(seen), np.int32)
        ids[seen] = np.arange(len(seen))
        # Add one to each class count to reserve probability for out-of-vocabulary words.
        counts = np.append(class_counts[seen], 0) + 1
        total = int(counts.sum())
        shards_per_class = -(-counts // shard_tokens)
        buckets = lengths_to_bounds(counts)[:-1] // min(
            shard_tokens, -(-total // min_shards)
        )
        is_last = np.append(buckets[1:] > buckets[:-1], True)
        first_shard = lengths_to_bounds(shards_per_class * is_last).astype(np.int32)
        return cls(
            ids,
            counts / total,
            first_shard,
            shards_per_class.astype(np.int32),
            int(first_shard[-1]),
            total,
        )

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        return self.ids[_hash_to_class(hashes)]

    def gram_shards(self, trigrams: np.ndarray) -> np.ndarray:
        middle_ids = trigrams >> 2 * ID_BITS
        first_ids = trigrams >> ID_BITS & ID_MASK
        return (
            self.first_shard[middle_ids]
            + first_ids.astype(np.int32) % self.spread[middle_ids]
        )

    def word_shards(self, hashes: np.ndarray) -> np.ndarray:
        return _hash_to_class(hashes) * self.shards >> ID_BITS


class _Shard:
    """A shard file opened for lookups. Shards that received no counts have no file."""

    def __init__(self, path: str | None, layout: _ShardLayout) -> None:
        if path is None:
            buffers = _build_shard(iter(()), layout, 0, 0)
        else:
            with open_file(path) as file:
                levels = pa.ipc.open_file(file).get_batch(0)
            buffers = {name: levels[name].buffers()[2] for name in levels.column_names}
        self._layout, self._trie = layout, Trie(buffers)
        self._words = np.frombuffer(buffers["words"], np.uint64)
        self._running_counts = EliasFano(buffers["word_counts"])

    def answer(
        self, trigrams, trigram_docs, words, occurrences, word_docs
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents' indices within the block and their flattened ``_SUM_COLUMNS``."""
        start, end = (
            np.searchsorted(self._words, words, side) for side in ("left", "right")
        )
        counts = self._running_counts[end] - self._running_counts[start]
        unigram = self._layout.unigram
        emission_probs = np.maximum(counts, 1) / (
            unigram[self._layout.ids_of(words)] * self._layout.total
        )
        log_terms = (
            np.log10(counts + 1) / _COUNT_UNIT,
            -np.log10(emission_probs) / _COST_UNIT,
        )

        num_docs = 1 + max(trigram_docs.max(initial=0), word_docs.max(initial=0))
        sums = np.zeros((len(_SUM_COLUMNS), num_docs), np.int64)
        for total, values in zip(sums, (np.ones(len(words)), counts == 0, *log_terms)):
            np.add.at(
                total,
                word_docs,
                np.repeat(np.rint(values).astype(np.int64), occurrences),
            )
        costs = -self._trie.log_probabilities(trigrams, unigram) / _COST_UNIT
        np.add.at(sums[-1], trigram_docs, np.rint(costs).astype(np.int64))
        doc_indices = np.flatnonzero(sums.any(axis=0))
        return doc_indices, sums[:, doc_indices].ravel()


def _aggregate_responses(batches: Batches) -> Batches:
    for _, responses in itertools.groupby(iter_rows(batches), itemgetter(0)):
        doc_ids, index_arrays, partial_sums = (
            list(map(unpack, column)) for column in list(zip(*responses))[1:]
        )
        doc_ids = np.concatenate(doc_ids)
        sums = np.zeros((len(_SUM_COLUMNS), len(doc_ids)), np.int64)
        for doc_indices, partial_sum in zip(index_arrays, partial_sums):
            sums[:, doc_indices] += partial_sum.reshape(
                len(_SUM_COLUMNS), len(doc_indices)
            )
        yield pa.record_batch([doc_ids, *sums], ["doc", *_SUM_COLUMNS])


def _hash_to_class(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - ID_BITS)).view(np.int64)


def _tokenize_batch(
    batch: pa.RecordBatch,
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return a batch's tokens, along with the hash and count of each distinct token."""
    tokens = split_words(pc.ascii_lower(batch["text"])).with_ends()
    return (
        tokens,
        tokens.hashes(),
        np.bincount(tokens.indices, minlength=len(tokens.vocabulary)),
    )


def _count_classes(batches: Batches) -> Batches:
    class_counts = np.zeros(_NUM_CLASSES, np.int64)
    for batch in slice_batches(batches):
        _, hashes, counts = _tokenize_batch(batch)
        np.add.at(class_counts, _hash_to_class(hashes), counts)
    if class_counts.any():
        yield pa.record_batch(partition_counters(class_counts))


def _build_trigrams(tokens: TokenizedTexts, class_ids: np.ndarray) -> np.ndarray:
    """Build one trigram per token, resetting the context to two end tokens for each text."""
    token_ids = class_ids[tokens.indices]
    first_ids = np.roll(token_ids, 2)
    first_ids[tokens.bounds[:-1]] = token_ids[-1]
    return encode_trigram_keys(first_ids, np.roll(token_ids, 1), token_ids)


def _group_by_shard(*shard_columns: np.ndarray) -> Iterator[tuple]:
    """Iterate over distinct shards with their indices in each column, in ascending order."""
    orders = [np.argsort(shards, kind="stable") for shards in shard_columns]
    sorted_columns = [shards[order] for shards, order in zip(shard_columns, orders)]
    shard_ids = np.unique(
        np.concatenate(
            [shards[find_run_bounds(shards)[:-1]] for shards in sorted_columns]
        )
    )
    split_points = (np.searchsorted(shards, shard_ids[1:]) for shards in sorted_columns)
    return zip(shard_ids.tolist(), *map(np.split, orders, split_points))


def _build_message_batch(rows: Iterator[tuple], schema: str) -> pa.RecordBatch:
    shards, *packed = zip(*((shard, *map(pack, arrays)) for shard, *arrays in rows))
    return pa.record_batch(
        [pa.array(shards, pa.int32()), *map(pa.array, packed)],
        _parse_column_names(schema),
    )


def _parse_column_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def _count_block_ngrams(batch: pa.RecordBatch, layout: _ShardLayout) -> Iterator[tuple]:
    tokens, hashes, counts = _tokenize_batch(batch)
    trigrams, trigram_counts = np.unique(
        _build_trigrams(tokens, layout.ids_of(hashes)), return_counts=True
    )
    hashes = hashes[counts > 0]
    counts = counts[counts > 0].astype(np.int32)
    trigram_counts = trigram_counts.astype(np.int32)
    for shard, trigram_idx, word_idx in _group_by_shard(
        layout.gram_shards(trigrams), layout.word_shards(hashes)
    ):
        yield shard, trigrams[trigram_idx], trigram_counts[trigram_idx], hashes[
            word_idx
        ], counts[word_idx]


def _build_block_requests(
    batch: pa.RecordBatch, layout: _ShardLayout
) -> Iterator[tuple]:
    tokens, hashes, counts = _tokenize_batch(batch)
    doc_ids = batch["doc"].to_numpy()
    doc_indices = bounds_to_run_ids(tokens.bounds)
    block = doc_ids[:1]
    trigrams = _build_trigrams(tokens, layout.ids_of(hashes))
    order = np.argsort(trigrams)
    trigrams = trigrams[order]
    trigram_docs = doc_indices[order]
    # Words are range-partitioned by hash, so sorting by hash makes each shard's tokens contiguous.
    hash_order = np.argsort(hashes)
    word_docs = np.sort(
        np.argsort(hash_order)[tokens.indices] << 32 | doc_indices
    ).astype(np.int32)
    hashes = hashes[hash_order]
    counts = counts[hash_order].astype(np.int32)
    start = 0
    for shard, trigram_idx, word_idx in _group_by_shard(
        layout.gram_shards(trigrams), layout.word_shards(hashes)
    ):
        end = start + counts[word_idx].sum()
        word_payload = hashes[word_idx], counts[word_idx], word_docs[start:end]
        yield shard, block, doc_ids, trigrams[trigram_idx], trigram_docs[
            trigram_idx
        ], *word_payload
        # A block is keyed by its first document id. Only its first message includes all the ids.
        start, doc_ids = end, doc_ids[:0]


def _build_shard(
    messages: Iterator[tuple], layout: _ShardLayout, discount: float, shard_tokens: int
) -> dict[str, bytes]:
    """Encode a shard's counts, merging them incrementally so duplicate keys do not fill memory."""
    trigrams, words = (
        [(np.zeros(0, key_dtype), np.zeros(0, np.int64))]
        for key_dtype in (np.int64, np.uint64)
    )
    num_buffered = 0
    for _, *packed in messages:
        trigrams.append((unpack(packed[0]), unpack(packed[1])))
        words.append((unpack(packed[2]), unpack(packed[3])))
        num_buffered += len(trigrams[-1][0]) + len(words[-1][0])
        if num_buffered > 2 * shard_tokens:
            trigrams = [_merge_counts(trigrams)]
            words = [_merge_counts(words)]
            num_buffered = 0
    trigrams, (hashes, counts) = _merge_counts(trigrams), _merge_counts(words)
    vocabulary = {
        "words": hashes.tobytes(),
        "word_counts": encode(lengths_to_bounds(counts)),
    }
    return build_levels(*trigrams, layout.unigram, discount) | vocabulary


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    bounds = find_run_bounds(keys := keys[order])
    return keys[bounds[:-1]], np.diff(lengths_to_bounds(counts[order])[bounds])
