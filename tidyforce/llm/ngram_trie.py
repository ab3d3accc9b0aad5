"""One shard of a trigram model, stored as an Elias-Fano encoded trie in a memory-mapped file.

The root level holds the previous word. Each root node has two sets of children: the words that
follow it (bigrams) and the words that precede it (contexts), whose own children are the trigrams.
Everything needed for backoff is therefore under a single root node. Each level stores monotone
pointers, word ids made monotone by adding the last id of each earlier range, and one byte per node
for a quantized probability or backoff weight. See Pibiri and Venturini, "Efficient data structures
for massive n-gram datasets" (SIGIR 2017).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidyforce.llm.batches import lengths_to_bounds, bounds_to_run_ids, find_run_bounds
from tidyforce.llm.elias_fano import EliasFano, encode

# A key packs three ids into one integer: the previous word, the word before it, and the target.
ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1

# Quantization step for log10 weights: a stored byte b represents -b * LOG_STEP.
LOG_STEP = 1 / 25


def encode_trigram_keys(
    earlier: np.ndarray, previous: np.ndarray, word: np.ndarray
) -> np.ndarray:
    """Pack trigrams into integer keys that sort in trie order."""
    return (previous.astype(np.int64) << ID_BITS | earlier) << ID_BITS | word


def build_levels(
    trigrams: np.ndarray, counts: np.ndarray, unigram_p: np.ndarray, discount: float
) -> dict[str, bytes]:
    """Smooth the counts of sorted, distinct trigrams and encode the trie levels as named buffers.

    Uses interpolated absolute discounting. As in Kneser-Ney, bigrams use continuation counts (the
    number of distinct preceding words), so duplicated text does not inflate them.
    """
    bigram_keys = np.sort(trigrams >> 2 * ID_BITS << ID_BITS | trigrams & ID_MASK)
    bounds = find_run_bounds(bigram_keys)
    bigrams = bigram_keys[bounds[:-1]]
    roots, bigram_bounds, bigram_p, root_backoff = _smooth(
        bigrams, np.diff(bounds), unigram_p[bigrams & ID_MASK], discount
    )
    bigram_idx = np.searchsorted(
        bigrams, trigrams >> 2 * ID_BITS << ID_BITS | trigrams & ID_MASK
    )
    contexts, trigram_bounds, trigram_p, context_backoff = _smooth(
        trigrams, counts, bigram_p[bigram_idx], discount
    )
    return (
        _encode_level("root", np.array([0, len(roots)]), roots, root_backoff)
        | _encode_level("bigram", bigram_bounds, bigrams, bigram_p)
        | _encode_level(
            "context", find_run_bounds(contexts >> ID_BITS), contexts, context_backoff
        )
        | _encode_level("trigram", trigram_bounds, trigrams, trigram_p)
    )


class Trie:
    """Read-only trigram trie backed by the buffers from ``build_levels``."""

    def __init__(self, buffers: dict[str, pa.Buffer | bytes]) -> None:
        self._root, self._bigram, self._context, self._trigram = (
            _TrieLevel(buffers, name)
            for name in ("root", "bigram", "context", "trigram")
        )

    def log_probabilities(
        self, trigrams: np.ndarray, unigram_p: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each trigram's last word given the two before it."""
        word = trigrams & ID_MASK
        earlier = trigrams >> ID_BITS & ID_MASK
        root = self._root.find(
            np.zeros(len(trigrams), np.int64), trigrams >> 2 * ID_BITS
        )
        context = self._context.find(root, earlier)
        log_probs = np.log10(unigram_p[word])
        for history_level, nodes, successor_level in (
            (self._root, root, self._bigram),
            (self._context, context, self._trigram),
        ):
            log_probs[nodes >= 0] += history_level.log_weights(nodes[nodes >= 0])
            children = successor_level.find(nodes, word)
            log_probs[children >= 0] = successor_level.log_weights(
                children[children >= 0]
            )
        return log_probs


class _TrieLevel:
    def __init__(self, buffers: dict[str, pa.Buffer | bytes], name: str) -> None:
        self._pointers = EliasFano(buffers[f"{name}_pointers"])
        self._ids = EliasFano(buffers[f"{name}_ids"])
        self._weights = np.frombuffer(buffers[f"{name}_weights"], np.uint8)

    def find(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each parent's child with the given id, or -1 if absent or the parent is -1."""
        run_bounds = find_run_bounds(parents << ID_BITS | ids)
        parents = parents[run_bounds[:-1]]
        ids = ids[run_bounds[:-1]]
        nodes = np.full(len(ids), -1)
        valid_idx = np.flatnonzero(parents >= 0)
        # The ids have a leading zero sentinel, so a range's pointer indexes the value before it.
        base = self._pointers[parents[valid_idx]]
        last = self._pointers[parents[valid_idx] + 1]
        targets = self._ids[base] + ids[valid_idx]
        positions = self._ids.successor(targets, base + 1, last + 1)
        is_match = (positions <= last) & (
            self._ids[np.minimum(positions, last)] == targets
        )
        nodes[valid_idx[is_match]] = positions[is_match] - 1
        return np.repeat(nodes, np.diff(run_bounds))

    def log_weights(self, nodes: np.ndarray) -> np.ndarray:
        return self._weights[nodes] * -LOG_STEP


def _smooth(
    keys: np.ndarray, counts: np.ndarray, lower_order_p: np.ndarray, discount: float
) -> tuple[np.ndarray, ...]:
    """Return the histories, history bounds, probabilities and backoff weights of sorted n-grams."""
    bounds = find_run_bounds(keys >> ID_BITS)
    history_ids = bounds_to_run_ids(bounds)
    totals = np.diff(lengths_to_bounds(counts)[bounds])
    backoff = discount * np.diff(bounds) / totals
    probabilities = (counts - discount) / totals[history_ids] + backoff[
        history_ids
    ] * lower_order_p
    return keys[bounds[:-1]] >> ID_BITS, bounds, probabilities, backoff


def _encode_level(
    name: str, pointers: np.ndarray, keys: np.ndarray, weights: np.ndarray
) -> dict[str, bytes]:
    ids = np.concatenate([[0], keys & ID_MASK])
    ids[1:] += np.cumsum(ids[pointers])[bounds_to_run_ids(pointers)]
    quantized = np.minimum(np.rint(np.log10(weights) / -LOG_STEP), 255)
    return {
        f"{name}_pointers": encode(pointers),
        f"{name}_ids": encode(ids),
        f"{name}_weights": quantized.astype(np.uint8).tobytes(),
    }
