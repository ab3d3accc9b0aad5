"""Multiple-instance toxicity classifier: a text is toxic if any of its sentences is.

Each sentence is scored by a logistic model over its cues (word and prefix features), and each text
by the noisy-OR of those scores (Viola, Platt and Zhang, 2005). Training uses only text-level
labels; the noisy-OR gradient attributes each label to the sentences that best explain it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidyforce.llm.batches import bounds_to_run_ids, find_run_bounds, text_ranges
from tidyforce.llm.sentences import Sentences, extract_cues, find_cues, split_sentences

# Baseline log-odds of a sentence, and the noisy-OR leak (text hazard not due to any sentence).
_BIAS, _LEAK = -3.0, 0.01

# Feature selection: a cue must occur in this many toxic texts and raise the odds by this factor.
_MIN_TOXIC_TEXTS, _MIN_ODDS_RATIO = 2, 4.0

_STEPS, _LEARNING_RATE = 300, 0.1
_TRAINING_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity cues and their weights, in log-odds added to a sentence's score."""

    cues: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()

    def score(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the toxicity probabilities per text and per sentence."""
        words = sentences.words
        cue_ids = find_cues(words.vocabulary, pa.array(self.cues, pa.string()))
        word_weights = np.array([*self.weights, 0.0])[cue_ids].sum(axis=0)
        cue_scores = _sum_by_group(
            bounds_to_run_ids(words.bounds),
            word_weights[words.indices],
            len(sentences.texts),
        )
        hazards = _hazard(cue_scores)
        text_hazards = _LEAK + _sum_by_group(
            bounds_to_run_ids(sentences.bounds), hazards, len(sentences.bounds) - 1
        )
        return -np.expm1(-text_hazards), -np.expm1(-hazards)


def fit(texts: pa.Array, is_toxic: np.ndarray, penalty: float = 1.5) -> ToxicityModel:
    """Fit sparse, non-negative cue weights by maximizing the penalized likelihood with Adam."""
    cues = _select_cues(texts, is_toxic)
    if not len(cues):
        return ToxicityModel()
    cue_ids, sentence_ids, text_ids = map(
        np.concatenate, zip(*_iter_cue_occurrences(texts, cues))
    )
    _, first_idx, sentence_ids = np.unique(
        sentence_ids, return_index=True, return_inverse=True
    )
    text_ids = text_ids[first_idx]

    weights, momentum, second_moment = np.zeros((3, len(cues)))
    for step in range(1, _STEPS + 1):
        cue_scores = _sum_by_group(sentence_ids, weights[cue_ids], len(text_ids))
        text_hazards = _LEAK + _sum_by_group(text_ids, _hazard(cue_scores), len(texts))
        text_grad = np.where(
            is_toxic, np.exp(-text_hazards) / np.expm1(-text_hazards), 1
        )
        sentence_grad = text_grad[text_ids] / (1 + np.exp(-_BIAS - cue_scores))
        # The log(1 + weight) penalty favors a few strong cues over many weak ones.
        grad = _sum_by_group(
            cue_ids, sentence_grad[sentence_ids], len(cues)
        ) + penalty / (1 + weights)
        momentum += 0.1 * (grad - momentum)
        second_moment += 0.1 * (grad**2 - second_moment)
        step_size = _LEARNING_RATE * min(1, 3 * (1 - step / _STEPS))
        weights = np.maximum(
            weights - step_size * momentum / (np.sqrt(second_moment) + penalty), 0
        )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        tuple(cues.take(nonzero).to_pylist()), tuple(weights[nonzero].tolist())
    )


def _hazard(cue_scores: np.ndarray) -> np.ndarray:
    """Return the negative log probability that each sentence is non-toxic.

    The hazard is zero for a sentence without cues, so length alone never makes a text toxic.
    """
    return np.logaddexp(0, _BIAS + cue_scores) - np.logaddexp(0, _BIAS)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, n_groups)


def _select_cues(texts: pa.Array, is_toxic: np.ndarray) -> pa.Array:
    """Select the predictive cues. Pruning the rest keeps each training step cheap."""
    positives = texts.filter(is_toxic)
    cues = pa.array([], pa.string())
    for rows in text_ranges(positives):
        vocabulary = split_sentences(positives[rows]).words.vocabulary
        cues = pc.unique(pa.concat_arrays([cues, *extract_cues(vocabulary)]))
    cues = cues.drop_null().sort()

    n_toxic, n_clean = np.zeros((2, len(cues)))
    for cue_ids, _, text_ids in _iter_cue_occurrences(texts, cues):
        pair_keys = np.sort(cue_ids.astype(np.int64) * len(texts) + text_ids)
        cue_ids, text_ids = np.divmod(
            pair_keys[find_run_bounds(pair_keys)[:-1]], len(texts)
        )
        n_toxic += _sum_by_group(cue_ids, is_toxic[text_ids], len(cues))
        n_clean += _sum_by_group(cue_ids, ~is_toxic[text_ids], len(cues))
    is_predictive = n_toxic * np.sum(~is_toxic) >= _MIN_ODDS_RATIO * n_clean * np.sum(
        is_toxic
    )
    is_selected = (n_toxic >= _MIN_TOXIC_TEXTS) & is_predictive
    support = dict(zip(cues.filter(is_selected).to_pylist(), n_toxic[is_selected]))
    # A stem that matches no more toxic texts than a longer cue could only add false positives.
    redundant_stems = {
        cue[:length]
        for cue, count in support.items()
        for length in range(len(cue.rstrip()))
        if support.get(cue[:length]) == count
    }
    return pa.array(sorted(support.keys() - redundant_stems), pa.string())


def _iter_cue_occurrences(
    texts: pa.Array, cues: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the cue, sentence and text indices of all cue occurrences, one batch at a time."""
    sentence_offset = 0
    for rows in text_ranges(texts, _TRAINING_SLICE_BYTES):
        sentences = split_sentences(texts[rows])
        cue_ids = find_cues(sentences.words.vocabulary, cues)[
            :, sentences.words.indices
        ]
        cue_types, positions = np.nonzero(cue_ids >= 0)
        sentence_ids = bounds_to_run_ids(sentences.words.bounds)[positions]
        text_ids = bounds_to_run_ids(sentences.bounds)[sentence_ids]
        yield cue_ids[
            cue_types, positions
        ], sentence_offset + sentence_ids, rows.start + text_ids
        sentence_offset += len(sentences.texts)
