"""Split batches of texts into sentences and extract cues (word features) for classification."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidyforce.llm.batches import TokenizedTexts, split_words

# A cue is a whole word plus a trailing space, or a word prefix (stem) shared by inflected forms.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_NON_ASCII_PUNCTUATION = "¡¿«»‘’“”„…–—"


class Sentences(NamedTuple):
    """Sentences of a batch. Text ``i`` is ``texts[bounds[i]:bounds[i + 1]]`` concatenated."""

    texts: pa.Array
    bounds: np.ndarray
    words: TokenizedTexts


def split_sentences(texts: pa.Array) -> Sentences:
    """Split non-null texts after each newline and after each space that follows one of ``.!?``."""
    _, offsets, buffer = (large_texts := texts.cast(pa.large_string())).buffers()
    starts = np.frombuffer(offsets, np.int64)[
        large_texts.offset : large_texts.offset + len(large_texts) + 1
    ]
    data = buffer[starts[0] : starts[-1]].to_pybytes()
    starts = starts - starts[0]
    codes = np.frombuffer(data, np.uint8)
    is_terminator = (codes == ord(".")) | (codes == ord("!")) | (codes == ord("?"))
    is_sentence_end = codes == ord("\n")
    is_sentence_end[1:] |= is_terminator[:-1] & (codes[1:] == ord(" "))
    is_boundary = np.concatenate([[True], is_sentence_end])
    is_boundary[starts] = True
    boundaries = np.flatnonzero(is_boundary)

    def to_sentence_array(content: bytes) -> pa.Array:
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        return pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)

    words = split_words(to_sentence_array(data.translate(_PUNCTUATION_TO_SPACE)))
    return Sentences(
        to_sentence_array(data), np.searchsorted(boundaries, starts), words
    )


def extract_cues(vocabulary: pa.Array) -> list[pa.Array]:
    """Return one array of lowercase cues per cue type, with nulls where a word is too short."""
    words = pc.utf8_lower(
        pc.utf8_trim(vocabulary.cast(pa.string()), _NON_ASCII_PUNCTUATION)
    )
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater(lengths, size), pc.utf8_slice_codeunits(words, 0, size), None
        )
        for size in STEM_LENGTHS
    ]
    return [pc.binary_join_element_wise(words, "", " "), *stems]


def find_cues(vocabulary: pa.Array, cues: pa.Array) -> np.ndarray:
    """Return the index into ``cues`` for each (cue type, word) pair, or -1 if there is no match."""
    cues_by_type = extract_cues(vocabulary)
    indices = pc.index_in(pa.concat_arrays(cues_by_type), cues).fill_null(-1)
    return indices.to_numpy().reshape(len(cues_by_type), len(vocabulary))
