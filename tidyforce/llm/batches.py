"""Vectorized helpers for tasks that process text in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

Batches = Iterator[pa.RecordBatch]

# Slice batches to this size to limit memory: intermediate arrays are about 20x the input text.
SLICE_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch. Text ``i`` is ``indices[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def with_ends(self) -> TokenizedTexts:
        """Append an end-of-text token to each text: a space, which cannot collide with a word."""
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([" "], self.vocabulary.type)]
        )
        return self._replace(
            vocabulary=vocabulary,
            indices=np.insert(self.indices, self.bounds[1:], len(self.vocabulary)),
            bounds=self.bounds + np.arange(len(self.bounds)),
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    empty_positions = np.flatnonzero(pc.binary_length(tokens).to_numpy() == 0)
    bounds = token_lists.offsets.to_numpy().astype(np.int64)
    indices = np.delete(encoded.indices.to_numpy(), empty_positions)
    return TokenizedTexts(
        encoded.dictionary, indices, bounds - np.searchsorted(empty_positions, bounds)
    )


def text_ranges(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices, each within ``max_bytes`` excluding its last text."""
    starts = lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_bounds(starts // max_bytes).tolist())
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Slice each batch by the ``text_ranges`` of its ``text`` column."""
    for batch in batches:
        for row_slice in text_ranges(batch["text"], max_bytes):
            yield batch[row_slice]


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each position."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def pack(numbers: np.ndarray) -> bytes:
    """Compress integers for a shuffle, grouping bytes by significance so zeros compress well."""
    byte_planes = (
        np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    )
    return numbers.dtype.char.encode() + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress an integer array produced by ``pack``."""
    dtype = np.dtype(chr(packed[0]))
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    byte_planes = byte_planes.reshape(
        dtype.itemsize, len(byte_planes) // dtype.itemsize
    )
    return np.stack(byte_planes, axis=1).view(dtype).ravel()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting them to Python objects in chunks."""
    for batch in batches:
        chunk_size = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )
