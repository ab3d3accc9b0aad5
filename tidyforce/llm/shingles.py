"""Word shingle sets, bitmap signatures, and candidate pair generation within a tile."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidyforce.llm.batches import split_words, text_ranges

# With this many bits per shingle, few pairs more than 0.02 below the threshold pass the filter.
_BITS_PER_SHINGLE = 4
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class DocumentSignature(NamedTuple):
    """The bitmap signature and metadata of a document in a tile. ``bitmap`` has ``width`` bits."""

    doc: int
    size: int
    bitmap: int
    width: int
    component: int
    side: int | None


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle,
    and a text with no words produces none.
    """
    for row_slice in text_ranges(texts):
        words = split_words(pc.ascii_lower(texts[row_slice]))
        word_hashes = words.hashes()[words.indices]
        window_hashes = _hash_windows(word_hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < width:
                yield _hash_windows(word_hashes[start:end], max(end - start, 1))
            else:
                shingles = np.sort(window_hashes[start : end - width + 1])
                yield np.append(
                    shingles[:-1][shingles[:-1] != shingles[1:]], shingles[-1:]
                )


def bitmap_of(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature in which each shingle flips one bit. Its width is a power of two."""
    width = 1 << max(_BITS_PER_SHINGLE * len(shingles) - 1, 63).bit_length()
    flip_counts = np.bincount(shingles.view(np.int64) & (width - 1), minlength=width)
    return np.packbits(flip_counts.astype(np.uint8) & 1, bitorder="little").tobytes()


def are_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    """Return whether two sorted, non-empty arrays have exact Jaccard similarity >= threshold."""
    overlap = int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
    return (
        overlap * threshold.denominator
        >= (len(left) + len(right) - overlap) * threshold.numerator
    )


def iter_candidate_matches(
    tile: Sequence[DocumentSignature], threshold: Fraction
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield document ids with the ``(Hamming distance, id)`` of their earlier candidate matches.

    The tile must be sorted by size. Each differing bit implies a shingle found in only one of the
    two sets, so their overlap is at most ``(sum of sizes - distance) / 2``. See Sandes, Teodoro
    and Melo, "Bitmap filter" (2020). Pairs in the same component or on the same side are skipped.
    """
    numerator, denominator = threshold.as_integer_ratio()
    window_start = 0
    for index, (doc_id, size, bitmap, width, component, side) in enumerate(tile):
        while tile[window_start].size * denominator < size * numerator:
            window_start += 1
        candidates = []
        for other in reversed(tile[window_start:index]):
            if other.component == component or (
                side is not None and other.side == side
            ):
                continue
            while width > other.width:
                width //= 2
                bitmap = (bitmap >> width) ^ (bitmap & ((1 << width) - 1))
            distance = (bitmap ^ other.bitmap).bit_count()
            if distance * (denominator + numerator) <= (size + other.size) * (
                denominator - numerator
            ):
                candidates.append((distance, other.doc))
        if candidates:
            yield doc_id, candidates


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(len(word_hashes) - width + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        window_hashes += word_hashes[offset : offset + num_windows]
        window_hashes *= _ODD_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes
