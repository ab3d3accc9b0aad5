"""Elias-Fano coding of a non-decreasing sequence, with vectorised access and successor search.

The low bits of each value are bit-packed and the high bits are stored as unary-coded gaps, using
about ``2 + log2(max_value / count)`` bits per value. See Vigna, "Quasi-succinct indices" (2013).
"""

from __future__ import annotations

import numpy as np

_ONE, _WORD_END = np.uint64(1), np.uint64(63)


def encode(values: np.ndarray) -> bytes:
    """Encode values as a header (count, low-bit width), packed low bits and unary high bits."""
    values, count = values.astype(np.int64), len(values)
    max_value = int(values[-1]) if count else 0
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    low_bits = (values & ((1 << width) - 1)).view(np.uint64)
    word, shift = _locate_bits(np.arange(count), width)
    packed = np.zeros(_count_low_words(count, width), np.uint64)
    np.add.at(packed, word, low_bits << shift)
    np.add.at(packed, word + 1, low_bits >> _ONE >> (_WORD_END - shift))
    unary = np.zeros(count + (max_value >> width) + 1, bool)
    unary[(values >> width) + np.arange(count)] = True
    return b"".join([np.array([count, width], np.uint64), packed, np.packbits(unary)])


class EliasFano:
    """A view of an encoded sequence. The low bits stay in the buffer, which may be memory-mapped.

    The constructor indexes the unary high bits so that a select query is a single lookup.
    """

    def __init__(self, buffer) -> None:
        count, self._width = map(int, np.frombuffer(buffer, np.uint64, 2))
        self._mask = (1 << self._width) - 1
        self._packed = np.frombuffer(
            buffer, np.uint64, _count_low_words(count, self._width), 16
        )
        unary = np.unpackbits(
            np.frombuffer(buffer, np.uint8, offset=16 + self._packed.nbytes)
        )
        self._highs = _count_preceding_zeros(unary.view(bool))
        bucket_ends = _count_preceding_zeros(unary == 0)
        self._bucket_starts = np.concatenate(
            [[0], bucket_ends, [count]], dtype=np.int32
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._highs[positions].astype(np.int64) << self._width | self._lows(
            positions
        )

    def successor(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the first position in each range with a value >= its target, or the range end.

        Looks up the bucket by the high bits, then binary searches the low bits within it.
        """
        bucket = np.minimum(targets >> self._width, len(self._bucket_starts) - 2)
        low = np.clip(self._bucket_starts[bucket], starts, ends)
        high = np.clip(self._bucket_starts[bucket + 1], starts, ends)
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            is_below = self._lows(mid) < targets[active] & self._mask
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low

    def _lows(self, positions: np.ndarray) -> np.ndarray:
        word, shift = _locate_bits(positions, self._width)
        bits = self._packed[word] >> shift | self._packed[word + 1] << _ONE << (
            _WORD_END - shift
        )
        return bits.view(np.int64) & self._mask


def _count_low_words(count: int, width: int) -> int:
    return count * width // 64 + 2


def _locate_bits(positions: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    bit_offsets = positions.astype(np.int64, copy=False) * width
    return bit_offsets >> 6, (bit_offsets & 63).view(np.uint64)


def _count_preceding_zeros(bits: np.ndarray) -> np.ndarray:
    """Return the number of zero bits before each set bit."""
    positions = np.flatnonzero(bits).astype(np.int32)
    return positions - np.arange(len(positions), dtype=np.int32)
