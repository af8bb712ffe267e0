"""Elias-Fano lists: sorted integers in little more than the bits they need, searched in place."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ONE = np.uint64(1)


_LANES = np.uint64(0x0101010101010101)
_TOPS = np.uint64(0x8080808080808080)
#: Place of the n-th one in a byte.
_IN_BYTE = np.array([([i for i in range(8) if byte >> i & 1] + [0] * 8)[:8] for byte in range(256)], np.int64)


class _Selector:
    """Finds the one that has a given number of others before it."""

    def __init__(self, words: np.ndarray, before: np.ndarray, flip: int = 0):
        self._words, self._before, self._flip = words, before, np.uint64(flip)

    def __call__(self, rank: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._before, rank, "right") - 1
        word, left = self._words[at] ^ self._flip, (rank - self._before[at]).astype(np.uint64)
        # Running counts of the word's eight bytes, all in one multiplication.
        count = word - ((word >> np.uint64(1)) & np.uint64(0x5555555555555555))
        count = (count & np.uint64(0x3333333333333333)) + ((count >> np.uint64(2)) & np.uint64(0x3333333333333333))
        count = ((count + (count >> np.uint64(4))) & np.uint64(0x0F0F0F0F0F0F0F0F)) * _LANES
        bit = np.bitwise_count((((left * _LANES) | _TOPS) - count) & _TOPS).astype(np.uint64) << np.uint64(3)
        left -= ((count << np.uint64(8)) >> bit) & np.uint64(0xFF)
        return at * 64 + bit.astype(np.int64) + _IN_BYTE[(word >> bit) & np.uint64(0xFF), left]


@dataclass
class EliasFano:
    """A list that never falls: low bits side by side, high bits in unary.

    ``ones`` and ``zeros`` count the high bits before each word. They are part of the list,
    so that a list mapped from a file takes no memory of its own.
    """

    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    def __post_init__(self):
        self._one, self._zero = _Selector(self.high, self.ones), _Selector(self.high, self.zeros, (1 << 64) - 1)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        size = len(values)
        top = int(values[-1]) if size else 0
        low_bits = min(56, max(0, (top // max(size, 1)).bit_length() - 1))
        packed = np.zeros(size * low_bits // 8 + 9, np.uint8)
        for part in range(0, size, 1 << 16):  # a multiple of eight values ends on a whole byte
            some = values[part: part + (1 << 16)]
            bits = np.unpackbits(some.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :low_bits]
            some = np.packbits(bits.ravel(), bitorder="little")
            packed[part * low_bits // 8: part * low_bits // 8 + len(some)] = some
        # One bit a value, and a zero wherever the high part rises.
        place = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        bits = np.zeros(((int(place[-1]) if size else 0) // 64 + 2) * 64, np.uint8)
        bits[place] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        return cls(size, low_bits, packed, high, ones, np.arange(len(ones)) * 64 - ones)

    def _low(self, index: np.ndarray) -> np.ndarray:
        lanes = np.ndarray(shape=(len(self.low) - 7,), dtype="<u8", buffer=self.low, strides=(1,))
        bit = index * self.low_bits
        return (lanes[bit >> 3] >> (bit & 7).astype(np.uint64)) & ((_ONE << np.uint64(self.low_bits)) - _ONE)

    def _next_zero(self, place: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The first zero at or behind each place; ``rank`` zeros stand before it. Most lie in the same word."""
        bit = (place & 63).astype(np.uint64)
        left = ~self.high[place >> 6] >> bit
        out = place + np.bitwise_count((left & (~left + _ONE)) - _ONE)
        far = np.flatnonzero(left == 0)
        out[far] = self._zero(rank[far])
        return out

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        high = self._one(index) - index
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | self._low(index)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first entry that is not below each value, and whether it equals the value."""
        values = values.astype(np.uint64)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        last = int(len(self.high) * 64 - self.size - 1)  # highest bucket that the list can name
        inside = high <= last
        high = np.minimum(high, last)
        opens = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) + 1, 0)
        begin, end = opens - high, self._next_zero(opens, high) - high
        at = np.where(inside, begin, self.size)
        low = values & ((_ONE << np.uint64(self.low_bits)) - _ONE)
        # Where entries stand close together a bucket is long, so it is halved, not walked through.
        stop = np.where(inside, end, self.size)
        open_ = np.flatnonzero(at < stop)
        while len(open_):
            middle = (at[open_] + stop[open_]) >> 1
            below = self._low(middle) < low[open_]
            at[open_[below]] = middle[below] + 1
            stop[open_[~below]] = middle[~below]
            open_ = open_[at[open_] < stop[open_]]
        equal = np.zeros(len(values), bool)
        some = np.flatnonzero(inside & (at < end))
        equal[some] = self._low(at[some]) == low[some]
        return at, equal
