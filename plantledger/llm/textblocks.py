"""Whole texts as flat arrays: word boundaries, word hashes and distinct pieces of an Arrow batch.

Tasks receive Arrow batches and cut them into blocks of a few megabytes, never through
a document, so memory stays bounded while array operations cover thousands of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The white space that ends a word: space and the control characters 0x09 to 0x0D.
WORD_BREAKS = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(WORD_BREAKS)] = True

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xBF58476D1CE4E5B9)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes in ``column`` (a longer text stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(byte_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 length of every text; 0 for null."""
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins (one entry more than texts); null counts as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8)[offsets[0]: offsets[-1]] if values is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of a block of texts: byte ranges in ``data``, and the first word of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)


def words(texts: pa.Array, inside: np.ndarray | None = None) -> Words:
    """Split texts into runs of bytes outside the word breaks (or of those that the table ``inside`` marks)."""
    data, offsets = flat_bytes(texts)
    within = (~_IS_BREAK if inside is None else inside)[data]
    before = np.empty(len(data) + 1, bool)  # before[i]: the byte before i belongs to the same word run
    before[0] = False
    before[1:] = within
    before[offsets] = False
    start = np.flatnonzero(within & ~before[:-1])
    after = np.empty(len(data) + 1, bool)
    after[:-1] = within
    after[-1] = False
    after[offsets] = False
    end = np.flatnonzero(within & ~after[1:]) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * _FINISH
    return values ^ (values >> np.uint64(29))


def slice_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, read eight bytes at a time."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    lanes = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = end - start
    out = mix((length.astype(np.uint64) + np.uint64(1)) * _MULTIPLY)
    at, left, rows = start, length, None
    while len(at):
        lane = lanes[at]
        short = np.maximum(0, 8 - left).astype(np.uint64) * np.uint64(8)
        lane = np.where(left > 0, (lane << np.minimum(short, np.uint64(63))), np.uint64(0))
        if rows is None:
            out = mix((out ^ lane) * _MULTIPLY)
        else:
            out[rows] = mix((out[rows] ^ lane) * _MULTIPLY)
        more = left > 8
        rows = np.flatnonzero(more) if rows is None else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def distinct_slices(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Distinct strings among the slices between ``bounds``, and for each slice the index of its string."""
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    coded = pieces.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)


def space_led_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bounds that cut texts before each space which follows a letter, digit or sign.

    Pre-tokenizers that attach a space to the word behind it never join text across
    such a place, so the pieces can be encoded one by one. A space after other white
    space, or after a character that might be some, stays inside its piece.
    """
    solid = np.zeros(len(data), bool)
    if len(data) > 1:
        last = data[:-1]
        solid[1:] = (data[1:] == 0x20) & (last > 0x20) & (last < 0x7F)
        # Two-byte letters from U+00C0 to U+00FF are never white space.
        solid[2:] |= (data[2:] == 0x20) & (data[:-2] == 0xC3) & (data[1:-1] >= 0x80)
    bounds = np.zeros(len(data) + 1, bool)
    bounds[:-1] = solid
    bounds[offsets] = True
    return np.flatnonzero(bounds)
