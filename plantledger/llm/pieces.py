"""Encode each distinct piece of text once and lay the token ids out per document."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa


class TokenRuns:
    """Token ids of many strings in one flat array; ``take`` strings them together in any order."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids = ids
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths

    def take(self, order: np.ndarray) -> np.ndarray:
        lengths = self.lengths[order]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        shift = np.repeat(self.starts[order] - (ends - lengths), lengths)
        return self.ids[shift + np.arange(total)]


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each pair of neighbouring bounds."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


class PieceMemory:
    """Token ids of pieces seen before in this worker, at most ``limit`` pieces.

    Once full, later pieces are encoded each time they turn up, so the limit changes
    speed and memory but never a result.
    """

    def __init__(self, encode: Callable[[Sequence[str]], list[list[int]]], limit: int = 700_000):
        self._encode = encode
        self._limit = limit
        self._known: dict[bytes, bytes] = {}

    def runs(self, pieces: pa.Array) -> TokenRuns:
        keys = pieces.to_pylist()
        known = self._known
        found = [known.get(key) for key in keys]
        missing = [i for i, ids in enumerate(found) if ids is None]
        for at in range(0, len(missing), 20_000):
            part = missing[at: at + 20_000]
            for i, ids in zip(part, self._encode([keys[i].decode("utf-8") for i in part])):
                found[i] = packed = np.asarray(ids, "<u4").tobytes()
                if len(known) < self._limit:
                    known[keys[i]] = packed
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return TokenRuns(np.frombuffer(b"".join(found), "<u4"), lengths)
