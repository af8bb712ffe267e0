"""Byte-level BPE over a whole block of text at once: merges are replayed in rank order.

The distinct matches of the split pattern in a block form one small corpus. An index
from each token pair to the places where it stands lets every merge be applied to all
of them together; only the two neighbours of a merged pair are looked at again.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from plantledger.llm.pieces import TokenRuns, sums_between
from plantledger.llm.textblocks import blocks, distinct_slices, flat_bytes, space_led_pieces

#: The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Text handled at once; a longer document is still encoded whole.
BLOCK_BYTES = 16 << 20


class MergeRanks:
    """Ranks of a byte-level vocabulary and the rank of every pair of tokens that merges into one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.byte_rank = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted(
            (left * self.size + right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None)
        self._pairs = np.array([pair for pair, _ in pairs], np.int64)
        self._merged = np.array([rank for _, rank in pairs], np.int64)
        self.spelling = TokenRuns(np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens], np.int64))

    @classmethod
    def from_file(cls, path: str) -> MergeRanks:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merged token, or -1."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where(self._pairs[at] == key, self._merged[at], -1)

    def encode_all(self, data: np.ndarray, bounds: np.ndarray) -> TokenRuns:
        """Token ids of each string between ``bounds``, every merge applied to all strings at once."""
        n = len(data)
        if not n:
            return TokenRuns(np.zeros(0, np.int64), np.diff(bounds))
        # Places n (behind the last byte) and n + 1 (before the first) stand for "no neighbour".
        token = np.concatenate([self.byte_rank[data], [0, 0]])
        after = np.arange(1, n + 3)
        before = np.arange(-1, n + 1)
        ends = bounds[1:][np.diff(bounds) > 0]
        starts = bounds[:-1][np.diff(bounds) > 0]
        after[ends - 1] = n
        before[starts] = n + 1
        pair_rank = np.full(n + 2, -1)
        joined = np.flatnonzero(after[:n] < n)
        two_bytes = self.merged(np.repeat(self.byte_rank, 256), np.tile(self.byte_rank, 256))
        pair_rank[joined] = two_bytes[data[joined].astype(np.int64) * 256 + data[joined + 1]]

        places = joined[pair_rank[joined] >= 0]
        places = places[np.argsort(pair_rank[places], kind="stable")]
        present, first = np.unique(pair_rank[places], return_index=True)
        index = dict(zip(present.tolist(), np.split(places, first[1:])))
        found: dict[int, list[int]] = defaultdict(list)
        waiting = present.tolist()  # sorted, hence a heap
        alive = np.ones(n, bool)
        while waiting:
            rank = heapq.heappop(waiting)
            at = index.pop(rank, None)
            if rank in found:
                later = np.array(found.pop(rank))
                at = np.unique(later if at is None else np.concatenate([at, later]))
            if at is None:
                continue
            at = at[pair_rank[at] == rank]
            if len(at) > 1:
                at = _without_overlaps(at, after[at])
            if not len(at):
                continue
            right = after[at]
            behind = after[right]
            token[at] = rank
            after[at] = behind
            before[behind] = at
            alive[right] = False
            pair_rank[right] = -1
            ahead = before[at]
            left = np.concatenate([at[behind < n], ahead[ahead < n]])
            pair_rank[at[behind >= n]] = -1
            ranks = self.merged(token[left], token[after[left]])
            pair_rank[left] = ranks
            useful = ranks >= 0
            for new, place in zip(ranks[useful].tolist(), left[useful].tolist()):
                if new not in found and new not in index:
                    heapq.heappush(waiting, new)
                found[new].append(place)
        return TokenRuns(token[:n][alive], sums_between(alive, bounds))


def _without_overlaps(at: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of touching pairs, as in a run of one repeated token, keep every second from the left."""
    touches = np.concatenate([[False], right[:-1] == at[1:]])
    if not touches.any():
        return at
    order = np.arange(len(at))
    run_start = np.maximum.accumulate(np.where(touches, 0, order))
    return at[(order - run_start) % 2 == 0]


@lru_cache(maxsize=2)
def _ranks(path: str) -> MergeRanks:
    return MergeRanks.from_file(path)


def encode_block(texts: pa.Array, ranks: MergeRanks, pattern: str = SPLIT_PATTERN) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and where each text's ids begin (one entry more than texts)."""
    data, offsets = flat_bytes(texts)
    bounds = space_led_pieces(data, offsets)
    pieces, order = distinct_slices(data, bounds)
    split = regex.compile(pattern).findall
    matches = [split(piece.decode("utf-8")) for piece in pieces.to_pylist()]
    parts = pa.array([m for found in matches for m in found], pa.large_string()).dictionary_encode()
    of_parts = ranks.encode_all(*flat_bytes(parts.dictionary))
    part = parts.indices.to_numpy(zero_copy_only=False)
    ends = np.cumsum([0, *map(len, matches)])
    of_pieces = TokenRuns(of_parts.take(part), sums_between(of_parts.lengths[part], ends))
    ids = of_pieces.take(order)
    return ids, np.concatenate([[0], np.cumsum(of_pieces.lengths[order])])[np.searchsorted(bounds, offsets)]


def encode_and_decode(documents: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
                      pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text to token ids and decode the ids again.

    Returns the id column, ``ids`` (binary, little-endian unsigned 32-bit integers),
    ``n_tokens`` and ``decoded`` (binary). A null or empty text has no tokens. Repeated
    rows each give a row; other columns of ``documents`` are not read. ``rank_file``
    must be readable under the same path on every executor. One pass, no shuffle.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks(rank_file)
        for block in blocks(batches, size=BLOCK_BYTES):
            ids, at = encode_block(block.column("text"), ranks, pattern)
            lengths = np.concatenate([[0], np.cumsum(ranks.spelling.lengths[ids])])[at]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(np.diff(at)), _binaries(ids.astype("<u4").view(np.uint8), at * 4),
                 _binaries(ranks.spelling.take(ids), lengths)], names=["id", "n_tokens", "ids", "decoded"])

    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.selectExpr(f"`{id_column}` as id", f"`{text_column}` as text")
            .mapInArrow(encode, f"id {kind}, n_tokens bigint, ids binary, decoded binary")
            .withColumnRenamed("id", id_column))


def _binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def rank_path(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
