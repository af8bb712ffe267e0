"""An n-gram language model as a trie of Elias-Fano levels, built and queried in shards.

The first word of an n-gram decides its shard. A shard's first level lists its words (as
hashes) with their counts; each further level lists, for every n-gram of the level above,
the words that follow it. Monotone pointers mark where a node's followers begin, and a
follower is found by successor search relative to its context. Probabilities are smoothed
by discounting and held as one-byte codes. Levels are files that tasks map into memory.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.elias_fano import EliasFano
from plantledger.llm.storage import new_folder, written
from plantledger.llm.textblocks import blocks, flat_bytes, mix, slice_hashes, words

#: Stands for the end of a text among the hashes of its words.
END = np.uint64(0x5BD1E995A7C15F03)
#: Taken off the count of every n-gram above one word, and left to shorter contexts.
DISCOUNT = 0.75
BLOCK_BYTES = 4 << 20

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_PACKED = "shard int, keys binary, counts binary"


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, each text closed by END, and where each text begins."""
    found = words(texts)
    hashes = slice_hashes(_LOWER[found.data], found.start, found.end)
    return np.insert(hashes, found.first[1:], END), found.first + np.arange(len(found.first))


def _save(path: str, arrays: dict[str, np.ndarray]) -> None:
    store, at = fs.FileSystem.from_uri(path)
    store.create_dir(at.rpartition("/")[0], recursive=True)
    batch = pa.RecordBatch.from_arrays(
        [pa.array([np.ascontiguousarray(a).tobytes()], pa.large_binary()) for a in arrays.values()],
        schema=pa.schema([pa.field(n, pa.large_binary()) for n in arrays], {"types": json.dumps([a.dtype.str for a in arrays.values()])}))
    with store.open_output_stream(at) as out, pa.ipc.new_file(out, batch.schema) as file:
        file.write(batch)


def _load(path: str) -> dict[str, np.ndarray]:
    """Arrays of a file, mapped where the storage is a file system of this machine."""
    store, at = fs.FileSystem.from_uri(path)
    source = pa.memory_map(at) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(at)
    batch = pa.ipc.open_file(source).get_batch(0)
    types = json.loads(batch.schema.metadata[b"types"])
    return {name: np.frombuffer(column[0].as_buffer(), kind) for name, column, kind in zip(batch.schema.names, batch.columns, types)}


def _pack_list(name: str, values: EliasFano) -> dict[str, np.ndarray]:
    return {f"{name}_shape": np.array([values.size, values.low_bits]), f"{name}_low": values.low, f"{name}_high": values.high,
            f"{name}_ones": values.ones, f"{name}_zeros": values.zeros}


def _unpack_list(name: str, arrays: dict[str, np.ndarray]) -> EliasFano:
    size, low_bits = arrays[f"{name}_shape"].tolist()
    return EliasFano(size, low_bits, *(arrays[f"{name}_{part}"] for part in ("low", "high", "ones", "zeros")))


def quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-byte codes, and the value that each code stands for."""
    book = np.unique(np.quantile(values, np.linspace(0, 1, 256))) if len(values) else np.zeros(1)
    return np.searchsorted((book[1:] + book[:-1]) / 2, values).astype(np.uint8), book


class Vocabulary:
    """First level of a shard: its words and their exact counts."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.words, self.counts = _unpack_list("words", arrays), arrays["counts"]

    @staticmethod
    def arrays(hashes: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        return _pack_list("words", EliasFano.of(hashes)) | {"counts": counts.astype(np.min_scalar_type(int(counts.max(initial=0))))}


class Followers:
    """A further level of a shard: which words follow each node of the level above, and how likely."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.begin, self.codes = _unpack_list("begin", arrays), _unpack_list("codes", arrays)
        self.share, self.rest = arrays["share"], arrays["rest"]
        self.share_book, self.rest_book = arrays["share_book"], arrays["rest_book"]

    @staticmethod
    def arrays(parent: np.ndarray, code: np.ndarray, counts: np.ndarray, parent_counts: np.ndarray) -> dict[str, np.ndarray]:
        """Rows sorted by parent, then code. Codes are summed on over parents, so that they never fall."""
        begin = np.searchsorted(parent, np.arange(len(parent_counts) + 1))
        last = np.zeros(len(parent_counts), np.int64)
        full = np.diff(begin) > 0
        last[full] = code[begin[1:][full] - 1] + 1
        share = (counts - DISCOUNT) / parent_counts[parent]
        rest = np.clip(1 - np.bincount(parent, share, len(parent_counts)), 1e-9, 1)
        (share, share_book), (rest, rest_book) = quantised(share), quantised(rest)
        return (_pack_list("begin", EliasFano.of(begin)) | _pack_list("codes", EliasFano.of((np.cumsum(last) - last)[parent] + code + 1))
                | {"share": share, "share_book": share_book, "rest": rest, "rest_book": rest_book,
                   "counts": counts.astype(np.min_scalar_type(int(counts.max(initial=0))))})

    def find(self, parent: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Node of each follower and its place among its siblings (-1: none), its own share, and the share left to shorter contexts.

        A negative code, of a word never seen in training, is found nowhere.
        """
        # Followers come sorted by context, so what depends on the context alone is read once.
        fresh = np.append(True, parent[1:] != parent[:-1])
        context, of = parent[fresh], np.cumsum(fresh) - 1
        first, last = self.begin[context].astype(np.int64), self.begin[context + 1].astype(np.int64)
        base = np.zeros(len(context), np.uint64)
        inner = (last > first) & (first > 0)
        base[inner] = self.codes[first[inner] - 1]
        first, last, base, rest = first[of], last[of], base[of], self.rest_book[self.rest[context]][of]
        node, share = np.full(len(parent), -1), np.zeros(len(parent))
        full = np.flatnonzero((last > first) & (code >= 0))
        at, equal = self.codes.successor(base[full] + code[full].astype(np.uint64) + np.uint64(1))
        hit = equal & (at < last[full])
        node[full[hit]] = at[hit]
        share[full[hit]] = self.share_book[self.share[at[hit]]]
        return node, np.where(node >= 0, node - first, -1), share, rest


@dataclass
class Trie:
    """Where the levels of all shards lie, and the totals of the training texts."""

    shard_bits: int
    levels: list[dict[int, str]] = field(default_factory=list)
    first_id: np.ndarray | None = None
    tokens: int = 0
    distinct: int = 0

    def level(self, number: int, shard: int):
        """A level of a shard, mapped for as long as the caller holds it; None if it has no entry.

        A block of texts goes through the shards one by one, so a task never holds more than one of them.
        """
        path = self.levels[number].get(shard)
        return path and (Followers if number else Vocabulary)(_load(path))

    def each_shard(self, shards: np.ndarray, number: int) -> Iterator[tuple[object, np.ndarray]]:
        """The level of every shard that ``shards`` names, with the rows that name it."""
        # Sixteen-bit keys sort in linear time.
        order = np.argsort((shards + 1).astype(np.uint16) if self.shard_bits < 16 else shards, kind="stable")
        present, begin = np.unique(shards[order], return_index=True)
        for shard, rows in zip(present.tolist(), np.split(order, begin[1:])):
            if shard >= 0 and (level := self.level(number, shard)) is not None:
                yield level, rows

    def trace(self, hashes: np.ndarray, starts: np.ndarray, depth: int, rated: bool = False) -> Trace:
        """Look up all tokens of a block of texts down to ``depth`` levels: their nodes, or if ``rated`` their chances."""
        distinct, inverse = np.unique(hashes, return_inverse=True)
        shard = (distinct >> np.uint64(64 - self.shard_bits)).astype(np.int64)
        rank, count = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64)
        for level, rows in self.each_shard(shard, 0):
            at, equal = level.words.successor(_within(distinct[rows], self.shard_bits))
            rank[rows[equal]] = at[equal]
            count[rows[equal]] = level.counts[at[equal]]
        word = np.where(rank >= 0, self.first_id[shard] + rank, -1)
        state = Trace(count[inverse], shard[inverse], rank[inverse], word[inverse], np.zeros(len(hashes), bool))
        state.opening[starts[:-1][np.diff(starts) > 0]] = True
        if rated:
            state.chance = (state.count + 1) / (self.tokens + self.distinct + 1)
        for number in range(1, depth):
            state.descend(self, number, last=rated and number == depth - 1)
        return state


@dataclass
class Trace:
    """For each token: its count, the shard and node of the n-gram that ends there, and the code it has there."""

    count: np.ndarray
    shard: np.ndarray
    node: np.ndarray
    code: np.ndarray
    opening: np.ndarray
    chance: np.ndarray | None = None

    def extended(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens whose preceding n-gram has a node: their rows, its shard and node, and the token's code."""
        rows = np.flatnonzero(~self.opening[1:] & (self.node[:-1] >= 0) & (self.code[1:] >= 0)) + 1
        return rows, self.shard[rows - 1], self.node[rows - 1], self.code[rows]

    def descend(self, trie: Trie, number: int, last: bool = False) -> None:
        """Go one word further back: refine each token's chance by the longer context. The ``last`` step keeps no nodes."""
        known = np.flatnonzero(~self.opening[1:] & (self.node[:-1] >= 0)) + 1
        # Equal n-grams of a block are looked up once, in the order in which the levels hold them.
        first, inverse = _distinct(_sortable(self.shard[known - 1], self.node[known - 1], self.code[known] + 1))
        first = known[first]
        parent, code, shards = self.node[first - 1], self.code[first], self.shard[first - 1]
        node, place = np.full((2, len(first)), -1)
        share, rest = np.zeros(len(first)), np.ones(len(first))
        for level, rows in trie.each_shard(shards, number):
            node[rows], place[rows], share[rows], rest[rows] = level.find(parent[rows], code[rows])
        if self.chance is not None:
            self.chance[known] = share[inverse] + rest[inverse] * self.chance[known]
        if not last:
            self.node, self.code, self.shard = _spread(known, len(self.node), node[inverse], place[inverse], shards[inverse])


def _bits(columns: tuple[np.ndarray, ...]) -> list[int]:
    return [int(column.max(initial=0)).bit_length() for column in columns]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row for each distinct key, in order, and for each row the place of its key."""
    order = np.argsort(keys)
    fresh = _changes(keys[order])
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return order[fresh], place


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the one before, the first included."""
    fresh = np.ones(len(columns[0]), bool)
    if len(fresh):
        fresh[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return fresh


def _counted(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows in order, and how often each occurs."""
    widths = _bits(columns)
    if sum(widths) <= 64:  # sorting bare keys takes a tenth of the time of ordering rows
        keys = np.sort(_sortable(*columns))
        fresh = np.flatnonzero(_changes(keys))
        counts, left, columns = np.diff(np.append(fresh, len(keys))), keys[fresh], []
        for width in reversed(widths):
            columns.append((left & np.uint64((1 << width) - 1)).astype(np.int64))
            left = left >> np.uint64(width)
        return columns[::-1], counts
    order = np.lexsort(columns[::-1])
    columns = [column[order] for column in columns]
    fresh = np.flatnonzero(_changes(*columns))
    return [column[fresh] for column in columns], np.diff(np.append(fresh, len(order)))


def _sortable(*columns: np.ndarray) -> np.ndarray:
    """One 64-bit key that sorts like the columns (none negative), or a hash of them where their bits do not fit."""
    widths = _bits(columns)
    key = np.zeros(len(columns[0]), np.uint64)
    for column, width in zip(columns, widths):
        key = (key << np.uint64(width) if sum(widths) <= 64 else mix(key)) + column.astype(np.uint64)
    return key


def _spread(rows: np.ndarray, size: int, *columns: np.ndarray) -> np.ndarray:
    """Columns of ``size`` rows that hold the given values at ``rows`` and -1 elsewhere."""
    out = np.full((len(columns), size), -1)
    out[:, rows] = columns
    return out


def _within(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    return hashes & np.uint64((1 << (64 - shard_bits)) - 1)


def _packed(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Keys and counts of a block, one row per shard (``shards`` sorted)."""
    present, begin = np.unique(shards, return_index=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(present.astype(np.int32)), *[pa.array([part.tobytes() for part in np.split(a, begin[1:])] if len(a) else [], pa.binary())
                                              for a in (keys, counts.astype(np.uint32))]], names=["shard", "keys", "counts"])


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate([np.zeros(0, np.uint8), *(flat_bytes(part)[0] for part in table[name].chunks)]).view(kind)
                    for name, kind in (("keys", np.uint64), ("counts", np.uint32)))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[begin], np.add.reduceat(counts, begin, dtype=np.int64) if len(keys) else counts.astype(np.int64)


def train(texts: DataFrame, order: int, shard_bits: int | None = None) -> Trie:
    """Count all n-grams of the column ``text`` up to ``order`` words and write the trie's levels.

    Every count covers all texts. A block's equal n-grams are summed before they are
    shuffled, and every n-gram gets a node, those seen once too. There are two to four
    shards to a shuffle partition, for a task holds one shard at a time. The driver holds
    one path and two totals per shard.
    """
    spark = texts.sparkSession
    if shard_bits is None:
        shard_bits = max(3, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1)
    trie, folder = Trie(shard_bits), new_folder(spark, "language-model")

    def first_level(block: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = np.unique(token_hashes(block.column("text"))[0], return_counts=True)
        return _packed((keys >> np.uint64(64 - shard_bits)).astype(np.int64), keys, counts)

    def first_arrays(shard: int, keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        return Vocabulary.arrays(_within(keys, shard_bits), counts)

    made = _build(texts, folder, 0, first_level, first_arrays)
    trie.levels.append({row["shard"]: row["path"] for row in made})
    sizes = np.zeros(1 << shard_bits, np.int64)
    for row in made:
        sizes[row["shard"]] = row["entries"]
    trie.first_id = np.cumsum(sizes) - sizes
    trie.tokens, trie.distinct = sum(row["total"] for row in made), int(sizes.sum())

    for number in range(1, order):
        def next_level(block: pa.RecordBatch, number: int = number) -> pa.RecordBatch:
            _, shard, parent, code = trie.trace(*token_hashes(block.column("text")), number).extended()
            (shard, parent, code), counts = _counted(shard, parent, code)
            return _packed(shard, (parent.astype(np.uint64) << np.uint64(32)) | code.astype(np.uint64), counts)

        def next_arrays(shard: int, keys: np.ndarray, counts: np.ndarray, number: int = number) -> dict[str, np.ndarray]:
            parents = _load(trie.levels[number - 1][shard])["counts"].astype(np.int64)
            return Followers.arrays((keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), counts, parents)

        trie.levels.append({row["shard"]: row["path"] for row in _build(texts, folder, number, next_level, next_arrays)})
    return trie


def _build(texts: DataFrame, folder: str, number: int, count: Callable, arrays: Callable) -> list:
    """Count one level block by block, sum it shard by shard, and write each shard's file."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK_BYTES):
            yield count(block)

    def save(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        keys, counts = _summed(table)
        path = f"{folder}/{number}-{shard}.arrow"
        _save(path, arrays(shard, keys, counts))
        return pa.table({"shard": pa.array([shard], pa.int32()), "path": [path], "entries": [len(keys)], "total": [int(counts.sum())]})

    files = (texts.select("text").mapInArrow(send, _PACKED).groupBy("shard")
             .applyInArrow(save, "shard int, path string, entries bigint, total bigint"))
    return written(files, "language-model-files").collect()


def score(documents: DataFrame, trie: Trie, order: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text, its end included.

    Returns the id column, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``base_score`` (single words, one added to each count) and ``score`` (the
    n-gram model). Null and empty texts have one token. One pass over the texts.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK_BYTES):
            hashes, starts = token_hashes(block.column("text"))
            state = trie.trace(hashes, starts, order, rated=True)
            base = np.log10((state.count + 1) / (trie.tokens + trie.distinct + 1))
            sums = [np.add.reduceat(values, starts[:-1]) for values in ((state.count > 0).astype(np.int64), base, np.log10(state.chance))]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(np.diff(starts)), *map(pa.array, sums)],
                                             names=["id", "n_tokens", "n_known", "base_score", "score"])

    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
            .mapInArrow(rate, f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
            .withColumnRenamed("id", id_column))
