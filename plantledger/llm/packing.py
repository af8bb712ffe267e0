"""Pack tokenized documents into training sequences with a grouping genetic algorithm.

Documents are dealt into shards of a few thousand items. Several islands evolve packings
of each shard: a child takes whole well-filled sequences from one parent, drops those of
the other parent that hold the same documents, and refits displaced documents where they
leave the least room. Between epochs each island passes its best packing to the next.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.pieces import PieceMemory
from plantledger.llm.storage import written
from plantledger.llm.textblocks import WORD_BREAKS, blocks, distinct_slices, flat_bytes

#: Items evolved together, islands per shard, and rounds of evolution with a migration between them.
SHARD_ITEMS, ISLANDS, EPOCHS, CHILDREN = 4096, 2, 2, 12

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BREAK, _LETTER, _DIGIT, _SIGN, _WIDE = range(5)
_CLASS = np.array([_BREAK if b in WORD_BREAKS else _WIDE if b >= 128 else _LETTER if chr(b).isalpha()
                   else _DIGIT if chr(b).isdigit() else _SIGN for b in range(256)], np.uint8)


@lru_cache(maxsize=1)
def _memory(path: str) -> PieceMemory:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return PieceMemory(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def _words_and_signs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes without white space, cut where letters, digits and signs meet, and each text's first piece.

    A tokenizer that drops white space and splits words from digits and signs never joins
    tokens across these cuts. An apostrophe keeps what follows it, as does ``<|``, which
    may open a special token; characters beyond ASCII are not cut from their neighbours.
    """
    original, offsets = flat_bytes(texts)
    data = _LOWER[original]
    kind = _CLASS[data]
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        left, right = kind[:-1], kind[1:]
        cut[1:-1] = (left != right) & ((left != _WIDE) & (right != _WIDE) & (data[:-1] != 0x27) | (left == _BREAK) | (right == _BREAK))
        special = np.flatnonzero((data[:-1] == 0x3C) & (data[1:] == 0x7C))
        for at in special.tolist():
            data[at: at + 16] = original[at: at + 16]
            inside = kind[at: at + 16] != _BREAK
            cut[at + 1: at + (16 if inside.all() else int(inside.argmin()))] = False
    cut[offsets] = True
    solid = kind != _BREAK
    place = np.concatenate([[0], np.cumsum(solid)])
    bounds = place[cut]
    bounds = bounds[np.concatenate([[True], bounds[1:] > bounds[:-1]])]
    return data[solid], bounds, np.searchsorted(bounds, place[offsets])


def tokenize(documents: DataFrame, tokenizer_file: str, length: int, end_id: int = 0,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, closed by ``end_id``, cut into pieces only where longer than ``length``.

    Returns the id column, ``piece`` (from 0), ``start`` (ids of its document before it),
    ``length`` and ``ids`` (binary, little-endian unsigned 32-bit). Null and empty texts
    are one piece holding only ``end_id``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, bounds, first = _words_and_signs(block.column("text"))
            known, order = distinct_slices(data, bounds)
            runs = _memory(tokenizer_file).runs(known)
            ids = runs.take(order)
            ends = np.concatenate([[0], np.cumsum(runs.lengths[order])])[first]
            ids = np.insert(ids, ends[1:], end_id).astype("<u4")
            ends = ends + np.arange(len(ends))
            size = np.diff(ends)
            pieces = -(-size // length)
            text = np.repeat(np.arange(len(size)), pieces)
            number = np.arange(len(text)) - (np.cumsum(pieces) - pieces)[text]
            start = number * length
            bytes_at = np.append(ends[text] + start, ends[-1]).astype(np.int32) * 4
            yield pa.RecordBatch.from_arrays([
                block.column("id").take(pa.array(text)), pa.array(number.astype(np.int32)), pa.array(start),
                pa.array(np.minimum(size[text] - start, length)),
                pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(bytes_at), pa.py_buffer(ids)]),
            ], names=["id", "piece", "start", "length", "ids"])

    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.selectExpr(f"`{id_column}` as id", f"`{text_column}` as text")
            .mapInArrow(encode, f"id {kind}, piece int, start bigint, length bigint, ids binary")
            .withColumnRenamed("id", id_column))


class Packing:
    """A sequence number for each item, and how full each sequence is."""

    def __init__(self, sequence: np.ndarray, sizes: np.ndarray):
        _, self.sequence = np.unique(sequence, return_inverse=True)
        self.load = np.bincount(self.sequence, sizes).astype(np.int64)

    @property
    def quality(self) -> tuple[int, int]:
        """Fewer sequences are better, then fuller ones, which leave room together."""
        return -len(self.load), int((self.load ** 2).sum())


def best_fit(sequence: np.ndarray, loads: dict[int, int], items: np.ndarray, sizes: np.ndarray, capacity: int) -> None:
    """Place ``items``, in the order given, each where it leaves the least room; open sequences as needed."""
    room = sorted((capacity - load, number) for number, load in loads.items() if load < capacity)
    fresh = max(loads, default=-1) + 1
    for item, size in zip(items.tolist(), sizes[items].tolist()):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = capacity, fresh
            fresh += 1
        sequence[item] = number
        if left > size:
            insort(room, (left - size, number))


def crossover(giver: Packing, taker: Packing, sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> Packing:
    """Whole well-filled sequences of ``giver`` put into ``taker``; displaced items are fitted again."""
    full = np.flatnonzero(giver.load >= np.quantile(giver.load, 0.5))
    chosen = np.zeros(len(giver.load), bool)
    chosen[full[rng.random(len(full)) < rng.uniform(0.2, 0.8)]] = True
    moved = chosen[giver.sequence]
    broken = np.zeros(len(taker.load), bool)
    broken[taker.sequence[moved]] = True
    # The emptiest sequences are dissolved too: only then can their number fall.
    broken[np.argsort(taker.load)[: max(2, len(taker.load) // 50)]] = True
    sequence = np.where(moved, len(taker.load) + giver.sequence, taker.sequence)
    displaced = np.flatnonzero(broken[taker.sequence] & ~moved)
    loads = {int(n): int(taker.load[n]) for n in np.flatnonzero(~broken)}
    loads |= {int(len(taker.load) + n): int(giver.load[n]) for n in np.flatnonzero(chosen)}
    best_fit(sequence, loads, displaced[np.argsort(-sizes[displaced], kind="stable")], sizes, capacity)
    return Packing(sequence, sizes)


def evolve(sizes: np.ndarray, capacity: int, elites: list[np.ndarray], children: int, seed: int) -> np.ndarray:
    """Best packing found from ``elites``, or from fresh best-fit packings where there are none."""
    rng = np.random.default_rng(seed)
    population = [Packing(elite, sizes) for elite in elites]
    floor = -(-int(sizes.sum()) // capacity)
    while len(population) < 4:
        noise = 1 if not population else rng.uniform(0.8, 1.2, len(sizes))
        sequence = np.zeros(len(sizes), np.int64)
        best_fit(sequence, {}, np.argsort(-sizes * noise, kind="stable"), sizes, capacity)
        population.append(Packing(sequence, sizes))
    for _ in range(children):
        if len(max(population, key=lambda p: p.quality).load) == floor:
            break
        giver, taker = rng.choice(len(population), 2, replace=False)
        population.append(crossover(population[giver], population[taker], sizes, capacity, rng))
        population.remove(min(population, key=lambda p: p.quality))
    return max(population, key=lambda p: p.quality).sequence


def pack(items: DataFrame, capacity: int = 2048, shard_items: int = SHARD_ITEMS, islands: int = ISLANDS,
         epochs: int = EPOCHS, children: int = CHILDREN) -> DataFrame:
    """Assign ``items`` (``item`` unique long, ``length``) to sequences of at most ``capacity`` tokens.

    Returns ``item``, ``sequence_id`` and ``offset``; offsets in a sequence run from 0
    without gaps. Items as long as a sequence fill one alone. Lengths over ``capacity``
    are an error. A shard holds about ``shard_items`` items whatever the size of the table,
    and wastes less than one sequence more than packing everything together would.
    """
    alone = items.where(F.col("length") >= capacity).select(
        "item", (-F.col("item") - 1).alias("sequence_id"),
        F.when(F.col("length") > capacity, F.raise_error("an item is longer than a sequence")).otherwise(0).cast("bigint").alias("offset"))
    short = items.where(F.col("length") < capacity)
    shards = max(1, -(-short.count() // shard_items))
    crew = (short.groupBy(F.pmod(F.hash("item"), F.lit(shards)).alias("shard"))
            .agg(F.sort_array(F.collect_list(F.struct("item", "length"))).alias("items"))
            .select("shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                    F.col("items.item").alias("item"), F.col("items.length").alias("length"),
                    F.lit(None).cast("array<array<int>>").alias("elites")))
    schema = "shard int, island int, item array<bigint>, length array<bigint>, best array<int>, used int"

    for epoch in range(epochs):
        def run(batches: Iterator[pa.RecordBatch], epoch: int = epoch) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best = []
                for row in range(batch.num_rows):
                    sizes = batch.column("length")[row].values.to_numpy()
                    elites = [np.array(e) for e in batch.column("elites")[row].as_py() or []]
                    seed = (batch.column("shard")[row].as_py() * islands + batch.column("island")[row].as_py()) * epochs + epoch
                    best.append(evolve(sizes, capacity, elites, children, seed).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:4], pa.array(best, pa.list_(pa.int32())), pa.array([int(b.max()) + 1 for b in best], pa.int32())],
                    names=["shard", "island", "item", "length", "best", "used"])

        evolved = written(crew.repartition("shard", "island").mapInArrow(run, schema), "packing")
        if epoch + 1 < epochs:
            neighbour = evolved.select("shard", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("best").alias("arrived"))
            crew = (evolved.join(neighbour, ["shard", "island"])
                    .select("shard", "island", "item", "length", F.array("best", "arrived").alias("elites")))

    winner = (evolved.groupBy("shard").agg(F.min(F.struct("used", "island")).alias("w"))
              .select("shard", F.col("w.island").alias("island")))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes, sequence = batch.column("length")[row].values.to_numpy(), batch.column("best")[row].values.to_numpy().astype(np.int64)
                order = np.argsort(sequence, kind="stable")
                before = np.cumsum(sizes[order]) - sizes[order]
                first = np.searchsorted(sequence[order], sequence[order])
                offset = np.empty(len(order), np.int64)
                offset[order] = before - before[first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item")[row].values, pa.array(sequence + (batch.column("shard")[row].as_py() << 32)), pa.array(offset)],
                    names=["item", "sequence_id", "offset"])

    packed = (evolved.join(winner, ["shard", "island"]).select("shard", "item", "length", "best")
              .mapInArrow(lay_out, "item bigint, sequence_id bigint, offset bigint"))
    return packed.unionByName(alone)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize every whole text and pack the pieces into as few sequences as the search finds.

    Returns one row per piece: the id column, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Repeated rows are packed once each; an empty table gives
    no rows. The token ids themselves can be had from ``tokenize`` with the same arguments.
    """
    pieces = written(
        tokenize(documents, tokenizer_file, capacity, end_id, id_column, text_column)
        .withColumn("ids_crc32", F.crc32("ids")).drop("ids")
        .withColumn("item", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces.select("item", "length"), capacity), "item").drop("item")
