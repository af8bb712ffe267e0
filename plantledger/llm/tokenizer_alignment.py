"""Align two tokenizers: which tokens of one end where tokens of the other end, and how often each pair does so.

Both tokenizers split texts into the same pieces, so only distinct pieces are encoded and
aligned. The byte positions where tokens end are two sorted lists; diagonals through their
merge cut it into pieces of equal work, and an end shared across a cut is stitched back.
A text's links are rated by counts over the whole corpus, looked up once per block of texts.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantledger.llm.pieces import PieceMemory, sums_between
from plantledger.llm.storage import written
from plantledger.llm.textblocks import blocks, distinct_slices, flat_bytes, space_led_pieces

BLOCK_BYTES = 4 << 20
#: Aligned blocks, each a row of several megabytes, that one file and about that many that one task of the last step hold.
BLOCKS_TOGETHER = 4
#: Token ends that one piece of the merge covers.
MERGE_WORK = 1 << 16

_RATED = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED = ("block string, ids array<{kind}>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
            "groups_sha256 array<string>, pairs array<bigint>, uses array<bigint>, pieces binary, bounds binary, links binary, links_of binary")


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentencepiece model with byte fallback (B)."""

    def __init__(self, file_a: str, file_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer, pre_tokenizers

        self._a = Tokenizer.from_file(file_a)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = sentencepiece.SentencePieceProcessor(model_file=file_b)
        # Byte-level entries write each byte as one character: the printable ones as themselves, the rest from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        assert set(byte_of) == set(pre_tokenizers.ByteLevel.alphabet())
        self.bytes_a = [bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
                        for token in map(self._a.id_to_token, range(self._a.get_vocab_size()))]
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"{file_b} has pieces that reach over a space, so texts cannot be encoded word by word")
        self.bytes_b = [bytes([int(name[1:-1], 16)]) if self._b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self._space = self._b.piece_to_id("▁")
        self.lengths_a, self.lengths_b = (np.array([len(b) for b in side]) for side in (self.bytes_a, self.bytes_b))
        self.texts = pa.array([f"{i}{mark}".encode() for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in ",|;"], pa.large_binary())
        self.memory = PieceMemory(self._encode, limit=400_000)

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        """For each piece (a space first) the number of A tokens, the A ids and the B ids; nothing if either changes its bytes."""
        a = [e.ids for e in self._a.encode_batch_fast(pieces, add_special_tokens=False)]
        # B puts a space before every text itself, but leaves an empty one empty.
        b = self._b.encode([piece[1:] for piece in pieces], num_threads=1)
        out = []
        for piece, ids_a, ids_b in zip(pieces, a, b):
            ids_b, raw = ids_b or [self._space], piece.encode()
            same = raw == b"".join([self.bytes_a[i] for i in ids_a]) == b"".join([self.bytes_b[i] for i in ids_b])
            out.append([len(ids_a), *ids_a, *ids_b] if same else [])
        return out


@lru_cache(maxsize=1)
def _pair(file_a: str, file_b: str) -> TokenizerPair:
    """The tokenizers of this worker, loaded once."""
    return TokenizerPair(file_a, file_b)


def shared_ends(a: np.ndarray, b: np.ndarray, work: int = MERGE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two strictly rising lists that hold equal values, found by merging in pieces of ``work`` entries."""
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    # How much of ``a`` lies before each diagonal: binary searches, all at once; ``a`` goes first on ties.
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        before = a[middle] <= b[diagonal[open_] - 1 - middle]
        low[open_] = np.where(before, middle + 1, low[open_])
        high[open_] = np.where(before, high[open_], middle)
    cut_a, cut_b = low, diagonal - low
    found = []
    for a0, a1, b0, b1 in zip(cut_a, cut_a[1:], cut_b, cut_b[1:]):
        if a0 and b0 < len(b) and a[a0 - 1] == b[b0]:  # the cut runs between two equal ends
            found.append((np.array([a0 - 1]), np.array([b0])))
        if a1 > a0 and b1 > b0:
            at = np.searchsorted(b[b0:b1], a[a0:a1])
            hit = np.flatnonzero(b[np.minimum(at + b0, b1 - 1)] == a[a0:a1])
            found.append((hit + a0, at[hit] + b0))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


def align_block(ids: pa.Array, texts: pa.Array, pair: TokenizerPair) -> dict[str, object]:
    """Counts, digests and links of a block of texts, with the links given per distinct piece."""
    empty = pc.equal(pc.fill_null(pc.binary_length(texts), 0), 0).to_numpy(zero_copy_only=False)
    data, offsets = flat_bytes(pc.binary_join_element_wise(pa.scalar(" ", texts.type), pc.fill_null(texts, ""), pa.scalar("", texts.type)))
    cuts = space_led_pieces(data, offsets)
    names, pieces = distinct_slices(data, cuts)
    bounds = np.searchsorted(cuts, offsets)
    runs = pair.memory.runs(names)

    # A piece's run is its number of A tokens, then A ids, then B ids.
    good = runs.lengths > 0
    n_a = np.zeros(len(good), np.int64)
    n_a[good] = runs.ids[runs.starts[good]]
    n_b = np.where(good, runs.lengths - 1 - n_a, 0)
    place = np.arange(len(runs.ids)) - np.repeat(runs.starts, runs.lengths)
    is_a = place <= np.repeat(n_a, runs.lengths)
    a, b = runs.ids[is_a & (place > 0)].astype(np.int64), runs.ids[~is_a].astype(np.int64)
    at_a, at_b = shared_ends(np.cumsum(pair.lengths_a[a]), np.cumsum(pair.lengths_b[b]))
    ends_a = np.cumsum(n_a)
    links_of = np.searchsorted(at_a, np.concatenate([[0], ends_a]))  # the links of each piece

    # Text of all groups: each group's A ids, then its B ids, every id with the mark that follows it.
    group_a = np.searchsorted(at_a, np.arange(len(a)))
    group_b = np.searchsorted(at_b, np.arange(len(b)))
    marked = np.empty(len(a) + len(b), np.int64)
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[at_a], mark_b[at_b] = 1, 2
    before_b, before_a = np.concatenate([[0], at_b + 1]), at_a + 1
    marked[np.arange(len(a)) + before_b[group_a]] = a * 3 + mark_a
    marked[np.arange(len(b)) + before_a[group_b] if len(b) else []] = b * 3 + mark_b
    spelled, spelled_at = flat_bytes(pair.texts.take(pa.array(marked)))
    spelled_at = spelled_at[np.concatenate([[0], np.cumsum(n_a + n_b)])]
    spelled = pa.Array.from_buffers(pa.large_binary(), len(good), [None, pa.py_buffer(spelled_at), pa.py_buffer(spelled)]).take(pa.array(pieces))
    spelled, spelled_at = flat_bytes(spelled)
    spelled_at = spelled_at[bounds]

    whole = ~empty & (sums_between(~good[pieces], bounds) == 0)
    view = memoryview(spelled)
    digests = [hashlib.sha256(view[first: last - 1]).hexdigest() if ok else ""
               for ok, first, last in zip(whole.tolist(), spelled_at.tolist(), spelled_at[1:].tolist())]
    uses = np.bincount(pieces, np.repeat(whole, np.diff(bounds)), len(good)).astype(np.int64)
    pairs, links = np.unique(a[at_a] << 32 | b[at_b], return_inverse=True)
    n_links = np.diff(links_of)
    counts = {name: sums_between(values[pieces], bounds) * whole
              for name, values in zip(_RATED, (n_a, n_b, n_links, n_links))}
    uses = np.bincount(links, np.repeat(uses, n_links), len(pairs)).astype(np.int64)
    # Texts without tokens keep no pieces.
    pieces = pieces[np.repeat(whole, np.diff(bounds))]
    bounds = np.concatenate([[0], np.cumsum(np.diff(bounds) * whole)])
    packed = (pieces.astype(np.int32), bounds.astype(np.int64), links.astype(np.int32), links_of.astype(np.int64))
    return {"block": uuid.uuid4().hex, "ids": ids, **counts, "groups_sha256": digests, "pairs": pairs, "uses": uses} | {
        name: part.tobytes() for name, part in zip(("pieces", "bounds", "links", "links_of"), packed)}


def _one_row(values: dict[str, object], schema: pa.Schema) -> pa.RecordBatch:
    columns = []
    for name, value in values.items():
        kind = schema.field(name).type
        if pa.types.is_list(kind):
            value = pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), pa.array(value).cast(kind.value_type))
        columns.append(value if isinstance(value, pa.Array) else pa.array([value], kind))
    return pa.RecordBatch.from_arrays(columns, names=list(values))


def align(documents: DataFrame, file_a: str, file_b: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of every whole text, and rate each text's links by counts over all texts.

    ``file_a`` is a byte-level tokenizer, ``file_b`` a sentencepiece model; both encode a
    space and the text, with special strings as plain text. Tokens are cut into groups
    where tokens of both end. A link is a pair of tokens that end together.

    Returns the id column, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose
    pair of ids is the commonest of its B id, ties included), ``count_sum`` (how often the
    pairs of its links occur in all texts, summed) and ``groups_sha256`` (of the groups written
    as ``a1,a2|b1;a3|b2,b3``). Texts that are null or empty, or whose bytes a tokenizer changes,
    have no tokens: zeros and an empty digest. Repeated rows count each time, empty tables give
    no rows, other columns are ignored. Both files must be readable on every executor.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = documents.sparkSession
    kind = documents.schema[id_column].dataType.simpleString()
    schema = _ALIGNED.format(kind=kind)
    packed = to_arrow_schema(spark.createDataFrame([], schema).schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK_BYTES):
            yield _one_row(align_block(block.column("id"), block.column("text"), _pair(file_a, file_b)), packed)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                read = {name: column[row] for name, column in zip(batch.schema.names, batch.columns)}
                pieces, links = (np.frombuffer(read[name].as_buffer(), np.int32) for name in ("pieces", "links"))
                bounds, links_of = (np.frombuffer(read[name].as_buffer(), np.int64) for name in ("bounds", "links_of"))
                sums = []
                for name in ("best", "count"):
                    value = np.zeros(len(read["pairs"]), np.int64)
                    if read["rated"].is_valid:
                        rated = read["rated"].values
                        value[rated.field("at").to_numpy()] = rated.field(name).to_numpy()
                    sums.append(pa.array(sums_between(sums_between(value[links], links_of)[pieces], bounds)))
                yield pa.RecordBatch.from_arrays(
                    [read["ids"].values, *(read[name].values for name in _RATED), *sums, read["groups_sha256"].values],
                    names=["id", *_RATED, "n_best", "count_sum", "groups_sha256"])

    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    aligned = written(texts.mapInArrow(encode, schema), "aligned-blocks", rows_per_file=BLOCKS_TOGETHER)
    counts = (aligned.select(F.inline(F.arrays_zip("pairs", "uses"))).groupBy(F.col("pairs").alias("pair"))
              .agg(F.sum("uses").alias("count")))
    highest = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))))
    counts = written(counts.withColumn("best", (F.col("count") == highest).cast("bigint")), "pair-counts")
    # A task holds the blocks it is given together, so the number of tasks has to grow with them.
    tasks = -(-aligned.count() // BLOCKS_TOGETHER) or 1
    rated = (aligned.select("block", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair").repartition(tasks, "block")
             .groupBy("block").agg(F.collect_list(F.struct("at", "count", "best")).alias("rated")))
    return (aligned.drop("uses").repartition(tasks, "block").join(rated, "block", "left")
            .mapInArrow(rate, f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")
            .withColumnRenamed("id", id_column))
