"""Find and remove passages that occur more than once anywhere in a corpus.

A Rabin-Karp hash covers every window of ``window`` words. Windows travel in runs that
share their smallest inner hash (the anchor): equal windows have equal anchors, so
hashes are counted anchor by anchor, about ten windows to a shuffled row. Windows that
repeat merge into maximal intervals, which are cut out of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.textblocks import blocks, mix, slice_hashes, words

#: Base of the rolling hash and its inverse modulo 2**64.
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes kept of a window's hash; its 8-byte anchor stands beside it.
WIDTH = 6

_RUNS = "place bigint, doc bigint, first int, twice boolean, mask bigint, hashes binary"
_REPEATS = "doc bigint, first int, mask bigint"


class RollingHash:
    """Rabin-Karp hashes of any number of neighbouring tokens, from one running sum."""

    def __init__(self, tokens: np.ndarray):
        self._back = _powers(INVERSE, len(tokens))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens * _powers(BASE, len(tokens))[:-1])])

    def windows(self, start: np.ndarray, size: int) -> np.ndarray:
        return mix((self._sums[start + size] - self._sums[start]) * self._back[start])


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """Index of the first smallest value among each value and the ``reach - 1`` behind it."""
    best, covered = np.arange(len(values)), 1
    while covered < reach:
        step = min(covered, reach - covered)
        later = best[np.minimum(np.arange(len(values)) + step, len(values) - 1)]
        best = np.where(values[later] < values[best], later, best)
        covered += step
    return best


def window_runs(docs: pa.Array, texts: pa.Array, window: int) -> pa.RecordBatch:
    """Runs of windows with a common anchor.

    Runs that occur several times in the block are known to repeat: each occurrence
    gets a row that says so, and one of them goes on to be counted for all, marked
    ``twice``. A passage in a large share of the texts thus sends one row per block.
    """
    found = words(texts)
    tokens = RollingHash(slice_hashes(found.data, found.start, found.end))
    inner = (window + 1) // 2
    left = np.repeat(found.first[1:], found.per_text) - np.arange(len(found.start))
    starts = np.flatnonzero(left >= window)
    if not len(starts):
        return pa.RecordBatch.from_arrays([pa.array([], t) for t in (
            pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.binary())], names=[c.split()[0] for c in _RUNS.split(", ")])
    cores = tokens.windows(np.arange(len(found.start) - inner + 1), inner)
    anchor = _smallest_in_reach(cores, window - inner + 1)[starts]
    hashes = tokens.windows(starts, window)
    begin = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    size = np.diff(np.append(begin, len(starts)))
    place = cores[anchor[begin]]
    _, one, which, copies = np.unique(place ^ np.add.reduceat(mix(hashes), begin), return_index=True, return_inverse=True, return_counts=True)
    text = found.text[starts[begin]]
    first = (starts[begin] - found.first[text]).astype(np.int32)
    doc = docs.take(pa.array(text))

    known = np.flatnonzero(copies[which] > 1)
    raw = hashes.view(np.uint8).reshape(-1, 8)[:, :WIDTH]
    sent = np.sort(one)
    total = np.repeat(begin[sent] - (np.cumsum(size[sent]) - size[sent]), size[sent]) + np.arange(size[sent].sum())
    ends = np.concatenate([np.zeros(len(known) + 1, np.int64), np.cumsum(size[sent]) * WIDTH]).astype(np.int32)
    rows = np.concatenate([known, sent])
    return pa.RecordBatch.from_arrays([
        # Rows that are settled already have no place to go to, and are spread evenly.
        pa.array(np.concatenate([mix(np.uint64(1) + place[known] + known.astype(np.uint64)), place[sent]]).view(np.int64)),
        doc.take(pa.array(rows)), pa.array(first[rows]),
        pa.array(np.concatenate([np.ones(len(known), bool), copies[which[sent]] > 1])),
        pa.array(np.concatenate([(1 << size[known]) - 1, np.zeros(len(sent), np.int64)])),
        pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(raw[total]))]),
    ], names=[c.split()[0] for c in _RUNS.split(", ")])


def count_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Mark the windows of each run that occur more than once among the runs of their anchor."""
    place, twice = runs.column("place").to_numpy(), runs.column("twice").to_numpy(zero_copy_only=False)
    mask = runs.column("mask").to_numpy().copy()
    hashes = runs.column("hashes").cast(pa.large_binary())
    ends = np.frombuffer(hashes.buffers()[1], np.int64)[hashes.offset: hashes.offset + len(hashes) + 1]
    size = np.diff(ends) // WIDTH
    if size.sum():
        raw = np.frombuffer(hashes.buffers()[2], np.uint8)[ends[0]: ends[-1]].reshape(-1, WIDTH)
        wide = np.zeros((len(raw), 8), np.uint8)
        wide[:, :WIDTH] = raw
        row = np.repeat(np.arange(len(size)), size)
        key = mix(wide.view(np.uint64).ravel()) ^ place.view(np.uint64)[row]
        _, which = np.unique(key, return_inverse=True)
        repeated = np.bincount(which, 1 + twice[row])[which] > 1
        bit = np.arange(len(row)) - (np.cumsum(size) - size)[row]
        full = np.flatnonzero(size)
        # Runs seen twice in one block are settled already.
        mask[full] = np.where(twice[full], 0, np.add.reduceat(repeated.astype(np.int64) << bit, (np.cumsum(size) - size)[full]))
    useful = pa.array(np.flatnonzero(mask))
    return pa.RecordBatch.from_arrays([runs.column("doc").take(useful), runs.column("first").take(useful), pa.array(mask).take(useful)],
                                      names=["doc", "first", "mask"])


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """For texts (``doc`` long, ``text``): start and bit mask of the windows that also start elsewhere."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield window_runs(block.column("doc"), block.column("text"), window)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            place = batch.column("place").to_numpy()
            last = int(np.searchsorted(place, place[-1]))
            if last or held and held[-1].column("place")[-1].as_py() != place[0]:
                yield count_runs(_together([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield count_runs(_together(held))

    return (texts.mapInArrow(send, _RUNS).repartition("place").sortWithinPartitions("place").mapInArrow(count, _REPEATS))


def _together(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if any(p.num_rows for p in parts) else parts[0]


def covered(count: int, first: list[int], mask: list[int], window: int) -> np.ndarray:
    """Which of ``count`` words lie in a repeated window: the union of its intervals."""
    change = np.zeros(count + 1, np.int64)
    bits = np.asarray(mask, np.int64)[:, None] >> np.arange(window) & 1
    run, offset = np.nonzero(bits)
    start = np.asarray(first, np.int64)[run] + offset
    np.add.at(change, start, 1)
    np.add.at(change, start + window, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(documents: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every word that lies in a window which also starts anywhere else in the corpus.

    Words are runs of characters other than space and 0x09 to 0x0D. Windows are judged on
    the input: all occurrences of a repeated passage go, and texts shorter than ``window``
    words stay whole. Repeated rows are occurrences of their own.

    Returns all columns of ``documents`` with ``n_words``, ``n_removed`` and ``kept_text``
    (the words left, joined by one space); columns already named so are replaced. Null and
    empty texts have no words.
    """
    if not 2 <= window <= 120:
        raise ValueError("window must be from 2 to 120 words")
    kept = documents.drop("n_words", "n_removed", "kept_text", "_doc", "_first", "_mask")
    # A key of id and text: rows that share an id by mistake do not share their intervals.
    keyed = kept.withColumn("_doc", F.xxhash64(F.col(f"`{id_column}`"), F.col(f"`{text_column}`")))
    repeats = (repeated_windows(keyed.select(F.col("_doc").alias("doc"), F.col(f"`{text_column}`").alias("text")), window)
               .groupBy(F.col("doc").alias("_doc"))
               .agg(F.collect_list("first").alias("_first"), F.collect_list("mask").alias("_mask")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, column=text_column):
            totals, removed, texts = [], [], []
            for text, first, mask in zip(block.column(text_column).cast(pa.large_binary()).to_pylist(),
                                         block.column("_first").to_pylist(), block.column("_mask").to_pylist()):
                found = text.split() if text else []
                totals.append(len(found))
                if first:
                    gone = covered(len(found), first, mask, window)
                    found = list(compress(found, ~gone))
                removed.append(totals[-1] - len(found))
                texts.append(b" ".join(found))
            yield pa.RecordBatch.from_arrays(
                [*block.columns[:-2], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                names=[*block.schema.names[:-2], "n_words", "n_removed", "kept_text"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return (keyed.join(repeats, "_doc", "left").drop("_doc")
            .mapInArrow(cut, f"{columns}, n_words bigint, n_removed bigint, kept_text string"))
