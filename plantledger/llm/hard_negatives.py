"""Hard negatives for contrastive training: vectors of another label that score close below an anchor's positives.

Vectors are packed into tiles of a few megabytes. Every tile of anchors meets every tile of
candidates once, their scores are one exact integer matrix product, and each meeting hands
on only a few rows per anchor, which merge into the final lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantledger.llm.storage import written

#: Rows of a tile. A task holds one tile of each kind and their product (32 MB).
ANCHOR_TILE = 256
CANDIDATE_TILE = 16384
#: Matrices with a side up to this are multiplied directly.
LEAF = 32

_TILE = "ids binary, labels binary, width int, cells binary, positives binary, positive_scores binary"
_MET = "anchor_id bigint, positive_id bigint, positive_score bigint, other_id bigint, score bigint"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two int64 matrices by Strassen's recursion: seven half-size products instead of eight.

    Odd sides are padded with zeros. Sums may wrap on the way; the result is exact if it fits 64 bits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        # Doubles hold whole numbers below 2**53 exactly and multiply many times faster than integers.
        small = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * inner < 1 << 53
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if small else a @ b
    (a11, a12), (a21, a22) = _quarters(a)
    (b11, b12), (b21, b22) = _quarters(b)
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def _quarters(matrix: np.ndarray) -> list[list[np.ndarray]]:
    padded = np.pad(matrix, [(0, side % 2) for side in matrix.shape])
    return [np.hsplit(half, 2) for half in np.vsplit(padded, 2)]


def _tiles(rows: DataFrame, size: int, scale: int) -> DataFrame:
    """Pack (id, label, vector, positives, positive_scores) into one row per ``size`` vectors of a partition."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _runs(batches, size):
            vectors = batch.column("vector").combine_chunks()
            lengths = vectors.value_lengths().to_numpy()
            cells = np.zeros((len(lengths), lengths.max()), np.int64)
            values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
            cells[np.arange(cells.shape[1]) < lengths[:, None]] = values
            # Shorter numbers travel where they hold every value.
            kind = np.int16 if np.abs(values).max(initial=0) < 1 << 15 else np.int64
            parts = [batch.column(name).to_numpy() for name in ("id", "label")]
            lists = [pa.array([batch.column(name).combine_chunks().flatten().to_numpy().astype(np.int64).tobytes()], pa.binary())
                     for name in ("positives", "positive_scores")]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([part.astype(np.int64).tobytes()]) for part in parts), pa.array([cells.shape[1]], pa.int32()),
                 pa.array([cells.astype(kind).tobytes()]), *lists], names=[part.split()[0] for part in _TILE.split(", ")])

    return rows.mapInArrow(pack, _TILE)


def _runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup the rows of a partition into tables of ``size`` rows, the last one shorter."""
    held, count = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - count)
            batch = batch.slice(part.num_rows)
            held.append(part)
            count += part.num_rows
            if count == size:
                yield pa.Table.from_batches(held)
                held, count = [], 0
    if count:
        yield pa.Table.from_batches(held)


def _unpacked(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = (np.frombuffer(row[f"{side}_{name}"], np.int64) for name in ("ids", "labels"))
    size = len(ids) * row[f"{side}_width"]
    kind = np.int16 if len(row[f"{side}_cells"]) == 2 * size else np.int64
    return ids, labels, np.frombuffer(row[f"{side}_cells"], kind).reshape(len(ids), -1).astype(np.int64)


def _meetings(anchors: DataFrame, candidates: DataFrame, pick) -> DataFrame:
    """Let every anchor tile meet every candidate tile, and keep what ``pick`` chooses for each anchor.

    ``pick`` gets an anchor's row number, the anchor tile, its scores and the candidates' ids and labels.
    Candidate tiles are dealt to lanes, and each lane gets its own copy of the (far fewer) anchor tiles.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: column[at].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                ids, labels, left = _unpacked(row, "anchor")
                other_ids, other_labels, right = _unpacked(row, "other")
                width = max(left.shape[1], right.shape[1])
                left, right = (np.pad(side, [(0, 0), (0, width - side.shape[1])]) for side in (left, right))
                scores = product(left, np.ascontiguousarray(right.T))
                found = [part for i in range(len(ids)) for part in pick(i, ids, labels, row, scores[i], other_ids, other_labels)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)],
                                                     names=[part.split()[0] for part in _MET.split(", ")])

    lanes = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = (anchors.withColumnsRenamed({name: f"anchor_{name}" for name in anchors.columns})
            .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))))
    right = (candidates.drop("positives", "positive_scores").withColumnsRenamed({name: f"other_{name}" for name in candidates.columns})
             .withColumn("lane", F.pmod(F.xxhash64("other_ids"), F.lit(lanes)).cast("int")))
    # A broadcast would hold one copy of the anchors for each lane.
    return right.join(left.hint("merge"), "lane").drop("lane").mapInArrow(meet, _MET).distinct()


def _first(order: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """``order`` without rows that repeat an id."""
    return order[np.sort(np.unique(ids[order], return_index=True)[1])]


def mine(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90),
         scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels inside a band below the positive.

    ``anchor`` says which rows are anchors. Components are multiplied by ``scale`` and rounded
    down; a score is the exact inner product of the results and must fit 64 bits. Higher
    scores come first, ties by smaller id. An anchor's positives are its first ``positives``
    other rows with the same label. Negatives have another label and at least ``band[0]`` and
    at most ``band[1]`` per cent of the positive's score; the first ``negatives`` are returned.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. Rows take no part if their id, label or vector is null or a
    component is null or not finite. Shorter vectors count as if filled up with zeros. Repeated
    rows count once. Other columns are ignored. Empty tables, and anchors without positives or
    negatives, give no rows.
    """
    low, high = band

    def same_label(i, ids, labels, row, scores, other_ids, other_labels):
        rows = np.flatnonzero((other_labels == labels[i]) & (other_ids != ids[i]))
        best = _first(rows[np.lexsort((other_ids[rows], -scores[rows]))], other_ids)[:positives]
        none = np.zeros(len(best), np.int64)
        yield none + ids[i], none, none, other_ids[best], scores[best]

    def other_label(i, ids, labels, row, scores, other_ids, other_labels):
        names, values = (np.frombuffer(row[f"anchor_{name}"], np.int64).reshape(len(ids), positives)[i] for name in ("positives", "positive_scores"))
        names, values = names[values >= 0], values[values >= 0]  # no score lies between parts of a negative one
        if not len(values):
            return
        lowest, highest = -(-low * values // 100), high * values // 100
        rows = np.flatnonzero((other_labels != labels[i]) & (scores >= lowest.min()) & (scores <= highest.max()))
        rows = _first(rows[np.lexsort((other_ids[rows], -scores[rows]))], other_ids)
        begin, end = np.searchsorted(-scores[rows], -highest, "left"), np.searchsorted(-scores[rows], -lowest, "right")
        for name, value, first, last in zip(names, values, begin, end):
            chosen = rows[first: min(last, first + negatives)]
            none = np.zeros(len(chosen), np.int64)
            yield none + ids[i], none + name, none + value, other_ids[chosen], scores[chosen]

    none = F.array().cast("array<bigint>")
    vector = F.col(f"`{vector_column}`")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.where(F.col(f"`{id_column}`").isNotNull() & F.col(f"`{label_column}`").isNotNull() & finite).select(
        F.col(f"`{id_column}`").cast("bigint").alias("id"), F.xxhash64(f"`{label_column}`").alias("label"),
        vector.alias("vector"), none.alias("positives"), none.alias("positive_scores"), anchor.alias("anchor"))
    anchors = written(rows.where("anchor").drop("anchor", "positives", "positive_scores").distinct(), "anchors")
    candidates = written(_tiles(rows.drop("anchor"), CANDIDATE_TILE, scale), "candidate-tiles")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    tiles = _tiles(anchors.select("id", "label", "vector", none.alias("positives"), none.alias("positive_scores")), ANCHOR_TILE, scale)
    found = (_meetings(tiles, candidates, same_label).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
             .groupBy("anchor_id").agg(F.collect_list("other_id").alias("positives"), F.collect_list("score").alias("positive_scores")))

    # Shorter lists are filled up with a negative score, which has no band.
    filled = [F.slice(F.concat(name, F.array_repeat(F.lit(-1).cast("bigint"), positives)), 1, positives).alias(name)
              for name in ("positives", "positive_scores")]
    tiles = _tiles(anchors.join(written(found, "positives"), F.col("id") == F.col("anchor_id")).select("id", "label", "vector", *filled),
                   ANCHOR_TILE, scale)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    return (_meetings(tiles, candidates, other_label).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
