"""Exact near-duplicate search among embeddings: a metric range join over pivot cells.

Every vector lives in the cell of its nearest pivot. The triangle inequality tells which
other cells can hold a vector within reach, and copies go there; each cell is then
joined on its own. All pairs above the threshold are found, and only those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.cells import tiles
from plantledger.llm.components import components, forest

#: Most pivots over all labels, and vectors of a cell compared in one task.
PIVOTS, CELL_ROWS = 512, 8192

_CLASS = "label string, holder bigint, copies bigint, vector array<double>"


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", pivots: int = PIVOTS) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold`` and group them.

    Returns the id column (long), ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable) and ``kept`` (whether that is the vector itself), one row per
    input row. Vectors that are null, zero, or hold null or non-finite components, and those
    without a label, link with nothing. Vectors of different length are never compared.
    Equal vectors are compared once, with their number.
    """
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    label = F.concat_ws(":", F.size(vector), F.col(f"`{label_column}`").cast("string"))
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(f"`{label_column}`").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(f"`{id_column}`").cast("bigint").alias("id"),
                          F.when(usable, label).alias("label"), F.when(usable, vector).alias("vector"))
    keys = [F.xxhash64(F.lit(seed), "label", "vector").alias(f"key{seed}") for seed in (0, 1)]
    classes = (rows.where("label is not null and id is not null").groupBy("label", "vector")
               .agg(F.min("id").alias("holder"), F.count(F.lit(1)).alias("copies"))
               .select("label", "holder", "copies", "vector").checkpoint())

    # More pivots than cells need would only copy vectors to more places.
    share = min(pivots / max(classes.count(), 1), 1 / CELL_ROWS)
    chosen = (classes.where(F.pmod(F.xxhash64("holder", F.lit("pivot")), F.lit(1 << 30)) < share * (1 << 30))
              .select("label", "vector").limit(2 * pivots).toArrow())
    by_label: dict[str, np.ndarray] = {}
    if chosen.num_rows:
        for name in set(chosen["label"].to_pylist()):
            by_label[name] = _unit(chosen.filter(pa.compute.equal(chosen["label"], name))["vector"].combine_chunks())
    reach = math.sqrt(2 - 2 * threshold) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("label").to_pylist(), object)
            for name in set(names):
                mine = batch.take(pa.array(np.flatnonzero(names == name)))
                unit = _unit(mine.column("vector"))
                cells = by_label.get(name, unit[:0])
                if not len(cells):
                    row, cell, home = np.arange(len(unit)), np.zeros(len(unit), np.int64), np.ones(len(unit), bool)
                else:
                    apart = np.sqrt(np.maximum(0, 2 - 2 * unit @ cells.T))
                    nearest = apart.argmin(1)
                    # A vector within reach of one in cell c is at most twice the reach nearer to its own pivot.
                    own = apart.min(1, keepdims=True)
                    between = np.sqrt(np.maximum(0, 2 - 2 * cells @ cells.T))[nearest]
                    # The plane halfway between the two pivots must lie within reach as well.
                    row, cell = np.nonzero((apart - own <= 2 * reach) & (apart ** 2 - own ** 2 <= 2 * between * reach + 1e-9))
                    home = cell == nearest[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{name}:{c}" for c in cell], pa.string()), pa.array(home), mine.column("holder").take(pa.array(row)),
                     mine.column("copies").take(pa.array(row)), pa.array(list(unit[row]), pa.list_(pa.float64()))],
                    names=["cell", "home", "holder", "copies", "vector"])

    placed = tiles(classes.mapInArrow(place, "cell string, home boolean, holder bigint, copies bigint, vector array<double>"),
                   "cell", "holder", CELL_ROWS)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        one, other = table["tile"][0].as_py()
        part, home = table["part"].to_numpy(), table["home"].to_numpy()
        holder, copies = table["holder"].to_numpy(), table["copies"].to_numpy()
        unit = table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        left, right = np.flatnonzero(part == one), np.flatnonzero(part == other)
        links, found = np.zeros(len(part), np.int64), []
        for at in range(0, len(left), 512):
            some = left[at: at + 512]
            near = unit[some] @ unit[right].T >= threshold
            near &= some[:, None] != right[None, :]
            links[some] += near @ copies[right]
            if one != other:
                links[right] += near.T @ copies[some]
            a, b = np.nonzero(near)
            found.append(forest(holder[some[a]], holder[right[b]]))
        a, b = (np.concatenate([pair[i] for pair in found]) if found else holder[:0] for i in (0, 1))
        counted = np.flatnonzero(home & (links > 0))
        return pa.table({"a": np.concatenate([holder[counted], a]),
                         "b": pa.array(np.concatenate([holder[counted], b])),
                         "links": np.concatenate([links[counted], np.zeros(len(a), np.int64)])})

    found = placed.groupBy("cell", "tile").applyInArrow(compare, "a bigint, b bigint, links bigint").checkpoint()
    counts = found.groupBy(F.col("a").alias("holder")).agg(F.sum("links").alias("others"))
    groups = (classes.join(counts, "holder", "left").join(components(found.select("a", "b")), F.col("holder") == F.col("node"), "left")
              .select(*keys, "copies", "others", F.coalesce("component", "holder").alias("component")))
    return (rows.select("id", *keys, F.col("label").isNotNull().alias("usable"))
            .join(groups.withColumn("usable", F.lit(True)), ["key0", "key1", "usable"], "left")
            .select(F.col("id").alias(id_column), F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col(id_column)))
