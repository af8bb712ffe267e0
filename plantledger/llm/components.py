"""Connected components of links between rows, in Spark, without gathering a component anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links with the same components: each node that ``a`` and ``b`` join, with its component's smallest."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        open_ = low < high
        if not open_.any():
            break
        left, right, low, high = left[open_], right[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has two columns of long ids; nulls and links to itself are ignored, and
    repeated links do no harm. Returns ``node`` and ``component`` for every node with a
    link, the smallest node itself excepted.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest it knows. Minima are combined before each
    shuffle and joins may be split, so a hub with many links does not land in one task.
    Each round is checkpointed.
    """
    a, b = (F.col(f"`{name}`").cast("bigint") for name in links.columns[:2])
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where("v > u").join(smallest, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        rest = larger.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = rest.unionByName(smallest.withColumnRenamed("m", "v")).distinct().checkpoint()
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
