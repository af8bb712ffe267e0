"""Hard negatives against a plain search over all pairs, on small vectors made up here."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantledger.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, lane string, scores int, rank int"


def brute_force(rows, positives=5, negatives=10):
    kept = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            kept[vec_id] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    out = set()
    for anchor, (a, label) in kept.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), other, tag) for other, (b, tag) in kept.items() if other != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            found = [(n, -s) for s, n, tag in scored if tag != label and -30 * minus <= -100 * s <= -90 * minus][:negatives]
            out |= {(anchor, positive, rank, n, -minus, s) for rank, (n, s) in enumerate(found, 1)}
    return out


def test_equals_a_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_TILE", 37)
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", 3)
    pick = random.Random(4)
    rows = [(i, [pick.choice([-0.5, 0.0, 0.25, pick.gauss(0, 1)]) for _ in range(6)], pick.randrange(3)) for i in range(400)]
    rows += [rows[20], rows[30], rows[31]]                      # repeated rows
    rows += [(500 + i, rows[40][1], i % 3) for i in range(30)]  # ties
    rows += [(600, None, 1), (610, [1.0, None], 1), (620, [float("nan")] * 6, 1), (630, [float("inf")] * 6, 2), (640, [1.0] * 6, None),
             (None, [1.0] * 6, 1), (650, [], 1), (660, [0.5, 0.5], 2), (670, [0.0] * 6, 0)]
    table = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA).repartition(3)
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len({tuple(row) for row in got})
    assert {tuple(row) for row in got} == brute_force(rows)


def test_empty_table_has_no_negatives(spark):
    result = hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0)
    assert result.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert result.isEmpty()


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 47), (70, 64, 131)])
@pytest.mark.parametrize("largest", [300, 1 << 28])
def test_recursive_product_is_exact(shape, largest):
    pick = np.random.default_rng(1)
    a, b = pick.integers(-largest, largest, shape[:2]), pick.integers(-largest, largest, shape[1:])
    assert (hard_negatives.product(a, b) == a @ b).all()
