"""Hard negatives against a comparison of all pairs, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from collegeflow.llm import hard_negatives


@pytest.fixture(scope="module")
def rows():
    """Vectors around a few directions, with ties, copies, odd lengths and unusable rows."""
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    out = []
    for i in range(700):
        vector = [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]
        out.append((i, vector, rng.randrange(4)))
    out += [(1000 + i, centres[0], i % 3) for i in range(60)]
    out += [(1100, [0.0] * 8, 1), (1110, [1.0, 2.0], 2), (1120, [], 1), (1130, [-x for x in centres[1]], 9)]
    nan, inf = float("nan"), float("inf")
    return out + [(1140, None, 1), (1150, centres[1], None), (1160, [1.0, None], 1), (1170, [nan], 1), (1180, [inf], 1), (None, [1.0], 1)]


def _expected(rows, step):
    usable = [(i, [math.floor(256 * x) for x in v], lab) for i, v, lab in rows if i is not None and lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for i, v, lab in usable:
        if i % step:
            continue
        scored = sorted(((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable if j != i), key=lambda s: s[:2])
        for score, j, other in [s for s in scored if s[2] == lab][:5]:
            near = [(n, k) for n, k, o in scored if o != lab and 80 * -score <= 100 * -n <= 100 * -score][:5]
            yield from ((i, j, rank, k, -score, -n) for rank, (n, k) in enumerate(near, 1))


def test_equals_all_pairs(spark, rows, monkeypatch):
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, vector string").repartition(3)
    expected = sorted(_expected(rows, 10))
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())) == expected
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 8 * 30)  # several blocks, and clusters larger than one
    monkeypatch.setattr(hard_negatives, "HELD_NUMBERS", 8 * 100)
    monkeypatch.setattr(hard_negatives, "FIRST_STRETCH", 8)
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())) == expected


def test_empty_and_repeated_ids(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") >= 0).count() == 0
    rows = [(0, [1.0], 1), (0, [1.0], 2), (1, [1.0], 1), (2, [0.9], 2), (2, [0.9], 3), (3, [0.1], 2)]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 256 * 230)]


def test_walk_stops_where_bounds_prove_it(rows):
    """Anchors close together score only the part of the list that can matter."""
    rng = np.random.default_rng(1)
    centre = np.eye(8)[0] * 200
    near = centre + rng.normal(0, 1, (20, 8))
    candidates = np.vstack([centre + rng.normal(0, 1, (50, 8)), rng.normal(0, 60, (20000, 8)) * ([-1] + [1] * 7)])
    anchors = hard_negatives.Anchors(pa.table({"vec_id": range(20), "label": [1] * 20, "cluster": [0] * 20, "vector": near.tolist()}))
    floors, seen = np.full(20, 30000.0), []
    anchors.walk(candidates, floors, lambda at, found, scores: seen.append(len(found)))
    assert 50 <= sum(seen) < 5000
