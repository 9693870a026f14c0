"""Tile search against the cosines of all pairs."""

import math
import random

import numpy as np

from chairside.llm import tile_search as ts

SCHEMA = "vec_id long, embedding array<float>, rank int, vector string"


def brute_force(rows, k, every):
    usable = {i: np.array(v, np.float32).astype(float) for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = []
    for q, a in usable.items():
        if q % every == 0:
            scores = sorted((-(a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum())), i)
                            for i, b in usable.items() if i != q and len(a) == len(b))
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_matches_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(ts, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(ts, "STRIP", 32)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(7)]) for i in range(600)]
    rows += [(i, [0.5] * 7) for i in range(600, 900)]
    near = [1.0, -0.5, 0.25, 0.0, 0.5, 2.0, 0.125]
    rows += [(i, [x + rng.gauss(0, 1e-5) for x in near]) for i in range(900, 1100)]
    rows += [(1100, None), (1105, []), (1110, [1.0, None, 1.0]), (1115, [math.nan] * 7), (1120, [-math.inf] * 7), (1125, [0.0] * 7),
             (1130, [1.0, 0.5]), (1135, [1.0, 0.25]), (1140, [3e38] * 7), (1145, [1e-30] * 7), (None, [1.0] * 7), (5, rows[5][1])]
    vectors = ts.usable_vectors(spark.createDataFrame([(i, v, 1, "clash") for i, v in rows], SCHEMA))
    found = sorted(map(tuple, ts.nearest_cosines(vectors, vectors.where("vec_id % 5 = 0"), 4).collect()))
    expected = brute_force(rows, 4, 5)
    assert [row[:3] for row in found] == [row[:3] for row in expected]
    assert np.allclose([row[3] for row in found], [row[3] for row in expected], rtol=0, atol=1e-15)


def test_long_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=1500).astype(np.float32).tolist()) for i in range(60)]
    vectors = ts.usable_vectors(spark.createDataFrame([(i, v, 1, "") for i, v in rows], SCHEMA))
    found = sorted(map(tuple, ts.nearest_cosines(vectors, vectors.where("vec_id % 5 = 0")).collect()))
    assert [row[:3] for row in found] == [row[:3] for row in brute_force(rows, 5, 5)]


def test_empty_table(spark):
    vectors = ts.usable_vectors(spark.createDataFrame([], SCHEMA))
    assert ts.nearest_cosines(vectors, vectors).count() == 0
