"""Ball-tree search against all inner products."""

import math
import random

from chairside.llm import vector_search as vs

SCHEMA = "vec_id long, embedding array<float>, rank int, floor string"


def brute_force(rows, k, every):
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in kept:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items()
                            if i != q and len(v) == len(kept[q]))
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(vs, "SHARD_ROWS", 150)
    monkeypatch.setattr(vs, "BLOCK_ROWS", 40)
    rng = random.Random(3)
    half = lambda: rng.randrange(-64, 64) / 64
    rows = [(i, [half() for _ in range(6)]) for i in range(700)]
    rows += [(i, [0.5] * 6) for i in range(700, 1000)]
    rows += [(1000, None), (1005, []), (1010, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1015, [math.nan] * 6), (1020, [math.inf] * 6),
             (1025, [1.0, 0.5]), (1030, [1.0, 0.25]), (1035, [0.0] * 6), (None, [1.0] * 6), (5, rows[5][1])]
    table = spark.createDataFrame([(i, v, 1, "clash") for i, v in rows], SCHEMA)
    vectors = vs.whole_vectors(table, 256)
    found = vs.top_products(vectors, vectors.where("vec_id % 5 = 0"), 4).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 4, 5)


def test_empty_table(spark):
    vectors = vs.whole_vectors(spark.createDataFrame([], SCHEMA), 256)
    assert vs.top_products(vectors, vectors).count() == 0
