"""Clustering with bounds against plain rounds of assignment and averaging."""

import hashlib
import math
import random

import numpy as np

from chairside.llm import centroids as ct

SCHEMA = "vec_id long, vector array<double>, cluster int"


def plain_rounds(rows, clusters, rounds, seed=3):
    name = lambda row: hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest()
    centers = [[int(x) for x in v] for _, v in sorted(rows, key=name)[:clusters]]
    points = {i: [int(x) for x in v] for i, v in rows}
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((square(v, c), k) for k, c in enumerate(centers))
    for _ in range(rounds):
        groups = {}
        for v in points.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centers = [[sum(xs) // len(groups[k]) for xs in zip(*groups[k])] if k in groups else c for k, c in enumerate(centers)]
    return sorted((i, *reversed(nearest(v))) for i, v in points.items()), centers


def check(spark, rows, clusters, rounds):
    table = spark.createDataFrame([(i, [float(x) for x in v], 9) for i, v in rows], SCHEMA)
    found, centers = ct.cluster_vectors(table, clusters, rounds)
    expected, expected_centers = plain_rounds(rows, clusters, rounds)
    assert centers == expected_centers
    assert sorted(map(tuple, found.collect())) == expected


def test_matches_plain_rounds(spark):
    rng = random.Random(8)
    spots = [[rng.randrange(-900, 900) for _ in range(5)] for _ in range(6)]
    rows = [(i, [math.floor(x + rng.gauss(0, 250)) for x in rng.choice(spots)]) for i in range(500)]
    rows += [(i, spots[0]) for i in range(500, 800)]
    for rounds in (0, 1, 7):
        check(spark, rows, 6, rounds)


def test_ties_copies_and_few_vectors(spark):
    check(spark, [(i, [i % 3, 0]) for i in range(40)], 8, 5)
    check(spark, [(1, [4, 4]), (2, [-3, 1])], 8, 10)
    check(spark, [(i, [7, 7, 7]) for i in range(10)], 3, 4)


def test_huge_components_stay_exact(spark):
    rng = random.Random(2)
    check(spark, [(i, [rng.randrange(-10**8, 10**8) for _ in range(3)]) for i in range(60)], 4, 6)


def test_empty_table(spark):
    found, centers = ct.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert (found.count(), centers) == (0, [])


def test_bounds_spare_most_distances_and_hold(spark):
    rng = np.random.default_rng(4)
    points = np.floor(rng.normal(size=(2000, 8)) * 100 + rng.integers(0, 4, 2000)[:, None] * 500)
    centers = points[:6]
    distances = np.sqrt(ct.squares(points, centers))
    shift = rng.integers(-9, 9, centers.shape)
    kept = ct.settled(distances.argmin(axis=1), distances, np.broadcast_to(np.linalg.norm(shift, axis=1), distances.shape))
    assert (ct.squares(points, centers + shift).argmin(axis=1) == distances.argmin(axis=1))[kept].all()
    assert kept.mean() > 0.5
