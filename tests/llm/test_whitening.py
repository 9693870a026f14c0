"""Exact whitening against floating-point decompositions and exact determinants."""

import math

import numpy as np
from pyspark.sql import functions as F

from chairside.llm import whitening as wh

SCHEMA = "vec_id long, embedding array<float>, x string, whitened int"


def gram(points):
    centred = len(points) * points - points.sum(axis=0)
    return (centred.T @ centred // len(points)).astype(object)


def test_polynomial_has_the_right_roots(spark):
    rng = np.random.default_rng(3)
    matrix = gram(rng.integers(-50, 50, (40, 6)))
    coefficients = wh.polynomial(spark, matrix)
    value = lambda x: sum(c * x**k for k, c in enumerate(coefficients))
    assert coefficients[-1] == 1 and -coefficients[-2] == matrix.trace()
    expected = np.linalg.eigvalsh(matrix.astype(float))[::-1]
    roots = wh.largest_roots(coefficients, 6)
    assert np.allclose([r / 2**wh.ROOT_BITS for r in roots], expected, rtol=1e-11)
    assert [wh.roots_above(coefficients, int(e)) for e in expected] == [1, 2, 3, 4, 5, 6]
    assert value(int(expected[0]) - 1) < 0 < value(int(expected[0]) + 1)


def test_repeated_and_missing_roots(spark):
    matrix = np.diag([9, 9, 9, 4, 0, 0]).astype(object)
    roots = wh.largest_roots(wh.polynomial(spark, matrix), 6)
    assert [r >> wh.ROOT_BITS for r in roots] == [9, 9, 9, 4]
    found = wh.components(matrix, roots)
    assert np.allclose(found @ found.T, np.eye(4), atol=1e-15)
    assert np.allclose(found @ matrix.astype(float), found * [[9], [9], [9], [4]], atol=1e-14)


def test_whitened_embeddings(spark, scratch):
    rng = np.random.default_rng(6)
    points = (rng.normal(size=(300, 9)) @ rng.normal(size=(9, 9)) + 1).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(i, points[3].tolist()) for i in range(300, 420)]
    odd = [(500, None), (501, []), (502, [math.nan] * 9), (503, [1.0, None]), (504, [math.inf] * 9)]
    spark.createDataFrame([(i, v, "clash", 1) for i, v in rows + odd], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    found = wh.whitened_embeddings(spark, scratch).orderBy("vec_id", "component").toPandas()
    assert len(found) == 4 * len(rows) and set(found["n"]) == {300}

    x = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float))
    fit = np.unique(x, axis=0)
    variance, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    white = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(white * np.sign(white[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert np.allclose(found["explained"][:4], variance[::-1][:4] / variance.sum())
    assert found["identity_error"].max() < 1e-9
    sums = [int(s) for s in fit.sum(axis=0)]
    deviation = [sum((300 * int(c) - s) ** 2 for c, s in zip(row, sums)) for row in x]
    assert found["deviation"][::4].tolist() == deviation


def test_tables_without_variance(spark, scratch):
    for name, rows in (("none", []), ("equal", [(i, [0.5, 1.0]) for i in range(5)])):
        spark.createDataFrame([(i, v, "", 1) for i, v in rows], SCHEMA).write.parquet(f"{scratch}/{name}/embeddings.parquet")
        assert wh.whitened_embeddings(spark, f"{scratch}/{name}").count() == 0


def test_fewer_components_and_mixed_lengths(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "", 1), (2, [3.0], "", 1), (3, [0.0, 1e9], "", 1)], SCHEMA)
    vectors = wh.whole_components(table)
    assert vectors.where(F.size("x") != 2).count() == 0
    fit = wh.fit_whitening(vectors)
    assert len(fit.variances) == 2
    assert wh.identity_error(wh.whiten(vectors, fit), 2) < 1e-6
