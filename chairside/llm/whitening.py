"""Whitening of embeddings from the exact characteristic polynomial of their scatter.

Components are whole numbers, so the scatter matrix of distinct vectors is one too, and
it is summed without rounding.  Its characteristic polynomial is computed modulo many
primes, each in its own row, by reduction to Hessenberg form, and put together by the
Chinese remainder theorem.  All roots of it are real, so changes of sign among the
shifted coefficients count the roots above any point exactly; halving intervals isolates the largest
roots to far more digits than a double holds.  Inverse iteration on the matrix less a
root gives its component, with repeated roots kept apart by making each component
orthogonal to those before.

The matrix grows with the square of a vector's length, not with the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Binary digits after the point, of roots and of the numbers that inverse iteration works with.
ROOT_BITS, WORK_BITS = 128, 320
ITERATIONS = 2


def characteristic(matrix: np.ndarray, prime: int) -> list[int]:
    """The coefficients of det(xI - matrix) modulo a prime below 2**31, constant term first."""
    h, n = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(n - 2):
        pivots = np.flatnonzero(h[k + 1 :, k])
        if not len(pivots):
            continue
        swap = [k + 1, k + 1 + pivots[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1]) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % prime).sum(axis=1)) % prime
    # Row k holds the polynomial of the leading k x k block.
    blocks, below = np.zeros((n + 1, n + 1), np.int64), np.ones(n, np.int64)
    blocks[0, 0] = 1
    for k in range(n):
        if k:
            below[:k] = below[:k] * h[k, k - 1] % prime
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - ((h[: k + 1, k] * below[: k + 1] % prime)[:, None] * blocks[: k + 1] % prime).sum(axis=0)) % prime
    return blocks[n].tolist()


def primes_beyond(product: int) -> list[int]:
    """The largest primes below 2**31, until their product exceeds ``product``."""
    sieve = np.ones(46342, bool)
    sieve[:2] = False
    for k in range(2, 216):
        sieve[k * k :: k] &= not sieve[k]
    small, found, n = np.flatnonzero(sieve), [], 2**31 - 1
    while product > 0:
        if (n % small).all():
            found.append(n)
            product //= n
        n -= 2
    return found


def polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact characteristic polynomial of a positive semidefinite matrix of whole numbers."""
    n, trace = len(matrix), int(matrix.trace())
    # The k-th symmetric function of roots with this sum is largest if all are equal.
    primes = primes_beyond(2 * (trace // n + 2) ** n)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({
                "prime": batch.column("prime"),
                "rest": pa.array([characteristic(matrix, p) for p in batch.column("prime").to_pylist()], pa.list_(pa.int64())),
            })

    listed = spark.createDataFrame([(p,) for p in primes], "prime long")
    product, total = 1, [0] * (n + 1)
    for prime, rest in listed.mapInArrow(reduce, "prime long, rest array<long>").collect():
        inverse = pow(product, -1, prime)
        total = [t + product * ((r - t) * inverse % prime) for t, r in zip(total, rest)]
        product *= prime
    return [t - product if 2 * t > product else t for t in total]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``point``, repeated ones counted again."""
    shifted = coefficients[:]
    for start in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, start - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], most: int) -> list[int]:
    """The largest positive roots in falling order, in units of 2**-ROOT_BITS, rounded up."""
    n = len(coefficients) - 1
    scaled = [c << ROOT_BITS * (n - k) for k, c in enumerate(coefficients)]

    def above(point: int) -> bool:
        total = 0
        for c in reversed(scaled):
            total = total * point + c
        return total > 0

    positive, top, found = roots_above(scaled, 0), 1 - scaled[n - 1], []
    for rank in range(1, min(most, positive) + 1):
        low, high, over_low, over_high = 0, top, positive, 0
        while high - low > 1:
            middle = (low + high) // 2
            if over_low - over_high == 1:
                # One root is left in between; the polynomial changes its sign there.
                over = over_high if above(middle) == (over_high % 2 == 0) else over_low
            else:
                over = roots_above(scaled, middle)
            if over >= rank:
                low, over_low = middle, over
            else:
                high, over_high = middle, over
        found.append(high)
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a linear system in fixed-point numbers, with the largest pivot of each column."""
    rows, n = np.column_stack([matrix, right]), len(matrix)
    for k in range(n):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        # An exact root leaves no last pivot; the smallest number stands for it.
        rows[k, k] = rows[k, k] or 1
        factor = (rows[k + 1 :, k] << WORK_BITS) // rows[k, k]
        rows[k + 1 :, k:] -= factor[:, None] * rows[k, k:] >> WORK_BITS
    out = np.zeros(n, object)
    for k in reversed(range(n)):
        out[k] = ((rows[k, n] << WORK_BITS) - int((rows[k, k + 1 : n] * out[k + 1 :]).sum())) // rows[k, k]
    return out


def _unit(vector: np.ndarray) -> np.ndarray:
    return (vector << WORK_BITS) // isqrt(int((vector * vector).sum()))


def components(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit eigenvector of the matrix for each root, as rows."""
    random, found = np.random.default_rng(1), []
    for root in roots:
        less = matrix << WORK_BITS
        less[np.diag_indices(len(matrix))] -= root << WORK_BITS - ROOT_BITS
        vector = random.integers(-(2**60), 2**60, len(matrix)).astype(object) << WORK_BITS - 60
        for turn in range(ITERATIONS + 1):
            vector = _unit(_solve(less, vector)) if turn else vector
            for known in found:
                vector = vector - (known * (int((vector * known).sum()) >> WORK_BITS) >> WORK_BITS)
        found.append(_unit(vector))
    return np.array([[x / (1 << WORK_BITS) for x in vector] for vector in found]).reshape(-1, len(matrix))


@dataclass
class Whitening:
    """What is needed to whiten a vector: the fit list's size and sums, and the components with their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: list[float]
    explained: list[float]


def _points(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _moments(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Number, sums and sums of products of a partition's vectors."""
    upper, total = np.triu_indices(width), None
    for batch in batches:
        x = _points(batch.column("x"), width)
        largest = int(np.abs(x.astype(float)).max())
        exact = x.astype(float if len(x) * largest**2 < 2**53 else object)
        part = np.array([len(x), *map(int, exact.sum(axis=0)), *map(int, (exact.T @ exact)[upper])], object)
        total = part if total is None else total + part
    if total is not None:
        yield pa.record_batch({"moments": pa.array([[Decimal(m) for m in total]], pa.list_(pa.decimal128(38, 0)))})


def fit_whitening(vectors: DataFrame, most: int = 4) -> Whitening | None:
    """Fit up to ``most`` components on the vectors of whole numbers in ``x``, all of one length.

    Components without variance are left out, so equal vectors give none.  An empty table gives no fit.
    """
    first = vectors.first()
    if first is None:
        return None
    width = len(first.x)
    parts = vectors.select("x").mapInArrow(lambda batches: _moments(batches, width), "moments array<decimal(38,0)>")
    summed = parts.select(F.posexplode("moments")).groupBy("pos").agg(F.sum("col")).collect()
    n, *moments = (int(value) for _, value in sorted(summed))
    sums = np.array(moments[:width], object)
    products = np.zeros((width, width), object)
    upper = np.triu_indices(width)
    products[upper] = moments[width:]
    products.T[upper] = moments[width:]
    scatter = n * products - np.outer(sums, sums)
    trace = int(scatter.trace())
    roots = largest_roots(polynomial(vectors.sparkSession, scatter), most) if trace else []
    return Whitening(
        n, sums, components(scatter, roots), [r / (n * n << ROOT_BITS) for r in roots], [r / (trace << ROOT_BITS) for r in roots],
    )


def _whiten(batches: Iterator[pa.RecordBatch], fit: Whitening) -> Iterator[pa.RecordBatch]:
    width, turned = len(fit.sums), fit.components.T / np.sqrt(fit.variances)
    k = len(fit.variances)
    for batch in batches:
        x = _points(batch.column("x"), width)
        largest = fit.n * int(np.abs(x.astype(float)).max(initial=0)) + max(map(abs, fit.sums))
        kind = np.int64 if width * largest**2 < 2**63 else object
        away = fit.n * x.astype(kind) - fit.sums.astype(kind)
        deviation = [Decimal(int(d)) for d in (away * away).sum(axis=1)]
        white = (away / fit.n).astype(float) @ turned
        yield pa.record_batch([
            *(batch.column(c) for c in batch.schema.names if c != "x"), pa.array(deviation, pa.decimal128(38, 0)),
            pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * k, white.ravel()),
        ], [*(c for c in batch.schema.names if c != "x"), "deviation", "whitened"])


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (a number for each component) of each row.

    ``deviation`` is the squared distance to the mean of the fit list, times its size squared.
    """
    return vectors.select("vec_id", "x").mapInArrow(
        lambda batches: _whiten(batches, fit), "vec_id long, deviation decimal(38,0), whitened array<double>",
    )


def identity_error(white: DataFrame, size: int) -> float:
    """The largest difference between the covariance of whitened vectors and the identity."""
    one = lambda k: F.col("whitened")[k]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    row = white.agg(*(F.covar_pop(one(i), one(j)) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(row, pairs))


def whole_components(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``x``: components times ``scale``, rounded down.

    Vectors that are null, empty or hold a null or non-finite component are left out.
    Shorter vectors are filled up with zeros to the length of the longest.
    """
    usable = "size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('inf'))"
    rows = embeddings.where(usable).select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("x"))
    shortest, longest = rows.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest == longest:
        return rows
    return rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("x"))))


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """All embeddings along their four strongest components, scaled to unit variance.

    The fit counts equal vectors once.  A deviation beyond a long is null.
    """
    rows = whole_components(spark.read.parquet(f"{source}/embeddings.parquet"))
    distinct = rows.select("x").distinct().checkpoint()
    fit = fit_whitening(distinct)
    if fit is None or not fit.variances:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = identity_error(whiten(distinct.withColumn("vec_id", F.lit(0).cast("long")), fit), len(fit.variances))
    explained = F.array(*map(F.lit, fit.explained))
    return whiten(rows, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
