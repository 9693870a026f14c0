"""Exact search for the largest inner products with ball trees.

Candidates are dealt into shards of bounded size and queries into blocks. Each
pair of shard and block is one task: it builds a ball tree over the shard and
descends it for the whole block, the child with the larger upper bound first,
and skips a ball for each query whose k-th score so far the ball cannot reach.
The k-th scores that the first shard gives are shared with all others, so these
prune from the start.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_ROWS = 2048
LEAF_ROWS = 128
FOUND = "query_id long, vec_id long, score long"


@dataclass
class Ball:
    center: np.ndarray
    radius: float
    rows: np.ndarray | None
    children: tuple[Ball, ...] = ()


def build(points: np.ndarray, rows: np.ndarray) -> Ball:
    """Halve the rows along the line between two far points until a ball is a leaf."""
    own = points[rows]
    center = own.mean(axis=0)
    distance = np.linalg.norm(own - center, axis=1)
    if len(rows) <= LEAF_ROWS or not distance.any():
        return Ball(center, distance.max(), rows)
    one = own[distance.argmax()]
    other = own[np.linalg.norm(own - one, axis=1).argmax()]
    order = np.argsort(own @ (other - one), kind="stable")
    half = len(rows) // 2
    return Ball(center, distance.max(), None, (build(points, rows[order[:half]]), build(points, rows[order[half:]])))


class Search:
    """The best ``k`` candidates of each query so far; ties go to the smaller id."""

    def __init__(self, queries, query_ids, floor, points, ids, k):
        self.queries, self.query_ids, self.points, self.ids, self.k = queries, query_ids, points, ids, k
        self.length = np.linalg.norm(queries, axis=1)
        self.floor = floor
        self.score = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(self, ball: Ball, active: np.ndarray) -> np.ndarray:
        return self.queries[active] @ ball.center + self.length[active] * ball.radius

    def visit(self, ball: Ball, active: np.ndarray) -> None:
        least = np.maximum(self.floor[active], self.score[active, -1])
        # Scores are whole numbers, so half a unit covers the rounding of bounds.
        active = active[self.bound(ball, active) + 0.5 >= least]
        if not len(active):
            return
        if ball.rows is None:
            for child in sorted(ball.children, key=lambda b: -self.bound(b, active).mean()):
                self.visit(child, active)
            return
        ids = np.broadcast_to(self.ids[ball.rows], (len(active), len(ball.rows)))
        score = self.queries[active] @ self.points[ball.rows].T
        score[ids == self.query_ids[active, None]] = -np.inf
        score = np.concatenate([self.score[active], score], axis=1)
        ids = np.concatenate([self.found[active], ids], axis=1)
        best = np.lexsort((ids, -score), axis=1)[:, : self.k]
        self.score[active] = np.take_along_axis(score, best, axis=1)
        self.found[active] = np.take_along_axis(ids, best, axis=1)


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    flat = table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


def _search(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The best candidates of one shard for one block of queries."""
    if not queries.num_rows or not candidates.num_rows:
        none = pa.array([], pa.int64())
        return pa.table({"query_id": none, "vec_id": none, "score": none})
    query_ids, points = queries["query_id"].to_numpy(), _matrix(candidates, "vector")
    floor = queries["floor"].to_numpy(zero_copy_only=False).astype(np.float64)
    floor = np.where(np.isnan(floor), -np.inf, floor)
    search = Search(_matrix(queries, "query"), query_ids, floor, points, candidates["vec_id"].to_numpy(), k)
    search.visit(build(points, np.arange(len(points))), np.arange(len(query_ids)))
    row, rank = np.nonzero(np.isfinite(search.score) & (search.score >= floor[:, None]))
    return pa.table({
        "query_id": query_ids[row], "vec_id": search.found[row, rank],
        "score": search.score[row, rank].astype(np.int64),
    })


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: components times ``scale``, rounded down; incomplete vectors are left out."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = "embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('inf'))"
    return vectors.where("vec_id is not null").where(usable).groupBy("vec_id").agg(F.min(whole).alias("vector"))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` candidates with the largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``vector`` (whole numbers as doubles), ids
    once each.  A query is no candidate of its own, ties go to the smaller id,
    and a query with fewer candidates of its length gets them all.  Scores are
    exact below 2**53.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    deal = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    dealt = vectors.select("vec_id", "vector", deal(shards, 1).alias("shard"), F.size("vector").alias("size"))
    asked = queries.select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), deal(blocks, 2).alias("block"),
        F.size("vector").alias("size"),
    )
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(asked: DataFrame, dealt: DataFrame, shards) -> DataFrame:
        keys = ("size", "shard", "block")
        return (
            asked.withColumn("shard", shards).groupBy(*keys)
            .cogroup(dealt.withColumn("block", every(blocks)).groupBy(*keys))
            .applyInArrow(lambda left, right: _search(left, right, k), FOUND)
        )

    first = search(asked.withColumn("floor", F.lit(None).cast("long")), dealt.where("shard = 0"), F.lit(0))
    shared = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    asked = asked.join(shared, "query_id", "left")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = search(asked, dealt, every(shards)).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{source}/embeddings.parquet"), 256)
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
