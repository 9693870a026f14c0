"""Exact k-means on whole-number vectors with norm-of-sum bounds.

A vector keeps its distances to all centroids as of the round in which they were last
computed.  Since then centroid j has moved by the length of its total displacement, so
the distance to it has changed by no more than that, however it wandered in between.
Only where these bounds leave it open which centroid is nearest are all distances
computed again.  The centroids of all past rounds are kept for this; they are few.

The vectors are placed once.  Each round reads them where they are, joins what is known
of each (its cluster and distances), and writes only that anew.  Sums over clusters are
kept up to date from the vectors that changed cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.vector_search import whole_vectors

KNOWN = "vec_id long, cluster int, round int, distances array<double>"
#: Bounds must differ by more than the rounding of distances.
MARGIN = 1e-9


def squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distances of whole-number vectors to all centroids."""
    largest = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0))
    if 4 * largest * largest * points.shape[1] >= 2**53:
        points, centroids = (np.array([[int(x) for x in row] for row in rows], object) for rows in (points, centroids))
    return (points * points).sum(axis=1)[:, None] - 2 * (points @ centroids.T) + (centroids * centroids).sum(axis=1)


def settled(cluster: np.ndarray, distances: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Whether each vector is still nearest to its own centroid, whatever way the centroids took."""
    row = np.arange(len(cluster))
    own = distances[row, cluster] + moved[row, cluster]
    others = distances - moved
    others[row, cluster] = np.inf
    return own * (1 + MARGIN) < others.min(axis=1) * (1 - MARGIN)


def _assign(batches: Iterator[pa.RecordBatch], history: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Bring clusters up to date; the last row holds what the sums over clusters gain by it."""
    now, (k, size) = len(history) - 1, history[0].shape
    moved = np.linalg.norm(history - history[-1], axis=2)
    gains = np.zeros((k, size + 1), object)
    for batch in batches:
        points = batch.column("vector").flatten().to_numpy().reshape(-1, size)
        before = batch.column("cluster").fill_null(-1).to_numpy().copy()
        seen = batch.column("round").fill_null(-1).to_numpy().copy()
        distances = np.zeros((len(points), k))
        known = np.flatnonzero(seen >= 0)
        distances[known] = batch.column("distances").flatten().to_numpy().reshape(-1, k)
        open_ = np.ones(len(points), bool)
        open_[known] = ~settled(before[known], distances[known], moved[seen[known]])
        cluster = before.copy()
        if open_.any():
            exact = squares(points[open_], history[-1])
            cluster[open_], distances[open_], seen[open_] = exact.argmin(axis=1), np.sqrt(exact.astype(float)), now
        for change in np.flatnonzero(np.bincount(cluster[cluster != before], minlength=k)):
            came = points[(cluster == change) & (before != change)]
            gains[change] += [len(came), *map(int, came.sum(axis=0))]
        for change in np.unique(before[(cluster != before) & (before >= 0)]):
            left = points[(before == change) & (cluster != change)]
            gains[change] -= [len(left), *map(int, left.sum(axis=0))]
        yield pa.record_batch({
            "vec_id": batch.column("vec_id"), "cluster": cluster.astype(np.int32), "round": seen.astype(np.int32),
            "distances": pa.ListArray.from_arrays(np.arange(len(points) + 1, dtype=np.int32) * k, distances.ravel()),
            "gains": pa.nulls(len(points), pa.list_(pa.int64())),
        })
    if gains.any():
        yield pa.record_batch({
            "vec_id": pa.nulls(1, pa.int64()), "cluster": pa.nulls(1, pa.int32()), "round": pa.nulls(1, pa.int32()),
            "distances": pa.nulls(1, pa.list_(pa.float64())), "gains": pa.array([gains.ravel().tolist()], pa.list_(pa.int64())),
        })


def _measure(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = batch.column("vector").flatten().to_numpy().reshape(-1, centroids.shape[1])
        cluster = batch.column("cluster").to_numpy()
        distance = np.zeros(len(points), np.int64)
        for k in np.unique(cluster):
            distance[cluster == k] = squares(points[cluster == k], centroids[k : k + 1])[:, 0].astype(np.int64)
        yield pa.record_batch({"vec_id": batch.column("vec_id"), "cluster": cluster, "distance": distance})


def _placed(vectors: DataFrame) -> DataFrame:
    """The vectors in a checkpoint that is partitioned and sorted for joins on ``vec_id``.

    Spark remembers how a checkpoint is partitioned only if its plan was not adaptive.
    """
    conf, adaptive = vectors.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(adaptive)
    conf.set(adaptive, "false")
    try:
        return vectors.repartition(int(conf.get("spark.sql.shuffle.partitions")), "vec_id").sortWithinPartitions("vec_id").checkpoint()
    finally:
        conf.set(adaptive, before)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of each vector, and the centroids.

    ``vectors`` holds each ``vec_id`` once, with a ``vector`` of whole numbers as doubles, all of
    one length.  The centroids start as the vectors whose hashed ids are smallest, and are
    rounded down after each round; one without vectors stays where it is.  Ties go to the
    smaller cluster number.  Fewer vectors than clusters make fewer clusters, and an
    empty table makes none.  Squared distances must fit a long.
    """
    spark = vectors.sparkSession
    placed = _placed(vectors.select("vec_id", "vector"))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = [row.vector for row in placed.orderBy(name).limit(clusters).collect()]
    if not first:
        return placed.selectExpr("vec_id", "0 as cluster", "0L as distance"), []
    history = np.array([first])
    sums = np.zeros((len(first), history.shape[2] + 1), object)
    known = spark.createDataFrame([], KNOWN)
    while True:
        shared = history.copy()
        state = placed.join(known, "vec_id", "left").mapInArrow(lambda batches: _assign(batches, shared), f"{KNOWN}, gains array<long>").checkpoint()
        known = state.where("gains is null").drop("gains")
        gains = state.where("gains is not null").select(F.posexplode("gains")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")))
        gained = gains.collect()
        if len(history) > rounds or not gained:
            break
        for place, gain in gained:
            sums[divmod(place, sums.shape[1])] += int(gain)
        history = np.append(history, [[
            [float(total // n) for total in totals] if n else last for (n, *totals), last in zip(sums, history[-1])
        ]], axis=0)
    final = history[-1]
    measured = placed.join(known.select("vec_id", "cluster"), "vec_id").mapInArrow(
        lambda batches: _measure(batches, final), "vec_id long, cluster int, distance long",
    )
    return measured, final.astype(np.int64).tolist()


def embedding_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Eight clusters of the embeddings with 64 components, in units of 1/1024, and how tight each is."""
    vectors = whole_vectors(spark.read.parquet(f"{source}/embeddings.parquet").where("size(embedding) = 64"), 1024)
    found, centroids = cluster_vectors(vectors)
    found = found.checkpoint()
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [
        (k, sums.get(k), sum(sums.values()), sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for k, centroid in enumerate(centroids)
    ]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row a cluster.
    return found.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256",
    )
