"""Nearest neighbours by cosine as a block matrix product of 8-bit vectors.

Candidates and queries are packed into blocks.  Each vector is scaled to length one
and rounded to 8-bit codes, and the length of what rounding took away is kept.  A tile
is the product of a block of queries and a block of candidates: it gives all cosines
of the two blocks, each with a bound on its error.  Pairs whose upper bound reaches
the k-th best score of their query so far are computed again from the original
vectors, and a heap for each query keeps the best.  No pair that belongs to the
result can be pruned, so the search finds all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.llm.text import bound_batches

BLOCK_BYTES = 4 << 20
STRIP = 1024
PAIR_BYTES = 32 << 20
#: So many products of 8-bit codes add up exactly in a 32-bit float.
EXACT_SUM = 1024
#: Covers the rounding of 32-bit floats in the bounds.
ROUNDING = 1e-5
PARTS = ("ids", "codes", "scale", "error", "vectors")
PACKED = "size int, block int, " + ", ".join(f"{part} binary" for part in PARTS)


@dataclass
class Block:
    """Vectors, and their codes: ``codes * scale`` is within ``error`` of the vector at length one."""

    ids: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Block:
        unit = vectors.astype(np.float64)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        scale = (np.abs(unit).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit / scale[:, None]).clip(-127, 127).astype(np.int8)
        error = np.linalg.norm(unit - codes * scale[:, None].astype(np.float64), axis=1)
        return cls(ids, codes, scale, error.astype(np.float32), vectors)

    @classmethod
    def read(cls, size: int, *parts: bytes) -> Block:
        ids, codes, scale, error, vectors = (np.frombuffer(p, t) for p, t in zip(parts, ("i8", "i1", "f4", "f4", "f4")))
        return cls(ids, codes.reshape(-1, size), scale, error, vectors.reshape(-1, size))


def _pack(rows: pa.Table) -> pa.Table:
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    block = Block.of(rows["vec_id"].to_numpy(), vectors)
    return pa.table({
        "size": pa.array([vectors.shape[1]], pa.int32()), "block": rows["block"][:1],
        **{part: pa.array([getattr(block, part).tobytes()], pa.binary()) for part in PARTS},
    })


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of two sets of codes."""
    return sum(
        left[:, at : at + EXACT_SUM].astype(np.float32) @ right[:, at : at + EXACT_SUM].astype(np.float32).T
        for at in range(0, left.shape[1], EXACT_SUM)
    )


def _cosines(queries: Block, candidates: Block, row: np.ndarray, col: np.ndarray) -> np.ndarray:
    """The cosines of the listed pairs in double precision, from the original vectors."""
    out, step = np.empty(len(row)), max(1, PAIR_BYTES // (8 * queries.vectors.shape[1]))
    for at in range(0, len(row), step):
        a = queries.vectors[row[at : at + step]].astype(np.float64)
        b = candidates.vectors[col[at : at + step]].astype(np.float64)
        out[at : at + step] = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    return out


def search_tile(queries: Block, candidates: Block, k: int) -> list[list[tuple[float, int]]]:
    """For each query the ``k`` nearest candidates of the block as ``(score, -id)``; ties go to the smaller id."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    floor = np.full(len(heaps), -np.inf)
    for at in range(0, len(candidates.ids), STRIP):
        strip = slice(at, at + STRIP)
        near = _products(queries.codes, candidates.codes[strip]) * queries.scale[:, None] * candidates.scale[strip]
        error = queries.error[:, None] * (1 + candidates.error[strip]) + candidates.error[strip] + np.float32(ROUNDING)
        near[queries.ids[:, None] == candidates.ids[strip]] = -np.inf
        least = floor
        if near.shape[1] >= k:
            least = np.maximum(floor, np.partition(near - error, -k, axis=1)[:, -k])
        row, col = np.nonzero((near + error >= least[:, None]) & (near > -np.inf))
        score, ids = _cosines(queries, candidates, row, col + at), candidates.ids[col + at]
        order = np.lexsort((ids, -score, row))
        row, score, ids = row[order], score[order], ids[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        for r, s, i in zip(row[first].tolist(), score[first].tolist(), ids[first].tolist()):
            heap = heaps[r]
            (heappush if len(heap) < k else heappushpop)(heap, (s, -i))
            if len(heap) == k:
                floor[r] = heap[0][0]
    return heaps


def _tiles(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            size, *parts = (column[row].as_py() for column in batch.columns)
            queries, candidates = Block.read(size, *parts[: len(PARTS)]), Block.read(size, *parts[len(PARTS) :])
            found = [(q, -i, s) for q, heap in zip(queries.ids.tolist(), search_tile(queries, candidates, k)) for s, i in heap]
            if found:
                yield pa.record_batch([pa.array(column) for column in zip(*found)], ["query_id", "vec_id", "score"])


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of all rows whose vector has a direction.

    Left out are null ids, and vectors that are null, empty or zero or hold a null or
    non-finite component.  If an id repeats, the smallest of its vectors counts.
    """
    usable = "size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < float('inf')) and exists(embedding, x -> x != 0)"
    rows = embeddings.where("vec_id is not null").where(usable)
    return rows.groupBy("vec_id").agg(F.min(F.col("embedding").cast("array<float>")).alias("vector"))


def nearest_cosines(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query its ``k`` nearest candidates by cosine: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables are of the form that ``usable_vectors`` gives.  A query is no candidate of
    its own, ties go to the smaller id, and only vectors of equal length are compared, so
    a query with fewer than ``k`` such candidates gets them all.  Of equal vectors only
    those with the ``k + 1`` smallest ids can be in a result, so the others are left out
    beforehand, and a vector that fills a large part of the table costs no more than others.
    """
    bound_batches(vectors.sparkSession)
    copies = Window.partitionBy("vector").orderBy("vec_id")
    candidates = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "vector")

    def packed(table: DataFrame) -> tuple[DataFrame, int]:
        size = F.size("vector")
        blocks = -(-(table.agg(F.sum(size * 5)).first()[0] or 1) // BLOCK_BYTES)
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        dealt = table.select("vec_id", "vector", size.alias("size"), block.alias("block"))
        return dealt.groupBy("size", "block").applyInArrow(_pack, PACKED), blocks

    # Queries are the smaller side, so their blocks travel to those of the candidates.
    (asked, _), (given, blocks) = packed(queries), packed(candidates)
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tiles = asked.alias("q").join(given.alias("c"), ["size", "block"]).select(
        "size", *(F.col(f"{side}.{part}").alias(f"{side}_{part}") for side in "qc" for part in PARTS),
    )
    found = tiles.mapInArrow(lambda batches: _tiles(batches, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_by_cosine(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = usable_vectors(spark.read.parquet(f"{source}/embeddings.parquet")).checkpoint()
    return nearest_cosines(vectors, vectors.where("vec_id % 50 = 0"))
