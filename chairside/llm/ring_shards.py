"""Sharding on a consistent-hash ring with bounded loads.

Every shard owns many points of a hash ring, and a document goes to the first
point clockwise from its own place.  A shard takes no more than its capacity;
what exceeds it continues clockwise to the next shard with room.  Balance is
therefore guaranteed, and most documents stay where they are when shards come
or go.

The ring has a fixed number of cells.  Spark counts the documents of each cell
and the overflow is settled on those counts, a table whose size does not depend
on the data.  Each document then only needs its rank within its cell.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 40
POINTS = 128
CELL_BITS = 16


def _ring(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each point, clockwise, and the shard that owns it."""
    owned = sorted(
        (int.from_bytes(blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()), shard)
        for shard in range(shards) for point in range(points)
    )
    return np.array([place >> (64 - CELL_BITS) for place, _ in owned]), np.array([shard for _, shard in owned])


def settle(counts: dict[int, int], shards: int, points: int = POINTS, slack: float = 0.0) -> list[tuple]:
    """Which ranks of each cell go to which shard: ``(cell, first, last, shard, slot of the first)``."""
    total = sum(counts.values())
    if slack:
        room = np.full(shards, int(np.ceil(total / shards * (1 + slack))))
    else:
        room = total // shards + (np.arange(shards) < total % shards)
    places, owners = _ring(shards, points)
    open_points = room[owners] > 0
    places, owners = places[open_points], owners[open_points]
    taken, runs = np.zeros(shards, np.int64), []
    for cell, waiting in sorted(counts.items()):
        rank = 1
        while waiting:
            shard = owners[np.searchsorted(places, cell) % len(owners)]
            n = int(min(waiting, room[shard] - taken[shard]))
            runs.append((cell, rank, rank + n - 1, int(shard), int(taken[shard])))
            taken[shard] += n
            rank, waiting = rank + n, waiting - n
            if taken[shard] == room[shard]:
                places, owners = places[owners != shard], owners[owners != shard]
    return runs


def shard_rows(documents: DataFrame, shards: int = SHARDS, points: int = POINTS, slack: float = 0.0) -> DataFrame:
    """The rows of ``documents`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    No shard gets more than ``1 + slack`` times the mean number of rows; with
    no slack, counts differ by one at most.  The place on the ring comes from
    ``doc_id`` and ``text``, either of which may be null; rows that repeat both
    share a place and get neighbouring slots.  Columns already named ``shard``
    or ``slot`` are replaced.
    """
    spark = documents.sparkSession
    kept = [c for c in documents.columns if c not in ("shard", "slot")]
    placed = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.xxhash64("doc_id", "text").alias("place"),
    ).withColumn("cell", F.shiftrightunsigned("place", 64 - CELL_BITS).cast("int"))
    counts = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    runs = spark.createDataFrame(
        settle(counts, shards, points, slack), "cell int, first int, last int, shard int, base long",
    )
    by_place = Window.partitionBy("cell").orderBy("place", "row.doc_id")
    ranked = placed.withColumn("rank", F.row_number().over(by_place))
    # At most one run for each cell and one more for each shard that fills up.
    return (
        ranked.join(F.broadcast(runs), "cell").where("rank between first and last")
        .select("row.*", "shard", (F.col("base") + F.col("rank") - F.col("first")).alias("slot"))
    )


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Forty shards with equal numbers of documents, and what a shard's manifest lists of each."""
    raw = F.col("text").cast("binary")
    listed = spark.read.parquet(f"{source}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(raw), F.lit(0)).cast("long").alias("text_crc32"), F.xxhash64("text").alias("text"),
    )
    return shard_rows(listed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
