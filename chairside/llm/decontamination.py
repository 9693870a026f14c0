"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of ten words, and a document is hit where
one of them occurs in it word for word.  A window can only occur where all of
its shingles do, so it suffices to look for one: the rarest in the documents.

1. Shingles of benchmark items are counted over all documents.
2. Each window keeps its rarest shingle as its necessary prefix.
3. Documents are joined on these shingles alone.  The shingle's place says where
   the window would start; starts outside the document are dropped, and all words
   of the window are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm import text as tx

WINDOW = 10
SHINGLE = 3
FILTER_BITS = 24
WINDOWS = "item string, words array<long>, shingles array<long>"
FOUND = "array<struct<shingle: long, place: int, before: int, around: array<long>>>"


def _ranges(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each start on, ``length`` of each, and where each range begins."""
    edge = np.concatenate([[0], np.cumsum(length)])
    return np.arange(edge[-1]) + np.repeat(start - edge[:-1], length), edge.astype(np.int32)


def _windows(batches: Iterator[pa.RecordBatch], window: int, shingle: int) -> Iterator[pa.RecordBatch]:
    """The word codes and shingle hashes of each item's windows; a short item is one window."""
    for batch in tx.slices(batches, "text"):
        words = tx.words(batch.column("text"), tx.ALPHANUMERIC, lower=True)
        for item, lo, hi in zip(batch.column("item").to_pylist(), words.first[:-1], words.first[1:]):
            size = int(min(window, hi - lo))
            if not size:
                continue
            code = words.code[lo:hi]
            hashes = tx.window_hashes(code, min(shingle, size)).view(np.int64)
            n, each = len(code) - size + 1, size - min(shingle, size) + 1
            take, edge = _ranges(np.arange(n), np.full(n, size))
            pick, rim = _ranges(np.arange(n), np.full(n, each))
            yield pa.record_batch({
                "item": pa.array([item] * n, pa.string()),
                "words": pa.ListArray.from_arrays(edge, code[take].view(np.int64)),
                "shingles": pa.ListArray.from_arrays(rim, hashes[pick]),
            })


def _marked_shingles(words: tx.Words, sizes: list[int], marks) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the shingles that the bitmap marks."""
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for size in sizes:
        value = tx.window_hashes(words.code, size)
        place = np.flatnonzero(tx.within_rows(words.first, size) & tx.marked(marks.value, value))
        hashes.append(value[place])
        places.append(place)
    return np.concatenate(hashes), np.concatenate(places)


def _count(batches: Iterator[pa.RecordBatch], sizes: list[int], marks) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text"):
        words = tx.words(batch.column("text"), tx.ALPHANUMERIC, lower=True)
        value, n = np.unique(_marked_shingles(words, sizes, marks)[0], return_counts=True)
        yield pa.record_batch({"shingle": value.view(np.int64), "n": n})


def _scan(batches: Iterator[pa.RecordBatch], sizes: list[int], window: int, marks) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, and its marked shingles with the words around them."""
    for batch in tx.slices(batches, "text"):
        words = tx.words(batch.column("text"), tx.ALPHANUMERIC, lower=True)
        shingle, place = _marked_shingles(words, sizes, marks)
        order = np.argsort(place, kind="stable")
        shingle, place = shingle[order], place[order]
        row = np.searchsorted(words.first, place, "right") - 1
        lo = np.maximum(place - window + 1, words.first[row])
        take, edge = _ranges(lo, np.minimum(place + window, words.first[row + 1]) - lo)
        found = pa.StructArray.from_arrays([
            pa.array(shingle.view(np.int64)), pa.array((place - words.first[row]).astype(np.int32)),
            pa.array((place - lo).astype(np.int32)), pa.ListArray.from_arrays(edge, words.code[take].view(np.int64)),
        ], ["shingle", "place", "before", "around"])
        at = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.record_batch({
            "doc": batch.column("doc"), "sum": batch.column("sum"), "n_words": words.counts(),
            "found": pa.ListArray.from_arrays(at, found),
        })


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where benchmark items occur in documents: ``doc_id``, ``n_words``, ``spans``, ``items``.

    ``spans`` are the word ranges (start, stop) that windows of ``window`` item
    words cover, one for each occurrence, and ``items`` the sorted ids (as
    strings) of the items they come from.  Words are letters and digits, A to Z
    in lower case, and all of non-ASCII text.  An item of fewer words than a
    window must occur whole; items and documents without words (or null) match
    nothing.  Rows that repeat an id and text are found alike.  An item without
    an id marks words but is not listed.  Other columns are ignored.
    """
    tx.bound_batches(documents.sparkSession)
    keyed = tx.keyed(documents)
    windows = (
        benchmark.select(F.col("item_id").cast("string").alias("item"), "text").distinct()
        .mapInArrow(lambda batches: _windows(batches, window, SHINGLE), WINDOWS).checkpoint()
    )
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()]
    possible = tx.bitmap(windows.select(F.explode("shingles").alias("shingle")), "shingle", FILTER_BITS)
    counts = (
        keyed.select("text").mapInArrow(lambda batches: _count(batches, sizes, possible), "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n"))
    )
    prefixes = (
        windows.select("words", F.posexplode("shingles").alias("offset", "shingle")).distinct().join(counts, "shingle")
        .groupBy("words").agg(F.min_by(F.struct("shingle", "offset"), F.struct("n", "shingle", "offset")).alias("rarest"))
        .select("words", "rarest.*").checkpoint()
    )
    marks = tx.bitmap(prefixes, "shingle", FILTER_BITS)
    scanned = keyed.mapInArrow(
        lambda batches: _scan(batches, sizes, window, marks), f"doc long, sum int, n_words long, found {FOUND}",
    ).checkpoint()
    start, size = F.col("place") - F.col("offset"), F.size("words")
    hits = (
        scanned.select("doc", "sum", "n_words", F.inline("found")).join(prefixes, "shingle")
        .where((start >= 0) & (start + size <= F.col("n_words")))
        .where(F.slice("around", F.greatest(F.col("before") - F.col("offset"), F.lit(0)) + 1, size) == F.col("words"))
        .select("doc", "sum", "words", F.struct(start.alias("start"), (start + size).alias("stop")).alias("span"))
        .join(windows.select("words", "item").distinct(), "words")
        .groupBy("doc", "sum").agg(F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    )
    return scanned.select("doc", "sum", "n_words").join(hits, ["doc", "sum"], "left").select(
        tx.doc_id(), "n_words", F.coalesce("spans", F.expr("array()").cast("array<struct<start: int, stop: int>>")).alias("spans"),
        F.coalesce("items", F.expr("array()").cast("array<string>")).alias("items"),
    )


def covered(spans: str = "spans"):
    """The number of words that sorted, possibly overlapping spans cover."""
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["stop"], span["stop"]).alias("stop"),
            (done["n"] + F.greatest(span["stop"] - F.greatest(span["start"], done["stop"]), F.lit(0))).alias("n"),
        ),
        lambda done: done["n"],
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document stems from benchmark items, and from which."""
    hits = benchmark_hits(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))
    return hits.withColumn("n_hit", covered()).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
