"""Removal of passages that an earlier document already holds.

A window is a fixed number of consecutive words of one document, known by its
Rabin-Karp hash.  Spark counts the hashes; each window whose words also start
earlier (in a document with a smaller id, or before it in the same document)
is removed, and overlapping removed windows merge into maximal intervals.

Three passes keep the shuffles far below one row per word:

1. Each window names an anchor, the smallest ten-word hash in it. Spark counts
   anchors, a sixth as many as words.  A window with an anchor that occurs
   once cannot repeat.
2. Windows with a repeated anchor are shuffled by their own hash, which spreads
   the many different windows around a common passage, and ranked by place. Copies
   within one batch of texts are settled before the shuffle, so a passage that a
   third of all documents share brings one row a window for each batch, not for
   each document; settled neighbours share a row.
3. The removed windows of a document meet its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.llm import text as tx

WINDOW = 20
GRAM = 10
FILTER_BITS = 27


def _count_anchors(batches: Iterator[pa.RecordBatch], window: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text", 8 << 20):
        words = tx.words(batch.column("text"), tx.NOT_SPACE)
        _, at, anchor = tx.anchors(words.code, words.first, window, gram)
        new = np.ones(len(at), bool)
        new[1:] = np.diff(at) != 0
        value, n = np.unique(anchor[new], return_counts=True)
        yield pa.record_batch({"anchor": value.view(np.int64), "more": n > 1})


def _open_windows(
    batches: Iterator[pa.RecordBatch], window: int, gram: int, repeated,
) -> Iterator[pa.RecordBatch]:
    """A row for each window to compare, with its hash, and one for each run of ``settled`` windows known to repeat."""
    for batch in tx.slices(batches, "text", 8 << 20):
        words = tx.words(batch.column("text"), tx.NOT_SPACE)
        start, at, anchor = tx.anchors(words.code, words.first, window, gram)
        may = tx.marked(repeated.value, anchor)
        start, at, anchor = start[may], at[may], anchor[may]
        if not len(start):
            continue
        whole = tx.window_hashes(words.code, window, 7)[start]
        row = np.searchsorted(words.first, start, "right") - 1
        place = start - words.first[row]
        doc = batch.column("doc").to_numpy()[row]
        order = np.lexsort((place, doc, whole))
        head = np.ones(len(order), bool)
        head[1:] = np.diff(whole[order]) != 0
        leader = order[np.flatnonzero(head)][np.cumsum(head) - 1]
        later = np.empty(len(order), bool)
        later[order] = (doc[order] != doc[leader]) | (place[order] != place[leader])
        new = ~later
        new[0] = True
        new[1:] |= (np.diff(start) != 1) | (np.diff(row) != 0) | ~later[:-1]
        run = np.flatnonzero(new)
        settled = np.where(later[run], np.diff(np.append(run, len(start))), 0)
        key = np.where(later[run], tx.mix(doc[run].view(np.uint64) + place[run].astype(np.uint64)), whole[run])
        yield pa.record_batch({
            "hash": key.view(np.int64), "doc": doc[run], "sum": batch.column("sum").to_numpy()[row[run]],
            "place": place[run].astype(np.int32), "settled": settled.astype(np.int32),
        })


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each text without the words that its removed windows cover, and the intervals they merge into."""
    spans_of = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    for batch in tx.slices(batches, "text"):
        kept, n_words, n_removed, spans = [], [], [], []
        data, at = tx.utf8(batch.column("text"))
        raw = data.tobytes()
        for lo, hi, runs in zip(at[:-1].tolist(), at[1:].tolist(), batch.column("runs")):
            parts = raw[lo:hi].split()
            edge = np.zeros(len(parts) + 1, np.int32)
            if runs.is_valid and len(runs.values):
                begin = runs.values.field("place").to_numpy()
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + runs.values.field("n").to_numpy() - 1 + window, -1)
            out = np.cumsum(edge[:-1]) > 0
            turn = np.flatnonzero(np.diff(np.concatenate([[False], out, [False]]))).tolist()
            spans.append([{"first": a, "last": b - 1} for a, b in zip(turn[::2], turn[1::2])])
            kept.append(b" ".join(compress(parts, (~out).tolist()) if turn else parts))
            n_words.append(len(parts))
            n_removed.append(int(out.sum()))
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            "spans": pa.array(spans, spans_of),
        })


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document's text without the passages of ``window`` or more words that start earlier elsewhere.

    Returns, for each row of ``documents``, ``doc_id``, ``kept`` (the words
    left, joined by single spaces), ``n_words``, ``n_removed`` and ``spans``
    (first and last word of each maximal removed interval).  Words are split
    at ASCII white space.  A null or empty text, or one shorter than a window,
    loses nothing.  Rows that repeat both id and text are one document; a null
    id comes before all others.  Other columns are ignored.
    """
    spark = documents.sparkSession
    tx.bound_batches(spark)
    gram = min(GRAM, window)
    keyed = tx.keyed(documents)
    repeated = (
        keyed.select("text")
        .mapInArrow(lambda batches: _count_anchors(batches, window, gram), "anchor long, more boolean")
        .groupBy("anchor").agg(F.count("*").alias("n"), F.max("more").alias("more"))
        .where("n > 1 or more")
    )
    marks = tx.bitmap(repeated, "anchor", FILTER_BITS)
    runs = keyed.mapInArrow(
        lambda batches: _open_windows(batches, window, gram, marks),
        "hash long, doc long, sum int, place int, settled int",
    )
    removed = (
        runs.withColumn("rank", F.rank().over(Window.partitionBy("hash").orderBy("doc", "place")))
        .where("settled > 0 or rank > 1")
        .groupBy("doc", "sum").agg(F.collect_list(F.struct("place", F.greatest("settled", F.lit(1)).alias("n"))).alias("runs"))
    )
    return keyed.join(removed, ["doc", "sum"], "left").select(tx.doc_id(), "text", "runs").mapInArrow(
        lambda batches: _cut(batches, window),
        "doc_id long, kept string, n_words long, n_removed long, spans array<struct<first: int, last: int>>",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """The words that each document keeps once repeated passages of 20 words are removed, as a digest."""
    cut = remove_repeated_passages(spark.read.parquet(f"{source}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "spans")
