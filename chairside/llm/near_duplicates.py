"""Groups of near-duplicate documents by MinHash and sequential Bayesian tests.

Documents are sets of word shingles, and two documents are linked when the
Jaccard similarity of their sets reaches a threshold.

1. Documents with equal sets are one class; only its first document goes on.
2. A signature of 128 minimum hashes is cut into bands. Classes that agree on
   a whole band meet in a bucket.
3. A pair is compared batch by batch on a sketch of the signature. After each
   batch it is dropped if, given the agreements so far, the probability that
   it reaches the threshold is below the chosen miss probability.
4. The survivors are compared on their full sets.

A large bucket is never paired with itself.  First, each member meets the
bucket's hub, the member that shares most buckets with others (a copy with few
edits).  What this leaves unconnected meets seven more hubs.  In buckets with more
members than that, those still outside the largest part then meet the members of
all other parts, so no link that could join two groups is left out.  These are
many pairs of similar texts, so they are compared in blocks, on 2048 hashes, which
tell a similarity just below the threshold from one above it.

Texts that share boilerplate fill buckets too, though few of them are near duplicates.
Two sets that reach the threshold share one of their rarest shingles, in any order of
shingles that serves for all sets, if each looks at as many as it could lack and one more.  So a bucket's
members meet over such shingles instead, wherever that makes fewer pairs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.llm import text as tx
from chairside.llm.graph import components, labels

HASHES = 128
BAND_ROWS = 4
SKETCH_BITS = 4
MISS = 1e-5
HUBS = 8
#: Bytes of text that a worker holds as arrays at a time; these take up to a hundred times as much.
SLICE = 1 << 18
FINE_HASHES = 2048
FINE_BATCH = 256
FINE_ROWS = 1000
BLOCK = 128
#: A shingle in more texts than this comes after all rarer ones.
COMMON = 8
FILTER_BITS = 25

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 2**31, FINE_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, FINE_HASHES, dtype=np.uint32)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of each lower-cased text, distinct and sorted, and where each row's begin.

    A text with fewer words than a shingle has one shingle, all its words.
    """
    words = tx.words(texts, tx.NOT_SPACE, lower=True)
    n = words.counts()
    values = [tx.window_hashes(words.code, width)[tx.within_rows(words.first, width)]]
    rows = [np.repeat(np.arange(len(n)), np.maximum(n - width + 1, 0))]
    for short in range(1, width):
        row = np.flatnonzero(n == short)
        if len(row):
            values.append(tx.window_hashes(words.code, short)[words.first[row]])
            rows.append(row)
    value, row = np.concatenate(values), np.concatenate(rows)
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (np.diff(value) != 0) | (np.diff(row) != 0)
    return value[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def _signatures(value: np.ndarray, first: np.ndarray, hashes: int = HASHES) -> np.ndarray:
    """The minimum of each hash function over each row's shingles; rows must not be empty."""
    folded = (value >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first) - 1, hashes), np.uint32)
    for k in range(hashes):
        out[:, k] = np.minimum.reduceat(folded * _FACTORS[k] + _SHIFTS[k], first[:-1])
    return out


def _sketches(signature: np.ndarray) -> np.ndarray:
    """Four mixed bits of each minimum hash, sixteen to a long."""
    bits = (tx.mix(signature.astype(np.uint64)) >> np.uint64(60)).reshape(len(signature), -1, 16)
    return (bits << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64)


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text", SLICE):
        value, first = shingles(batch.column("text"), width)
        size = np.diff(first)
        full = np.flatnonzero(size)
        bands = HASHES // BAND_ROWS
        keys, sketch = np.zeros((len(size), bands), np.uint64), np.zeros((len(size), HASHES // 16), np.uint64)
        one, two = np.zeros(len(size), np.uint64), np.zeros(len(size), np.uint64)
        if len(full):
            starts = np.append(first[full], first[-1])
            signature = _signatures(value, starts)
            sketch[full] = _sketches(signature)
            parts = signature.reshape(len(full), bands, BAND_ROWS).astype(np.uint64)
            for k in range(BAND_ROWS):
                keys[full] = tx.mix(keys[full] ^ parts[:, :, k], k)
            keys[full] = tx.mix(keys[full] + np.arange(bands, dtype=np.uint64))
            one[full] = np.add.reduceat(tx.mix(value, 1), starts[:-1])
            two[full] = np.add.reduceat(tx.mix(value, 2), starts[:-1])
        lists = lambda x: pa.FixedSizeListArray.from_arrays(x.view(np.int64).ravel(), x.shape[1]).cast(pa.list_(pa.int64()))
        yield pa.record_batch({
            "doc": batch.column("doc"), "size": size.astype(np.int64), "set_a": one.view(np.int64),
            "set_b": two.view(np.int64), "bands": lists(keys), "sketch": lists(sketch),
        })


@lru_cache
def _least_agreements(threshold: float, miss: float, hashes: int, batch: int, bits: int) -> tuple[int, ...]:
    """After each batch of compared hashes, the fewest agreements at which a pair stays.

    The posterior of the similarity (uniform before the first comparison) must
    leave at least ``miss`` for similarities from the threshold on.  Of each hash
    only some bits are compared, so others may agree by chance.
    """
    similarity = (np.arange(20_000) + 0.5) / 20_000
    agree = similarity + (1 - similarity) / 2**bits

    def stays(n: int, m: int) -> bool:
        density = m * np.log(agree) + (n - m) * np.log1p(-agree)
        density = np.exp(density - density.max())
        return bool(density[similarity >= threshold].sum() >= miss * density.sum())

    return tuple(
        bisect_left(range(n), True, key=lambda m: stays(n, m)) for n in range(batch, hashes + 1, batch)
    )


def _plausible(threshold: float, miss: float) -> Column:
    """Whether sizes and sketches of ``x`` and ``y`` allow the threshold, batch by batch."""
    fits = (F.least("x.size", "y.size") >= F.greatest("x.size", "y.size") * threshold)
    differing = F.lit(0)
    for k, least in enumerate(_least_agreements(threshold, miss, HASHES, 16, SKETCH_BITS)):
        apart = F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])
        apart = apart.bitwiseOR(F.shiftrightunsigned(apart, 2))
        apart = apart.bitwiseOR(F.shiftrightunsigned(apart, 1)).bitwiseAND(F.lit(0x1111111111111111))
        differing = differing + F.bit_count(apart)
        fits = fits & (differing <= 16 * (k + 1) - least)
    return fits


def _listed(batches: Iterator[pa.RecordBatch], marks: Broadcast) -> Iterator[pa.RecordBatch]:
    """The first two columns of rows whose hashed ``id`` a bitmap marks."""
    for batch in batches:
        yield batch.filter(pa.array(tx.marked(marks.value, batch.column("id").to_numpy().view(np.uint64)))).select([0, 1])


def _fine(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """One byte of each of many minimum hashes, for texts with shingles."""
    for batch in tx.slices(batches, "text", SLICE):
        value, first = shingles(batch.column("text"), width)
        full = np.flatnonzero(np.diff(first))
        starts = np.append(first[full], first[-1])
        for lo in range(0, len(full), FINE_ROWS):
            rows = full[lo : lo + FINE_ROWS]
            at = starts[lo : lo + len(rows) + 1]
            mixed = _signatures(value[at[0] : at[-1]], at - at[0], FINE_HASHES)
            mixed ^= mixed >> np.uint32(15)
            mixed *= np.uint32(0x9E3779B1)
            marks = (mixed >> np.uint32(24)).astype(np.uint8)
            yield pa.record_batch({"doc": batch.column("doc").take(pa.array(rows)), "marks": pa.array([m.tobytes() for m in marks], pa.binary())})


def _compare_blocks(batches: Iterator[pa.RecordBatch], least: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """The pairs between two blocks that stay after all batches of hashes."""
    for batch in batches:
        for main, *sides in zip(*(batch.column(c) for c in ("main", "xs", "ys"))):
            (doc, part, x), (to, other, y) = (
                (side.values.field("doc").to_numpy(), side.values.field("part").to_numpy(),
                 np.frombuffer(b"".join(side.values.field("marks").to_pylist()), np.uint8).reshape(-1, FINE_HASHES))
                for side in sides
            )
            i, j = np.nonzero(
                (part[:, None] != other) & ((other == main.as_py()) | (doc[:, None] < to))
            )
            agreed = np.zeros(len(i), np.int64)
            for k, fewest in enumerate(least):
                here = slice(k * FINE_BATCH, (k + 1) * FINE_BATCH)
                agreed += np.count_nonzero(x[i, here] == y[j, here], axis=1)
                stays = agreed >= fewest
                i, j, agreed = i[stays], j[stays], agreed[stays]
            yield pa.record_batch({"a": np.minimum(doc[i], to[j]), "b": np.maximum(doc[i], to[j])})


def _shingle_counts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text", SLICE):
        value, n = np.unique(shingles(batch.column("text"), width)[0], return_counts=True)
        yield pa.record_batch({"shingle": value.view(np.int64), "n": n})


def _rarest(batches: Iterator[pa.RecordBatch], width: int, percent: int, common: Broadcast) -> Iterator[pa.RecordBatch]:
    """The shingles of each text that it must share with any near duplicate, rare ones first."""
    for batch in tx.slices(batches, "text", SLICE):
        value, first = shingles(batch.column("text"), width)
        size = np.diff(first)
        row = np.repeat(np.arange(len(size)), size)
        order = np.lexsort((value, tx.marked(common.value, value), row))
        # A set may lack so many shingles of a near duplicate, and must share one of any more.
        most = size - -(-size * percent // 100) + 1
        kept = order[np.arange(len(row)) - np.repeat(first[:-1], size) < np.repeat(most, size)]
        yield pa.record_batch({"doc": batch.column("doc").take(pa.array(row[kept])), "shingle": value[kept].view(np.int64)})


def _rare_pairs(crowds: DataFrame, texts: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The crowds that their members' rarest shingles cut into fewer pairs, by ``main``, and these pairs."""
    listed = tx.bitmap(crowds.select(F.xxhash64("doc").alias("id")), "id", FILTER_BITS)
    inside = texts.select("doc", "text", F.xxhash64("doc").alias("id"))
    counts = inside.mapInArrow(lambda batches: _shingle_counts(_listed(batches, listed), width), "shingle long, n long")
    common = tx.bitmap(counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > COMMON), "shingle", FILTER_BITS)
    rare = inside.mapInArrow(lambda batches: _rarest(_listed(batches, listed), width, percent, common), "doc long, shingle long")
    keyed = crowds.join(rare, "doc").checkpoint()
    work = lambda rows, *keys: rows.groupBy(*keys).agg(
        (F.count("*") * F.count_if(F.col("part") != F.col("main"))).alias("pairs"), (F.min("part") != F.max("part")).alias("mixed"),
    ).where("mixed")
    over = work(keyed, "main", "shingle").checkpoint()
    cheaper = (
        work(crowds, "main").join(over.groupBy("main").agg(F.sum("pairs").alias("rare")), "main", "left")
        .where(F.coalesce("rare", F.lit(0)) < F.col("pairs")).select("main").checkpoint()
    )
    met = keyed.join(over.select("main", "shingle").join(cheaper, "main"), ["main", "shingle"])
    outside = met.where("part <> main").select("main", "shingle", "part", "doc")
    others = met.select("main", "shingle", F.col("part").alias("other"), F.col("doc").alias("to"))
    pairs = outside.join(others, ["main", "shingle"]).where("part <> other and (other = main or doc < to)")
    return cheaper, pairs.select(F.least("doc", "to").alias("a"), F.greatest("doc", "to").alias("b")).distinct()


def _outside_pairs(crowds: DataFrame, texts: DataFrame, width: int, threshold: float, miss: float) -> DataFrame:
    """Plausible pairs of each crowd (``main``, ``part``, ``doc``) between members outside its main part and other parts."""
    crowds = crowds.checkpoint()
    listed = tx.bitmap(crowds.select(F.xxhash64("doc").alias("id")), "id", FILTER_BITS)
    fine = texts.select("doc", "text", F.xxhash64("doc").alias("id")).mapInArrow(
        lambda batches: _fine(_listed(batches, listed), width), "doc long, marks binary",
    )
    blocks = crowds.groupBy("main").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = (
        crowds.join(blocks, "main").withColumn("block", F.pmod(F.xxhash64("doc"), "blocks")).drop("blocks")
        .join(fine, "doc").checkpoint()
    )
    gathered = lambda rows, name: rows.groupBy("main", "block").agg(
        F.collect_list(F.struct("doc", "part", "marks")).alias(name),
    ).drop("block")
    least = _least_agreements(threshold, miss, FINE_HASHES, FINE_BATCH, 8)
    return (
        gathered(dealt.where("part <> main"), "xs").join(gathered(dealt, "ys"), "main")
        .mapInArrow(lambda batches: _compare_blocks(batches, least), "a long, b long")
    )


def _verify(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets reach the threshold; a text in many pairs is cut into shingles once a batch."""
    for batch in tx.slices(tx.slices(batches, "text_a", SLICE), "text_b", SLICE):
        texts = pa.concat_arrays([batch.column("text_a"), batch.column("text_b")]).dictionary_encode()
        value, first = shingles(texts.dictionary, width)
        left, right = texts.indices.to_numpy().reshape(2, -1)
        linked = []
        for i, j in zip(left, right):
            both = np.concatenate([value[first[i] : first[i + 1]], value[first[j] : first[j + 1]]])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            linked.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _texts_of(texts: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """The texts that a side of the pairs needs; a bitmap of their ids keeps most others out of the shuffle."""
    marks = tx.bitmap(pairs.select(F.xxhash64(side).alias("id")), "id", FILTER_BITS)
    return texts.select(F.col("doc").alias(side), F.col("text").alias(f"text_{side}"), F.xxhash64("doc").alias("id")).mapInArrow(
        lambda batches: _listed(batches, marks), f"{side} long, text_{side} string",
    )


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    pairs = pairs.checkpoint()
    return (
        pairs.join(_texts_of(texts, pairs, "a"), "a").join(_texts_of(texts, pairs, "b"), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(lambda batches: _verify(batches, width, percent), "a long, b long")
        .checkpoint()
    )


def near_duplicate_groups(
    documents: DataFrame, width: int = 5, percent: int = 80, miss: float = MISS,
) -> DataFrame:
    """Each document's group of near duplicates: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when ``100 * shared >= percent * joined`` shingles of
    ``width`` words; a group is what links reach, named by its smallest id, and
    ``kept`` marks that document.  Words are split at ASCII white space, A to Z
    in lower case.  Texts without words (or null) have no shingles and no links.
    Rows that repeat an id are one document to the grouping, linked by any of
    their texts, and each gets a row.  A null id comes before all others.
    """
    spark = documents.sparkSession
    tx.bound_batches(spark)
    tx.free_shuffles(spark)
    keyed = tx.keyed(documents)
    described = keyed.mapInArrow(
        lambda batches: _describe(batches, width),
        "doc long, size long, set_a long, set_b long, bands array<long>, sketch array<long>",
    ).checkpoint()
    classes = (
        described.where("size > 0").groupBy("set_a", "set_b", "size")
        .agg(F.min("doc").alias("doc"), F.min("bands").alias("bands"), F.min("sketch").alias("sketch"))
    )
    members = classes.select("doc", "size", "sketch", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(shared, "band").checkpoint()
    reach = members.groupBy("doc").agg(F.sum("n").alias("reach"))
    first_hubs = Window.partitionBy("band").orderBy(F.desc("reach"), "doc")
    hubs = (
        members.join(reach, "doc").withColumn("rank", F.row_number().over(first_hubs)).where(F.col("rank") <= HUBS)
        .select("band", "rank", F.struct("doc", "size", "sketch").alias("y")).checkpoint()
    )
    members = members.select("band", "n", F.struct("doc", "size", "sketch").alias("x"))
    plausible = _plausible(percent / 100, miss)
    pair = (F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b"))
    confirm = lambda met: _confirm(met.where(plausible).select(*pair).distinct(), keyed, width, percent)
    links = confirm(members.join(hubs.where("rank = 1"), "band").where("x.doc <> y.doc"))

    parts = labels(links).checkpoint()
    part_of = lambda table, side, name: table.join(
        parts.select(F.col("node").alias("at"), F.col("part").alias(name)), F.col(f"{side}.doc") == F.col("at"), "left",
    ).withColumn(name, F.coalesce(name, f"{side}.doc")).drop("at")
    more = part_of(members, "x", "part").join(part_of(hubs.where("rank > 1"), "y", "other"), "band")
    links = links.union(confirm(more.where("part <> other")))

    parts = labels(links).checkpoint()
    grouped = part_of(members.where(F.col("n") > HUBS + 1), "x", "part").select("band", "part", "x.doc")
    largest = (
        grouped.groupBy("band", "part").agg(F.count("*").alias("n"))
        .groupBy("band").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("parts"))
        .where("parts > 1").select("band", "main")
    )
    crowds = grouped.join(largest, "band").select("main", "part", "doc").distinct()
    crowds = crowds.checkpoint()
    cut, rare = _rare_pairs(crowds, keyed, width, percent)
    sketches = classes.select(F.struct("doc", "size", "sketch").alias("x"))
    rare = rare.join(sketches, F.col("a") == F.col("x.doc")).join(sketches.withColumnRenamed("x", "y"), F.col("b") == F.col("y.doc"))
    outside = _outside_pairs(crowds.join(cut, "main", "left_anti"), keyed, width, percent / 100, miss)
    outside = outside.union(rare.where(plausible).select("a", "b"))
    links = links.union(_confirm(outside.distinct(), keyed, width, percent))

    copies = described.where("size > 0").select("set_a", "set_b", "size", F.col("doc").alias("b"))
    copies = copies.join(
        classes.select("set_a", "set_b", "size", F.col("doc").alias("a")), ["set_a", "set_b", "size"],
    ).where("a <> b").select("a", "b")
    found = components(links.union(copies))
    return (
        described.select("doc", "size").join(found.withColumnRenamed("node", "doc"), "doc", "left")
        .withColumn("component", F.coalesce("component", "doc"))
        .select(
            tx.doc_id(), F.col("size").alias("n_shingles"), tx.doc_id("component", "component_id"),
            (F.col("doc") == F.col("component")).alias("kept"),
        )
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicate_groups(spark.read.parquet(f"{source}/documents.parquet"), width=2, percent=80)
