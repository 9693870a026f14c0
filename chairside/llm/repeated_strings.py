"""Removal of byte strings that occur more than once, by suffix arrays over shards.

Every string of 200 bytes names an anchor, its smallest 64-byte hash; equal strings
name equal anchors.  Neighbouring strings with one anchor form a segment.  Segments whose anchor occurs once hold nothing repeated.  The others are dealt
by anchor, equal segments once.  What is left of many anchors' segments after a look at
the strings' hashes goes into a suffix array, which brings equal strings next to each
other.

Where an anchor is very common, as in a passage that many documents share, the strings
around it are counted by their hashes first.  Segments then end where the passage ends,
so that the many documents around it leave only few different ones.

Suffixes are sorted by grouping (Baier's linear algorithm).  They start grouped by their
first byte.  Groups are taken in descending order, and each extends the suffixes that
its members point back to, the nearest before them in a smaller group; these move to
new groups.  In the end a suffix belongs to the group of its longest Lyndon prefix, and
what follows that prefix is a smaller suffix.  So one scan from the smallest on puts each
suffix in its place, without naming groups anew and sorting those again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm import text as tx

LENGTH = 200
GRAM = 64
#: So many segments of one anchor are compared in one task; they take some 15 MB.
CROWD = 50_000
CHUNK = 2 << 20
FILTER_BITS = 27
#: The arrays over so many bytes stay in a core's cache.
SLICE = 1 << 18
SPANS = "array<struct<start: int, stop: int>>"
_CODES = tx.mix(np.arange(256, dtype=np.uint64))


def lyndon_groups(text: bytes) -> list[tuple[list[int], int]]:
    """The suffixes by longest Lyndon prefix, smallest prefix first, and the length of each group's prefix."""
    members: list[list[int]] = [[] for _ in range(256)]
    for i, byte in enumerate(text):
        members[byte].append(i)
    group, size, below, above = list(text), [1] * 256, list(range(-1, 255)), list(range(1, 257))
    previous, closed, done = [-1] * len(text), bytearray(len(text)), []
    now = 255
    while now >= 0:
        # Suffixes that have moved on are still listed in their old group.
        own = [i for i in members[now] if group[i] == now]
        for i in own:
            closed[i] = 1
        times: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and closed[j]:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, n in times.items():
            moved.setdefault((n, group[j]), []).append(j)
        # More repeats of this group's prefix make a larger suffix, so fewer go right above the old group last.
        for n, old in sorted(moved, reverse=True):
            new, rows = len(members), moved[n, old]
            members.append(rows)
            size.append(size[old] + n * size[now])
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = new
            for j in rows:
                group[j] = new
        if own:
            done.append((own, size[now]))
        now = below[now]
    return done[::-1]


def suffix_array(text: bytes) -> list[int]:
    """The starts of all suffixes in sorted order."""
    n = len(text)
    free, start = [0] * n, 1
    first, following = [-1] * (n + 1), [-1] * n
    groups = lyndon_groups(text)
    group = [0] * n
    for k, (rows, size) in enumerate(groups):
        free[k] = start
        start += len(rows)
        for i in rows:
            group[i] = k
            following[i], first[i + size] = first[i + size], i
    order = [n] + [0] * n
    for follower in order:
        i = first[follower]
        while i >= 0:
            order[free[group[i]]] = i
            free[group[i]] += 1
            i = following[i]
    return order[1:]


def _anchored(batch: pa.RecordBatch, length: int, gram: int) -> tuple:
    data, first = tx.utf8(batch.column("text"))
    return data, first, *tx.anchors(_CODES[data], first, length, gram)


def _runs(start: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where runs of neighbouring strings with one anchor begin."""
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 0) | (np.diff(start) != 1)
    return np.flatnonzero(new)


def _count(values: np.ndarray) -> pa.RecordBatch:
    value, n = np.unique(values, return_counts=True)
    return pa.record_batch({"value": value.view(np.int64), "n": n})


def _count_anchors(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text", SLICE):
        *_, start, at, anchor = _anchored(batch, length, gram)
        yield _count(anchor[_runs(start, at)])


def _string_hashes(data: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    return tx.window_hashes(_CODES[data], length, 3)[start]


def _count_strings(batches: Iterator[pa.RecordBatch], length: int, gram: int, crowded: Broadcast) -> Iterator[pa.RecordBatch]:
    """The hashes of all strings with a very common anchor."""
    for batch in tx.slices(batches, "text", SLICE):
        data, _, start, _, anchor = _anchored(batch, length, gram)
        start = start[tx.marked(crowded.value, anchor)]
        if len(start):
            yield _count(_string_hashes(data, start, length))


def _segments(
    batches: Iterator[pa.RecordBatch], length: int, gram: int, repeated: Broadcast, crowded: Broadcast | None, strings: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    """Each run of neighbouring strings with one repeated anchor: where it is, and its bytes."""
    for batch in tx.slices(batches, "text", SLICE):
        data, first, start, at, anchor = _anchored(batch, length, gram)
        may = tx.marked(repeated.value, anchor)
        if crowded is not None:
            common = np.flatnonzero(may & tx.marked(crowded.value, anchor))
            if len(common):
                may[common] = tx.marked(strings.value, _string_hashes(data, start[common], length))
        start, at, anchor = start[may], at[may], anchor[may]
        if not len(start):
            continue
        run = _runs(start, at)
        lo, hi = start[run], start[np.append(run[1:], len(start)) - 1] + length
        row = np.searchsorted(first, lo, "right") - 1
        raw = data.tobytes()
        yield pa.record_batch({
            "anchor": anchor[run].view(np.int64), "doc": batch.column("doc").to_numpy()[row],
            "sum": batch.column("sum").to_numpy()[row], "place": (lo - first[row]).astype(np.int32),
            "segment": pa.array([raw[a:b] for a, b in zip(lo.tolist(), hi.tolist())], pa.binary()),
        })


def _merge(starts: list[int], length: int) -> list[dict]:
    spans: list[dict] = []
    for start in starts:
        if spans and start <= spans[-1]["stop"]:
            spans[-1]["stop"] = start + length
        else:
            spans.append({"start": start, "stop": start + length})
    return spans


def _joined(segments: list[bytes], length: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All segments as one text, where each begins, and the starts of their strings."""
    size = np.array([len(s) + 1 for s in segments])
    edge = np.cumsum(size) - size
    strings = size - length
    place = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    return b"\0".join(segments), edge, np.repeat(edge, strings) + place


def repeated_in(segments: list[bytes], times: list[int], length: int) -> list[list[dict]]:
    """The spans of each distinct segment that strings occurring more than once cover."""
    whole = [[{"start": 0, "stop": len(s)}] if n > 1 else [] for s, n in zip(segments, times)]
    if len(segments) == 1 or all(whole):
        return whole
    text, edge, start = _joined(segments, length)
    hashed = tx.window_hashes(_CODES[np.frombuffer(text, np.uint8)], length)[start]
    _, which, n = np.unique(hashed, return_inverse=True, return_counts=True)
    start = start[n[which] > 1]
    if not len(start):
        return whole
    # Strings whose hash repeats, in runs of neighbours; equal runs once.
    owner = np.searchsorted(edge, start, "right") - 1
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 1) | (np.diff(owner) != 0)
    run = np.flatnonzero(new)
    stop = start[np.append(run[1:], len(start)) - 1] + length
    pieces = [text[a:b] for a, b in zip(start[run].tolist(), stop.tolist())]
    found = _repeated_starts(Counter(pieces), length)
    spans: list[list[int]] = [[] for _ in segments]
    for piece, k, at in zip(pieces, owner[run].tolist(), (start[run] - edge[owner[run]]).tolist()):
        spans[k] += [at + i for i in found[piece]]
    return [done or _merge(starts, length) for done, starts in zip(whole, spans)]


def _repeated_starts(pieces: Counter[bytes], length: int) -> dict[bytes, list[int]]:
    """Where strings start in each piece that occur more than once in all pieces, by a suffix array over different pieces."""
    distinct = list(pieces)
    found = {piece: list(range(len(piece) - length + 1)) if n > 1 else [] for piece, n in pieces.items()}
    if len(distinct) == 1 or all(found.values()):
        return found
    text, edge, starts = _joined(distinct, length)
    fits = bytearray(len(text))
    for i in starts.tolist():
        fits[i] = 1
    again, last = set(), None
    for i in suffix_array(text):
        if fits[i]:
            if last is not None and text[i : i + length] == text[last : last + length]:
                again |= {i, last}
            last = i
    at = np.array(sorted(again), np.int64)
    owner = np.searchsorted(edge, at, "right") - 1
    for k, i in zip(owner.tolist(), (at - edge[owner]).tolist()):
        if pieces[distinct[k]] == 1:
            found[distinct[k]].append(i)
    return found


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come sorted by anchor, in tables of about ``CHUNK`` bytes that hold all rows of their anchors."""
    waiting: list[pa.RecordBatch] = []
    for batch in tx.slices(batches, "segment", CHUNK):
        anchor = batch.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchor, anchor[-1]))
        if waiting and (cut or waiting[-1].column("anchor")[-1].as_py() != anchor[0]):
            head = int(np.searchsorted(anchor, waiting[-1].column("anchor")[-1].as_py(), "right"))
            # The waiting anchor ends in this batch.
            yield pa.Table.from_batches([*waiting, batch.slice(0, head)])
            batch, waiting, cut = batch.slice(head), [], cut - head
        if cut > 0:
            yield pa.Table.from_batches([batch.slice(0, cut)])
            batch = batch.slice(cut)
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Compare the segments of each anchor; equal strings have equal anchors, so many anchors can be taken at once."""
    for table in _chunks(batches):
        spans = repeated_in(table["segment"].to_pylist(), table["n"].to_pylist(), length)
        kept = pa.array([k for k, found in enumerate(spans) if found], pa.int64())
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        found = table.select(["anchor", "name"]).take(kept).append_column("spans", pa.array([s for s in spans if s], kind))
        yield from found.to_batches()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text"):
        data, at = tx.utf8(batch.column("text"))
        kept, removed, runs = [], [], []
        for lo, hi, spans in zip(at[:-1], at[1:], batch.column("spans")):
            out = np.zeros(hi - lo + 2, np.int32)
            if spans.is_valid and len(spans.values):
                np.add.at(out, spans.values.field("start").to_numpy() + 1, 1)
                np.add.at(out, spans.values.field("stop").to_numpy() + 1, -1)
            gone = np.cumsum(out[:-1]) > 0
            kept.append(data[lo:hi][~gone[1:]].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int((gone[1:] & ~gone[:-1]).sum()))
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "kept": pa.array(kept, pa.binary()), "n_bytes": np.diff(at),
            "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()),
        })


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the strings of ``length`` bytes that also start anywhere else.

    Returns, for each row, ``doc_id``, ``kept`` (the bytes left; a cut may fall within
    a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).
    All copies go, the first one too, and overlaps count.  A null text is empty;
    shorter texts lose nothing.  Rows that repeat an id are documents of their own, so
    what they share is removed.  Other columns are ignored.
    """
    tx.bound_batches(documents.sparkSession)
    gram = min(GRAM, length)
    keyed = tx.keyed(documents)
    total = lambda counts: counts.groupBy("value").agg(F.sum("n").alias("n"))
    texts, counted = keyed.select("text"), "value long, n long"
    anchors = total(texts.mapInArrow(lambda batches: _count_anchors(batches, length, gram), counted)).where("n > 1").checkpoint()
    marks, crowded, strings = tx.bitmap(anchors, "value", FILTER_BITS), None, None
    common = anchors.where(F.col("n") > CROWD)
    if not common.isEmpty():
        crowded = tx.bitmap(common, "value", FILTER_BITS)
        around = total(texts.mapInArrow(lambda batches: _count_strings(batches, length, gram, crowded), counted))
        strings = tx.bitmap(around.where("n > 1"), "value", FILTER_BITS)
    found = keyed.mapInArrow(
        lambda batches: _segments(batches, length, gram, marks, crowded, strings),
        "anchor long, doc long, sum int, place int, segment binary",
    ).withColumn("name", F.xxhash64("segment"))
    distinct = found.groupBy("anchor", "name").agg(F.first("segment").alias("segment"), F.count("*").alias("n"))
    repeated = (
        distinct.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "name", "segment", "n")
        .mapInArrow(lambda batches: _compare(batches, length), f"anchor long, name long, spans {SPANS}")
    )
    spans = (
        found.select("anchor", "name", "doc", "sum", "place").join(repeated, ["anchor", "name"])
        .select("doc", "sum", F.expr("transform(spans, s -> struct(s.start + place as start, s.stop + place as stop))").alias("spans"))
        .groupBy("doc", "sum").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )
    return keyed.join(spans, ["doc", "sum"], "left").select(tx.doc_id(), "text", "spans").mapInArrow(
        _cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long",
    )


def repeated_strings(spark: SparkSession, source: str) -> DataFrame:
    """What each document keeps once repeated strings of 200 bytes are removed, as a digest."""
    cut = remove_repeated_strings(spark.read.parquet(f"{source}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
