"""Vectorized words and window hashes over Arrow columns of text.

Texts are handled as UTF-8 bytes: a word is a maximal run of bytes that a
256-entry table marks, and every step is a numpy pass over a slice of the
buffer, so no Python object is made for a word.  A word's code is a 64-bit
hash of its bytes; the hash of a run of words is a polynomial in their codes
(Rabin-Karp, modulo 2**64), which is taken for all windows at once from prefix
sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18
BATCH_BYTES = 4 << 20
NO_ID = -(2**63)

_BYTES = np.arange(256, dtype=np.uint8)
ASCII_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Everything but ASCII white space.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = (
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
)

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def bound_batches(spark: SparkSession) -> None:
    """Bound the bytes of the Arrow batches that executors hand to Python, for very long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def free_shuffles(spark: SparkSession) -> None:
    """Delete the shuffle files of each job when it ends, for operators of many steps that checkpoint what they reuse."""
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def keyed(documents: DataFrame) -> DataFrame:
    """``doc`` (nulls as the smallest id), ``text`` and ``sum``, a checksum that tells apart rows with one id."""
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text", F.hash("text").alias("sum"),
    )


def doc_id(column: str = "doc", name: str = "doc_id") -> Column:
    """The id that ``keyed`` has encoded."""
    return F.when(F.col(column) != NO_ID, F.col(column)).alias(name)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection for each seed)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the ``len + 1`` offsets of its rows; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """The words of a column: byte spans, codes, and where each row's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def words(texts: pa.Array, member: np.ndarray, lower: bool = False) -> Words:
    """Cut each text into maximal runs of bytes that ``member`` marks."""
    data, at = utf8(texts)
    if lower:
        data = ASCII_LOWER[data]
    cuts = np.unique(at[:-1][at[:-1] < at[1:]])
    starts, ends, codes = [], [], []
    lo = 0
    while lo < len(data):
        hi = min(lo + SLICE_BYTES, len(data))
        while hi < len(data) and member[data[hi]] and member[data[hi - 1]]:
            step = np.flatnonzero(~member[data[hi : hi + SLICE_BYTES]])
            hi += int(step[0]) if len(step) else min(SLICE_BYTES, len(data) - hi)
        part = data[lo:hi]
        inside = member[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        here = cuts[np.searchsorted(cuts, lo) : np.searchsorted(cuts, hi)] - lo
        begins[here] = inside[here]
        begin = np.flatnonzero(begins)
        if len(begin):
            stops = inside.copy()
            stops[:-1] &= ~inside[1:] | begins[1:]
            end = np.flatnonzero(stops) + 1
            length = end - begin
            spread = np.flatnonzero(inside)
            place = spread - np.repeat(begin, length)
            value = (part[spread].astype(np.uint64) + np.uint64(1)) * powers(_BYTE_BASE, int(length.max()))[place]
            total = np.add.reduceat(value, np.cumsum(length) - length)
            starts.append(begin + lo)
            ends.append(end + lo)
            codes.append(mix(total))
        lo = hi
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    start = join(starts, np.int64)
    return Words(data, start, join(ends, np.int64), join(codes, np.uint64), np.searchsorted(start, at))


def window_hashes(code: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """The hash of each run of ``size`` consecutive codes; runs may cross rows."""
    if len(code) < size:
        return np.empty(0, np.uint64)
    code = mix(code, seed + 1) if seed else code
    n = len(code)
    inverse = pow(_WORD_BASE, -1, 2**64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(code * powers(_WORD_BASE, n), out=total[1:])
    return mix((total[size:] - total[:-size]) * powers(inverse, n)[: n - size + 1], size)


def within_rows(first: np.ndarray, size: int) -> np.ndarray:
    """For each run start that ``window_hashes`` returns, whether the run stays in one row."""
    n = int(first[-1])
    if n < size:
        return np.empty(0, bool)
    inside = np.ones(n + size, bool)
    if len(first) < size:
        for start, end in zip(first.tolist(), first[1:].tolist()):
            inside[max(start, end - size + 1) : end] = False
        return inside[: n - size + 1]
    for back in range(1, size):
        crossing = first[1:] - back
        inside[crossing[crossing >= 0]] = False
    return inside[: n - size + 1]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``most`` bytes; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = utf8(batch.column(column))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


def anchors(code: np.ndarray, first: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window of ``size`` codes inside a row: its start, and the position and hash of its smallest gram.

    Equal windows choose equal grams at equal places (leftmost where grams
    tie), so a window can only repeat where its anchor does; neighbouring
    windows mostly share their anchor, which makes anchors few.  The smallest hashes
    are mixed again, since they would crowd into the first slots of a bitmap.
    """
    grams = window_hashes(code, gram)
    start = np.flatnonzero(within_rows(first, size))
    if not len(start):
        return start, start, np.empty(0, np.uint64)
    low = np.uint64((1 << 24) - 1)
    least = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low)
    span, reach = size - gram + 1, 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if rest := span - reach:
        least = np.minimum(least[:-rest], least[rest:])
    at = start + ((least[start] - start.astype(np.uint64)) & low).astype(np.int64)
    return start, at, mix(grams[at])


def bitmap_key(values, bits: int):
    """Slot and bit of 64-bit values (a column or an array) in a bitmap of ``2**bits`` bits."""
    if isinstance(values, np.ndarray):
        top = values >> np.uint64(64 - bits)
        return (top >> np.uint64(6)).astype(np.int64), top & np.uint64(63)
    top = F.shiftrightunsigned(values, 64 - bits)
    return F.shiftright(top, 6), top.bitwiseAND(F.lit(63)).cast("int")


def bitmap(values: DataFrame, column: str, bits: int) -> Broadcast:
    """A broadcast bitmap of fixed size that marks the values of a long column.

    Other values may be marked too, the more the fuller it gets, so a reader
    treats a mark as "perhaps": its work grows then, its result does not change.
    """
    slot, bit = bitmap_key(F.col(column), bits)
    filled = (
        values.select(slot.alias("slot"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("word"))
        .groupBy("slot").agg(F.bit_or("word").alias("word")).toArrow()
    )
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[filled["slot"].to_numpy()] = filled["word"].to_numpy().view(np.uint64)
    return values.sparkSession.sparkContext.broadcast(table)


def marked(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is marked in a bitmap."""
    slot, bit = bitmap_key(values, int(len(table)).bit_length() + 5)
    return (table[slot] >> bit) & np.uint64(1) == 1
