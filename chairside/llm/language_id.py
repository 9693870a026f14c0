"""Language of texts by a linear-chain conditional random field.

The field labels each word with a language.  A word's features are its byte
pairs and triples, with the word's edges marked so that prefixes and suffixes
count on their own, and the word itself as a lexicon entry.  Learned transitions
between neighbouring labels keep runs of one language together where a text
switches languages.  Forward-backward gives each word's probabilities; a text's
language is the one with the largest share of them.

Features are hashed into one weight table, so a word costs a few look-ups, and
all steps run over arrays of words.  Long texts are cut into pieces whose
transfer matrices are multiplied first; the result is the same as word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.llm import text as tx

UNKNOWN = "und"
PIECE = 64
#: Bytes of text that a worker holds as arrays at a time.
SLICE = 1 << 20
PAIRS, TRIPLES, LEXICON = 1 << 16, 1 << 18, 1 << 17
LETTERS = tx.ALPHANUMERIC & ~((np.arange(256) >= 48) & (np.arange(256) <= 57))


@dataclass
class Field:
    """Weights of a field: a row of ``weights`` for each feature and ``transitions`` between labels."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _features(words: tx.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all words, where each word's begin, and its lexicon feature."""
    length = words.end - words.start + 1
    first = np.cumsum(length) - length
    padded = np.zeros(len(words.data) + 1, np.uint32)
    padded[:-1] = np.where(LETTERS[words.data], words.data, 0)
    place = np.arange(length.sum()) - np.repeat(first, length)
    at = place + np.repeat(words.start, length)
    byte = padded[at]
    byte[(first + length - 1)] = 0
    before = np.where(place > 0, padded[at - 1], 0).astype(np.uint32)
    pair = (before << np.uint32(8)) | byte
    triple = (np.where(place > 1, padded[at - 2], 0).astype(np.uint32) << np.uint32(16)) | pair
    triple = (triple * np.uint32(0x9E3779B1)) >> np.uint32(14)
    return np.stack([pair, triple + np.uint32(PAIRS)]), first, (words.code >> np.uint64(47)).astype(np.int64) + PAIRS + TRIPLES


def _emissions(field: Field, features: tuple) -> np.ndarray:
    """The score of each label for each word."""
    grams, first, lexicon = features
    out = np.empty((len(first), len(field.languages)), np.float32)
    for k in range(out.shape[1]):
        weight = field.weights[k]
        out[:, k] = np.add.reduceat(weight[grams[0]] + weight[grams[1]], first) + weight[lexicon]
    return out


def marginals(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the expected number of each transition.

    ``first`` holds where each text's words begin, and their end; no text may be empty.
    """
    n, k = np.diff(first), scores.shape[1]
    pieces = -(-n // PIECE)
    head = np.cumsum(pieces) - pieces
    text = np.repeat(np.arange(len(n)), pieces)
    begin = first[text] + (np.arange(len(text)) - head[text]) * PIECE
    size = np.minimum(first[text + 1] - begin, PIECE)
    move = np.exp(transitions - transitions.max()).astype(np.float32)
    slot = np.arange(len(scores)) - np.repeat(begin, size)
    piece = np.repeat(np.arange(len(text)), size)
    local = np.ones((PIECE, len(text), k), np.float32)
    local[slot, piece] = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    live = np.arange(PIECE)[:, None] < size
    even = lambda x, axes: x / x.sum(axis=axes, keepdims=True)

    through = np.broadcast_to(np.eye(k, dtype=np.float32), (len(text), k, k))
    for t in range(PIECE):
        through = np.where(live[t][:, None, None], even((through @ move) * local[t][:, None, :], (1, 2)), through)
    ahead, behind = np.full((2, len(text), k), 1 / k, np.float32)
    for j in range(1, int(pieces.max(initial=1))):
        at = head[pieces > j] + j
        ahead[at] = even(np.einsum("sa,sab->sb", ahead[at - 1], through[at - 1]), 1)
    last = head + pieces - 1
    for j in range(1, int(pieces.max(initial=1))):
        at = last[pieces > j] - j
        behind[at] = even(np.einsum("sab,sb->sa", through[at + 1], behind[at + 1]), 1)

    forward, expected = np.empty_like(local), np.zeros((k, k))
    state = ahead
    for t in range(PIECE):
        state = forward[t] = np.where(live[t][:, None], even((state @ move) * local[t], 1), state)
    out, state = np.empty_like(local), behind
    for t in reversed(range(PIECE)):
        out[t] = even(forward[t] * state, 1)
        arrive = local[t] * state
        leave = forward[t - 1] if t else ahead
        joint = leave[:, :, None] * move * arrive[:, None, :]
        expected += (even(joint, (1, 2)) * live[t][:, None, None]).sum(axis=0)
        state = np.where(live[t][:, None], even(arrive @ move.T, 1), state)
    return out[slot, piece], expected


def _texts(texts: pa.Array) -> tuple[tx.Words, np.ndarray, np.ndarray]:
    """The words of a column, the rows that have any, and where the words of these begin and end."""
    words = tx.words(texts, LETTERS, lower=True)
    full = np.flatnonzero(words.counts())
    return words, full, np.append(words.first[full], words.first[-1])


def fit(texts: list[str], labels: list[str], epochs: int = 4, batch: int = 40, rate: float = 0.3) -> Field:
    """Maximise the likelihood of texts whose words all carry the text's label, by AdaGrad.

    Two texts in a row, often of different languages, form one sequence, so that the
    transitions learn of switches too.
    """
    languages = sorted(set(labels))
    k = len(languages)
    field = Field(languages, np.zeros((k, PAIRS + TRIPLES + LEXICON), np.float32), np.zeros((k, k)))
    seen, moved = np.full_like(field.weights, 1e-3), np.full((k, k), 1e-3)
    order = np.random.default_rng(7).permutation(len(texts))
    batches = []
    for lo in range(0, len(order), batch):
        part = order[lo : lo + batch]
        words, full, first = _texts(pa.array([texts[i] for i in part]))
        if len(full):
            truth = np.repeat([languages.index(labels[i]) for i in part[full]], np.diff(first))
            batches.append((_features(words), np.append(first[:-1:2], first[-1]), truth))
    for _ in range(epochs):
        for features, first, truth in batches:
            chance, expected = marginals(_emissions(field, features), first, field.transitions)
            missed = -chance
            missed[np.arange(len(truth)), truth] += 1
            missed /= len(truth)
            grams, start, lexicon = features
            spread = np.diff(np.append(start, grams.shape[1]))
            for j in range(k):
                each = np.repeat(missed[:, j], spread)
                step = sum(np.bincount(f, w, field.weights.shape[1]) for f, w in (
                    (grams[0], each), (grams[1], each), (lexicon, missed[:, j]),
                ))
                seen[j] += step * step * 1e4
                field.weights[j] += rate * step * 100 / np.sqrt(seen[j])
            observed = np.diag(np.bincount(truth, minlength=k).astype(float))
            step = (observed - expected) / len(truth)
            moved += step * step
            field.transitions += rate * step / np.sqrt(moved)
    return field


def _predict(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    field = shared.value
    names = np.array([*field.languages, UNKNOWN], object)
    for batch in tx.slices(batches, "text", SLICE):
        words, full, first = _texts(batch.column("text"))
        best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
        share, certainty = np.zeros((batch.num_rows, len(names) - 1)), np.zeros(batch.num_rows)
        if len(full) and len(names) > 1:
            chance, _ = marginals(_emissions(field, _features(words)), first, field.transitions)
            share[full] = np.add.reduceat(chance, first[:-1], axis=0) / np.diff(first)[:, None]
            certainty[full] = np.add.reduceat(chance.max(axis=1), first[:-1]) / np.diff(first)
            best[full], score[full] = share[full].argmax(axis=1), share[full].max(axis=1)
        edge = np.arange(batch.num_rows + 1, dtype=np.int32) * share.shape[1]
        yield pa.record_batch([
            *(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(names[best], pa.string()),
            pa.array(np.minimum(score, 1.0)), pa.ListArray.from_arrays(edge, share.ravel()), pa.array(np.minimum(certainty, 1.0)),
        ], [*(c for c in batch.schema.names if c != "text"), "lang_pred", "score", "shares", "certainty"])


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The field fitted on all texts of a partition, a row for each language."""
    sample = [pair for batch in batches for pair in zip(*(batch.column(c).to_pylist() for c in ("text", "lang")))]
    field = fit([text for text, _ in sample], [lang for _, lang in sample])
    packed = lambda table: pa.array([row.tobytes() for row in table], pa.binary())
    yield pa.record_batch({
        "language": pa.array(field.languages, pa.string()), "weights": packed(field.weights), "transitions": packed(field.transitions),
    })


def train(documents: DataFrame, rows: int = 150, most_letters: int = 16_384) -> Field:
    """Fit a field on ``rows`` texts for each value of ``lang``, picked by a hash of the id.

    One task fits it, so the driver sees no texts, only the weights.

    Of a text longer than ``most_letters`` a piece of that length is used, from a place
    that its id decides.  Rows that repeat an id count once for each language.
    """
    labelled = documents.where("lang is not null and doc_id is not null and length(text) > 0")
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (
        labelled.select("lang", "doc_id").distinct().withColumn("pick", F.row_number().over(pick)).where(F.col("pick") <= rows)
        .select("lang", "doc_id")
    )
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - most_letters, F.lit(0)) + 1).cast("int") + 1
    # At most ``rows`` ids for each language.
    pieces = labelled.join(F.broadcast(picked), ["lang", "doc_id"]).groupBy("lang", "doc_id").agg(
        F.min(F.substring("text", start, F.lit(most_letters))).alias("text"),
    )
    fitted = (
        pieces.repartition(1).sortWithinPartitions("doc_id", "lang").select("text", "lang")
        .mapInArrow(_fit_sample, "language string, weights binary, transitions binary").collect()
    )
    table = lambda column, kind, width: np.frombuffer(b"".join(r[column] for r in fitted), kind).reshape(len(fitted), width)
    return Field(
        [r.language for r in fitted], table("weights", np.float32, PAIRS + TRIPLES + LEXICON),
        table("transitions", np.float64, len(fitted)),
    )


def predict(documents: DataFrame, field: Field, key: Column | str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred``, ``score``, ``shares`` (of the field's languages, in order) and ``certainty`` for each row.

    ``score`` is the mean probability of the predicted language over all words,
    ``certainty`` that of each word's own likeliest language.
    Texts without a letter (or null) are ``und`` with score 0, and so is every
    text if the field has learned no language.  Only ``text`` is looked at.
    """
    tx.bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(field)
    keyed = documents.select(key, F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    found = T.StructType([keyed.schema[0]]).add("lang_pred", "string").add("score", "double")
    return keyed.mapInArrow(lambda batches: _predict(batches, shared), found.add("shares", T.ArrayType(T.DoubleType())).add("certainty", "double"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest is held out."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    field = train(documents.where(third != 1))
    return predict(documents, field).select(
        "doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), "lang_pred", "score",
    )
