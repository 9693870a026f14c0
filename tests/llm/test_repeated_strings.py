"""Suffix arrays against plain sorting, and removal against a count of all strings."""

import random
import time
from collections import Counter

import pytest

from chairside.llm import repeated_strings as rs
from chairside.llm.repeated_strings import remove_repeated_strings, suffix_array
from tests.llm.rows import ODD_TEXTS, documents, syllables

LENGTH = 24


def test_suffix_array():
    rng = random.Random(6)
    texts = [bytes(rng.choices(b"ab\0c"[:k], k=n)) for k in (1, 2, 4) for n in (0, 1, 2, 9, 80, 300) for _ in range(5)]
    for text in [*texts, b"la la la " * 30, b"banana", b"aab" * 40 + b"ab"]:
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(texts, length):
    raw = [(i, (t or "").encode()) for i, t in texts]
    times = Counter(t[k : k + length] for _, t in raw for k in range(len(t) - length + 1))
    out = []
    for i, t in raw:
        gone = bytearray(len(t) + 1)
        for k in range(len(t) - length + 1):
            if times[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.append((i, kept, len(t), sum(gone), sum(a and not b for a, b in zip(gone, b"\0" + gone))))
    return sorted(out, key=repr)


def test_suffix_array_takes_linear_time():
    def seconds(text):
        start = time.perf_counter()
        suffix_array(text)
        return time.perf_counter() - start

    for unit in (b"a", b"ab", b"aab"):
        least = lambda n: min(seconds(unit * n + b"b") for _ in range(3))
        assert least(80_000) < 24 * least(10_000)


@pytest.mark.parametrize(("gram", "crowd", "chunk"), [(64, 10_000, 2 << 20), (6, 10_000, 300), (6, 3, 1), (6, 3, 5000)])
def test_matches_all_strings(spark, monkeypatch, gram, crowd, chunk):
    monkeypatch.setattr(rs, "GRAM", gram)
    monkeypatch.setattr(rs, "CROWD", crowd)
    monkeypatch.setattr(rs, "CHUNK", chunk)
    rng = random.Random(9)
    passages = [" ".join(syllables(rng, rng.randrange(3, 25))) for _ in range(8)]
    texts = []
    for i in range(80):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(syllables(rng, rng.randrange(9))) for _ in range(4)]
        texts.append((i, "é ".join(parts)))
    texts += [(200 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, passages[0] * 2), (7, "ab" * 40)]
    found = remove_repeated_strings(documents(spark, texts), LENGTH).collect()
    got = sorted(((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found), key=repr)
    assert got == brute_force(texts, LENGTH)
    assert remove_repeated_strings(documents(spark, [])).count() == 0
