"""Removal of repeated passages against a dictionary of all windows."""

import random
from itertools import groupby

from chairside.llm.repeated_passages import remove_repeated_passages
from tests.llm.rows import ODD_TEXTS, documents, syllables

WINDOW = 6


def brute_force(texts, window):
    seen = {}
    split = [(float("-inf") if i is None else i, (t or "").encode().split()) for i, t in texts]
    for i, parts in split:
        for k in range(len(parts) - window + 1):
            key = tuple(parts[k : k + window])
            seen[key] = min(seen.get(key, (i, k)), (i, k))
    out = []
    for (i, parts), (doc_id, _) in zip(split, texts):
        gone = set()
        for k in range(len(parts) - window + 1):
            if seen[tuple(parts[k : k + window])] < (i, k):
                gone.update(range(k, k + window))
        spans = []
        for _, run in groupby(sorted(gone), key=lambda k, at=iter(range(10**9)): k - next(at)):
            run = list(run)
            spans.append((run[0], run[-1]))
        left = b" ".join(p for k, p in enumerate(parts) if k not in gone).decode()
        out.append((doc_id, left, len(parts), len(gone), spans))
    return out


def test_matches_all_windows(spark):
    rng = random.Random(5)
    passages = [syllables(rng, rng.randrange(4, 30)) for _ in range(12)]
    texts = []
    for i in range(150):
        parts = []
        for _ in range(rng.randrange(6)):
            parts += rng.choice(passages) if rng.random() < 0.6 else syllables(rng, rng.randrange(12), 9)
        texts.append((i * 7 % 150, " ".join(parts)))
    texts += [(200 + i, t) for i, t in enumerate(ODD_TEXTS)]
    texts += [(5000, " ".join(passages[0] * 3)), (5000, " ".join(passages[0] * 3)), (None, " ".join(passages[1] * 2)),
              (5001, "la " * 40), (5001, " ".join(passages[2] * 2))]
    got = remove_repeated_passages(documents(spark, texts), WINDOW).collect()
    found = sorted(((r.doc_id, r.kept, r.n_words, r.n_removed, [tuple(s) for s in r.spans]) for r in got), key=repr)
    assert found == sorted(brute_force(texts, WINDOW), key=repr)


def test_windows_alike_in_half_their_hash_stay(spark):
    common = " ".join(f"i3{k}" for k in range(10))
    texts = [(1, f"w1350 {common}"), (2, f"w221755 {common}")]
    got = remove_repeated_passages(documents(spark, texts), 11).collect()
    assert sorted((r.doc_id, r.kept, r.n_removed) for r in got) == [(i, t, 0) for i, t in texts]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
