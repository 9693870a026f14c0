"""Benchmark passages against a scan of all windows."""

import random
import re

from chairside.llm.decontamination import benchmark_hits, covered
from tests.llm.rows import ODD_TEXTS, documents, syllables


def split(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(texts, items, window):
    out = []
    for doc_id, text in texts:
        words, hit, found = split(text), set(), set()
        for item_id, item in items:
            asked = split(item)
            size = min(window, len(asked))
            for k in range(len(asked) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == asked[k : k + size]:
                        hit.update(range(at, at + size))
                        found |= {str(item_id)} - {"None"}
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_matches_all_windows(spark):
    rng = random.Random(8)
    items = [(i, " ".join(syllables(rng, rng.choice([1, 2, 4, 7, 20]), 12))) for i in range(25)]
    items += [(30, items[3][1]), (3, items[3][1]), (31, None), (32, " ?! "), (None, items[4][1]), (33, "Ünïcode wörds")]
    texts = []
    for i in range(120):
        parts = syllables(rng, rng.randrange(15), 12)
        if rng.random() < 0.6:
            parts += (rng.choice(items)[1] or "").split()[rng.randrange(2) :] + syllables(rng, rng.randrange(9), 12)
        texts.append((i, rng.choice([" ", ", ", "-"]).join(parts).title()))
    texts += [(200 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, items[0][1]), (5, texts[5][1]), (5, None)]
    benchmark = spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id long, text string, words string")
    hits = benchmark_hits(documents(spark, texts), benchmark, 6).withColumn("n", covered())
    assert sorted(((r.doc_id, r.n_words, r.n, r["items"]) for r in hits.collect()), key=repr) == brute_force(texts, items, 6)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.spans) for r in benchmark_hits(documents(spark, [(1, "a b")]), none).collect()] == [(2, [])]
    assert benchmark_hits(documents(spark, []), none).count() == 0
