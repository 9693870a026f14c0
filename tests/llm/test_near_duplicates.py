"""Near-duplicate groups against all pairs of full shingle sets."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa

from chairside.llm import near_duplicates as nd
from chairside.llm import text as tx
from chairside.llm.graph import components
from chairside.llm.near_duplicates import near_duplicate_groups
from tests.llm.rows import ODD_TEXTS, documents, syllables


def joined(nodes, links):
    part = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(part[a], part[b])
            changed |= part[a] != low or part[b] != low
            part[a] = part[b] = low
    return part


def brute_force(texts, width, percent):
    sets = {}
    for i, text in texts:
        parts = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        whole = [tuple(parts)] if parts else []
        sets[i] = set(zip(*(parts[k:] for k in range(width)))) if len(parts) >= width else set(whole)
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    part = joined(sets, links)
    return sorted((i, len(sets[i]), part[i], part[i] == i) for i in sets)


def test_matches_all_pairs(spark):
    rng = random.Random(11)
    texts = []
    for group in range(12):
        base = syllables(rng, rng.choice([3, 12, 60, 150]), 400)
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 12)):
                copy[rng.randrange(len(copy))] = "x" + str(rng.randrange(999))
            texts.append(" ".join(copy))
    texts += ODD_TEXTS + ["One Two", "one\ttwo"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    for width in (2, 5):
        found = near_duplicate_groups(documents(spark, rows), width).collect()
        assert sorted(map(tuple, found)) == brute_force(rows, width, 80)


def test_heavily_edited_copies_of_one_text(spark):
    rng = random.Random(5)
    base = syllables(rng, 100, 400)
    rows = []
    for i in range(280):
        copy = list(base) if i % 7 or not i else rows[i - 1][1].split()
        for at in rng.sample(range(100), rng.choice([1, 4, 9, 14])):
            copy[at] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    found = near_duplicate_groups(documents(spark, rows), 2).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 2, 80)


def test_repeated_and_null_ids(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, None), (4, None)]
    found = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (3, 0, False), (3, 0, False), (4, 4, True), (4, 4, True)]
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_components_of_a_long_path(spark):
    order = random.Random(2).sample(range(300), 300)
    links = list(zip(order, order[1:])) + [(1000, 1001), (1001, 1000), (2000, 2000)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in got} == joined(nodes, [x for x in links if x[0] != x[1]])
    assert len(got) == len(nodes)


def test_boilerplate_makes_few_pairs(spark):
    rng = random.Random(4)
    notice = " ".join(f"notice{k}" for k in range(60))
    rows = [(i, notice + " " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))) for i in range(1500)]
    rows += [(5000 + i, rows[i][1][:-8]) for i in range(0, 1500, 50)]
    texts = tx.keyed(documents(spark, rows))
    crowds = texts.selectExpr("0L as main", "if(doc >= 5000, doc - 5000, doc) as part", "doc")
    cut, pairs = nd._rare_pairs(crowds, texts, 5, 80)
    assert cut.count() == 1 and pairs.count() < 1000
    found = near_duplicate_groups(documents(spark, rows)).where("not kept").collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(5000 + i, i) for i in range(0, 1500, 50)]


def test_steps_on_texts_hold_little_of_a_batch_in_arrays():
    words = np.random.default_rng(3).integers(0, 10**7, 500_000).astype(str)
    texts = pa.array([" ".join(words[i : i + 250]) for i in range(0, len(words), 250)])
    ids = pa.array(range(len(texts)))
    single = pa.record_batch({"doc": ids, "text": texts})
    pairs = pa.record_batch({"a": ids, "b": ids, "text_a": texts, "text_b": texts})
    for step in (lambda: nd._describe(iter([single]), 5), lambda: nd._shingle_counts(iter([single]), 5), lambda: nd._verify(iter([pairs]), 5, 80)):
        tracemalloc.start()
        for _ in step():
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 20 << 20
