"""Mixtures: limits, budgets and exact repeats."""

from collections import Counter
from math import log

import pytest

from chairside.llm.source_mixing import mix_sources

SIZES = {"big": 2000, "mid": 500, "small": 60, None: 90}


@pytest.fixture(scope="module")
def corpus(spark):
    rows, i = [], 0
    for source, n in SIZES.items():
        for _ in range(n):
            rows.append((i, "word " * (5 + i % 11), source, "clash"))
            i += 1
    rows += [(9001, None, "hush", ""), (9002, "", "hush", ""), (9003, None, "big", ""), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, epoch string")


def drawn(table, **options):
    tokens, times = Counter(), Counter()
    for r in mix_sources(table, **options).collect():
        assert 0 <= r.turn <= 1 and r.epoch >= 0
        tokens[r.source] += len((r.text or "").split())
        times[r.source, r.doc_id, r.epoch] += 1
    assert set(times.values()) <= {1}
    return tokens


def test_budget_and_repeat_limit(corpus):
    whole = Counter()
    for r in corpus.collect():
        whole[r.source] += len((r.text or "").split())
    total = sum(whole.values())
    for budget, most in ((1.0, 4.0), (0.5, 1.0), (2.0, 3.0)):
        tokens = drawn(corpus, budget=budget, most_repeats=most)
        assert budget * total - 20 * len(SIZES) <= sum(tokens.values()) <= budget * total + 1
        assert all(tokens[s] <= most * whole[s] + 1 for s in SIZES)
        assert tokens["small"] / whole["small"] > 0.97 * most
        assert tokens["big"] / whole["big"] < budget


def test_natural_weights_keep_every_document_once(corpus):
    mixed = mix_sources(corpus, budget=1.0, most_repeats=1.0)
    assert sorted(str(r.doc_id) for r in mixed.collect()) == sorted(str(r.doc_id) for r in corpus.collect())


def test_entropy_target_and_empty_table(spark, corpus):
    flat = drawn(corpus, most_repeats=1000.0, budget=1.0)
    steep = drawn(corpus, most_repeats=1000.0, budget=1.0, entropy=0.7)
    assert steep["small"] < 0.8 * flat["small"]
    assert mix_sources(corpus.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mix_sources(corpus, budget=3.0, most_repeats=2.0)


def test_small_sources_keep_their_weight(spark):
    rows = [(i, "word " * 10, "big") for i in range(3000)] + [(5000 + i, "word " * 10, f"small {i // 2}") for i in range(2000)]
    rows += [(9000 + i, "word " * 10, f"lone {i}") for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = {"budget": 0.9, "most_repeats": 0.9, "on_average": True}
    tokens = drawn(table, **options)
    for kind, whole in (("small", 20_000), ("lone", 10_000)):
        assert 0.86 * whole < sum(n for s, n in tokens.items() if s.startswith(kind)) < 0.94 * whole
    kept = drawn(table, **options, keep_sources=True)
    assert len(kept) == 2001 and set(tokens) < set(kept)


def plain_weights(sizes, entropy):
    """The tempered weights with this share of the largest entropy, by plain halving."""
    low, high = 0.0, 64.0
    for _ in range(100):
        middle = (low + high) / 2
        powers = [size**middle for size in sizes]
        weights = [p / sum(powers) for p in powers]
        spread = -sum(w * log(w) for w in weights)
        low, high = (middle, high) if spread > entropy * log(len(sizes)) else (low, middle)
    return weights


@pytest.mark.parametrize("entropy", [0.8, 0.95, 0.999])
def test_weights_meet_the_target_entropy(spark, entropy):
    sizes = [1000, 900, 800, 600, 500]
    rows = [(1000 * s + i, "word " * 10, str(s)) for s, n in enumerate(sizes) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    tokens = drawn(table, most_repeats=None, entropy=entropy, on_average=True)
    for s, weight in enumerate(plain_weights(sizes, entropy)):
        assert abs(tokens[str(s)] / (10 * sum(sizes)) - weight) < 0.002


def test_targets_out_of_reach(spark):
    rows = [(i, "word " * 10, "ab"[i % 2] if i < 100 else "c") for i in range(110)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    with pytest.raises(ValueError):
        mix_sources(table, most_repeats=None, entropy=0.5)
    with pytest.raises(ValueError):
        mix_sources(table, most_repeats=1.5, entropy=0.99)
    equal = drawn(table.where("doc_id < 100"), most_repeats=None, entropy=0.5)
    assert equal["a"] == equal["b"] == 500
