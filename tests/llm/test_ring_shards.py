"""Sharding: exact balance, gapless slots, and little movement when there is slack."""

from collections import Counter

from chairside.llm.ring_shards import settle, shard_rows
from tests.llm.rows import ODD_TEXTS, documents


def test_balance_and_slots(spark):
    texts = [(i, f"text {i % 90}") for i in range(503)] + [(None, None), (None, "x"), (7, "same"), (7, "same")]
    texts += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    table = documents(spark, texts)
    rows = shard_rows(table, shards=7).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and set(sizes) == set(range(7))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert {c: t for c, t in shard_rows(table, 7).dtypes[:-2]} == dict(table.dtypes)


def test_fewer_rows_than_shards_and_none(spark):
    assert sorted(r.slot for r in shard_rows(documents(spark, [(1, "a"), (2, None)]), 40).collect()) == [0, 0]
    assert shard_rows(documents(spark, []), 40).count() == 0


def test_slack_limits_movement():
    counts = {cell: 10 for cell in range(0, 65536, 16)}
    owner = lambda shards: {
        (cell, rank): shard for cell, first, last, shard, _ in settle(counts, shards, slack=0.25)
        for rank in range(first, last + 1)
    }
    before, after = owner(20), owner(21)
    assert max(Counter(after.values()).values()) <= 1.25 * len(after) / 21 + 1
    assert sum(before[key] != after[key] for key in before) < 0.15 * len(before)
