"""Broken references: removal and repair against plain Python."""

import os

import pytest

from chairside.plans import apply, quality
from chairside.sources.schemas import FOREIGN_KEYS, SHOP_FOREIGN_KEYS
from chairside.sources.tables import tables


def plain_repair(t, removed=()):
    """What is left once rows are removed again and again until no reference is broken."""
    rows = {name: [r.asDict() for r in t.clean(name).collect()] for name in {*quality.REFERRING, "users", "service_categories", "products"}}
    gone = {name: [r for r in found if (name, r["id"]) in removed] for name, found in rows.items()}
    rows = {name: [r for r in found if (name, r["id"]) not in removed] for name, found in rows.items()}
    nulled, changed = {name: [] for name in rows}, True
    while changed:
        changed = False
        for child, column, parent, _, action in FOREIGN_KEYS + SHOP_FOREIGN_KEYS:
            if child not in rows:
                continue
            known = {r["id"] for r in rows[parent]}
            broken = [r for r in rows[child] if r[column] is not None and r[column] not in known]
            changed |= bool(broken)
            if action == "cascade":
                gone[child] += broken
                rows[child] = [r for r in rows[child] if r[column] is None or r[column] in known]
            else:
                for r in broken:
                    r[column] = None
                nulled[child] += broken
    stays = {name: {id(r) for r in found} for name, found in rows.items()}
    return {(name, len(gone[name]), len({id(r) for r in nulled[name]} & stays[name]), len(rows[name])) for name in quality.REFERRING}


def test_no_broken_reference_is_left(spark, tiny_dir, scratch):
    t = tables(spark, tiny_dir)
    assert {tuple(r) for r in quality.repair_references(spark, t).collect()} == plain_repair(t)
    folder = apply.repairs_into(spark, t, dest=scratch)
    mended = t.with_frames(**{name: spark.read.parquet(f"{folder}/{name}") for name in quality.REFERRING})
    again = quality.repair_references(spark, mended).collect()
    assert all((r.rows_deleted, r.rows_nulled) == (0, 0) for r in again) and sum(r.rows_left for r in again) > 0


@pytest.mark.parametrize("name", ["stylists", "service_categories", "bookings"])
def test_deletion_can_start_anywhere(spark, tiny_dir, name):
    t = tables(spark, tiny_dir)
    some = t.clean(name).select("id").orderBy("id").limit(3)
    want = plain_repair(t, {(name, r.id) for r in some.collect()})
    assert {tuple(r) for r in quality.repair_references(spark, t, {name: some}).collect()} == want
