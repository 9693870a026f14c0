"""Balances, code backfill and the reach estimate against independent computations."""

import collections
import os

import duckdb

from chairside.plans import loyalty, quality, staff
from chairside.plans.loyalty import PAYMENT_LOYALTY_LEDGER_SQL
from tests import bruteforce as bf
from tests.oracle import duck


def test_loyalty_balances(spark, sf_dir):
    con = duck(sf_dir)
    earned = collections.Counter()
    for tid, ts, cid, pts, _ in con.execute(PAYMENT_LOYALTY_LEDGER_SQL).fetchall():
        if cid is not None:
            earned[cid] += pts
    owner = {b["id"]: b["customer_id"] for b in bf.table(sf_dir, "bookings")}
    completion = collections.Counter()
    for bid, verdict, pts in bf.status_changes(sf_dir).values():
        if verdict == "applied" and bid in owner:
            completion[owner[bid]] += pts
    want = {c["id"]: (c["loyalty_points"] or 0) + earned[c["id"]] + completion[c["id"]]
            for c in bf.table(sf_dir, "customers")}
    got = {r.customer_id: r.balance for r in loyalty.loyalty_balances(spark, sf_dir).collect()}
    assert got == want


def test_code_backfill_brute_force(spark, sf_dir):
    rows = bf.distinct_by(bf.table(sf_dir, "bookings"), lambda r: r["id"])
    used = collections.defaultdict(set)
    for r in rows:
        c = r["booking_code"]
        if c and len(c) == 12:
            used[c[:8]].add(c[8:])
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def b36(n):
        s = ""
        for _ in range(4):
            s = digits[n % 36] + s
            n //= 36
        return s
    want, nxt = {}, collections.defaultdict(int)
    for r in sorted((r for r in rows if r["booking_code"] is None), key=lambda r: r["id"]):
        prefix = "BK" + r["created_at"].strftime("%y%m%d")
        while b36(nxt[prefix]) in used[prefix]:
            nxt[prefix] += 1
        want[r["id"]] = prefix + b36(nxt[prefix])
        nxt[prefix] += 1
    got = {r.id: r.booking_code for r in quality.assign_document_codes(spark, sf_dir).collect()}
    assert got == want and len(set(got.values())) == len(got)


def test_monthly_reach_within_bounds(spark, sf_dir):
    con = duckdb.connect()
    exact = dict(((s, m), n) for s, m, n in con.execute(
        f"SELECT stylist_id, strftime(booking_date, '%Y-%m'), count(DISTINCT customer_id) "
        f"FROM (SELECT DISTINCT * FROM '{os.path.join(sf_dir, 'bookings.parquet')}') "
        "WHERE status = 'completed' AND stylist_id IS NOT NULL GROUP BY 1, 2").fetchall())
    rows = staff.stylist_monthly_reach(spark, sf_dir).collect()
    assert {(r.stylist_id, r.month) for r in rows} == set(exact)
    close = 0
    for r in rows:
        e = exact[(r.stylist_id, r.month)]
        assert abs(r.customers - e) <= 0.10 * e and 1 <= r.customers <= r.bookings
        close += abs(r.customers - e) <= 0.04 * e
    assert close >= 0.95 * len(rows)
