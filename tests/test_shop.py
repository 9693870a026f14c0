"""Shifts, assignments, stock and uploads from the stored tables."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

from chairside.plans import assignment, inventory
from chairside.plans.apply import assignments_into
from chairside.sources.media import ingest_media
from chairside.sources.tables import tables
from chairside.streaming.common import Versioned
from chairside.streaming.stock import stream_stock_levels
from tests import bruteforce as bf
from tests.builders import T0, booking, hm, make_tables
from tests.test_streams import _run_twice

DAY = 86400
MONDAY = dt.date(2025, 3, 3)


def person(i, **extra):
    return dict(id=i, user_id=i, is_available=True, is_active=True, created_at=T0, updated_at=T0) | extra


def shift(i, stylist, start, end, day="monday", is_available=True):
    return dict(id=i, stylist_id=stylist, day_of_week=day, start_time=start, end_time=end, is_available=is_available, created_at=T0)


def check_assignments(spark, t):
    """Plain Python over all visits and stylists: every rule holds, and nobody left could still be served."""
    given = {r.booking_id: r.stylist_id for r in assignment.assign_stylists(spark, t).collect()}
    rows = t.bookings.collect()
    wanted = {b.id: b for b in rows if b.stylist_id is None and b.end_time is not None and b.status in ("pending", "confirmed")}
    assert set(given) == set(wanted)
    end = lambda b: b.end_time + (DAY if b.end_time <= b.booking_time else 0)
    active = {u.id for u in t.clean("users").collect() if u.is_active}
    staff = {s.id for s in t.clean("stylists").collect() if s.is_available and s.user_id in active}
    shifts = defaultdict(list)
    for s in t.clean("stylist_schedules").collect():
        if s.is_available and s.stylist_id in staff:
            shifts[s.day_of_week.strip().lower()].append(s)
    busy = defaultdict(list)
    for b in rows:
        if b.stylist_id is not None and b.end_time is not None and b.status not in (None, "cancelled", "no_show"):
            busy[b.stylist_id, b.booking_date].append((b.booking_time, end(b)))

    def could_take(b):
        return {s.stylist_id for s in shifts[b.booking_date.strftime("%A").lower()]
                if s.start_time <= b.booking_time and end(b) <= s.end_time
                and all(to <= b.booking_time or end(b) <= from_ for from_, to in busy[s.stylist_id, b.booking_date])}

    for i, stylist in given.items():
        if stylist is not None:
            assert stylist in could_take(wanted[i])
            busy[stylist, wanted[i].booking_date].append((wanted[i].booking_time, end(wanted[i])))
    assert not any(could_take(wanted[i]) for i, stylist in given.items() if stylist is None)
    return given


def test_assignments_leave_nobody_who_could_be_served(spark, sf_dir, monkeypatch):
    assert any(check_assignments(spark, tables(spark, sf_dir)).values())
    monkeypatch.setattr(assignment, "PIECE_VISITS", 2)
    check_assignments(spark, tables(spark, sf_dir))


def test_assignments_of_small_days(spark, monkeypatch):
    monkeypatch.setattr(assignment, "PIECE_VISITS", 3)
    visits = [booking(i, hm(9) + 1800 * (i % 12), hm(10) + 1800 * (i % 12), stylist=None) for i in range(40)]
    visits += [booking(50, hm(23), hm(1), stylist=None), booking(51, hm(9), None, stylist=None), booking(52, hm(9), hm(10), None, status="done"),
               booking(53, hm(9), hm(10), None, day=MONDAY + dt.timedelta(days=1)), booking(60, hm(12), hm(13), 1), booking(61, hm(9), hm(11), 2, status="cancelled")]
    t = make_tables(
        spark, bookings=visits + visits[:3], users=[person(1), person(2), person(3, is_active=False), person(4)],
        stylists=[person(1), person(2), person(3), person(4, is_available=False)],
        stylist_schedules=[shift(1, 1, hm(9), hm(13)), shift(2, 1, hm(12), hm(17), "Monday "), shift(3, 2, hm(17), hm(9)), shift(4, 2, hm(9), hm(12)),
                           shift(5, 3, hm(9), hm(17)), shift(6, 4, hm(9), hm(17)), shift(7, 2, hm(12), hm(17), is_available=False)])
    given = check_assignments(spark, t)
    assert sum(s is not None for s in given.values()) >= 6
    assert assignment.assign_stylists(spark, make_tables(spark)).count() == 0


def test_written_assignments(spark, tiny_dir, scratch):
    folder = assignments_into(spark, tiny_dir, scratch)
    rows = {r.id: r.stylist_id for r in spark.read.parquet(f"{folder}/bookings").collect()}
    before = {r.id: r.stylist_id for r in tables(spark, tiny_dir).bookings.collect()}
    assert set(rows) == set(before) and all(rows[i] == s for i, s in before.items() if s is not None)


def test_stock_streams_to_the_batch_levels(spark, sf_dir):
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    batch = rows(inventory.stock_levels(spark, sf_dir))
    assert rows(_run_twice(stream_stock_levels, spark, sf_dir, "product_sales", lambda r: r["id"])) == batch
    moved = defaultdict(int)
    for s in bf.distinct_by(bf.table(sf_dir, "product_sales"), lambda r: r["id"]):
        moved[s["product_id"]] -= s["quantity"]
    for a in bf.distinct_by(bf.table(sf_dir, "stock_adjustments"), lambda r: r["id"]):
        moved[a["product_id"]] += a["amount"] if a["operation"] == "add" else -a["amount"]
    assert {r.product_id: r.moved for r in inventory.stock_levels(spark, sf_dir).collect()} == {
        p["id"]: moved[p["id"]] for p in bf.table(sf_dir, "products")}


def test_sales_history(spark):
    line = lambda i, minute, **extra: dict(id=i, product_id=1, quantity=1, price=Decimal("5.00"), total=Decimal("5.00"),
                                           sold_at=T0 + dt.timedelta(minutes=minute)) | extra
    paid = dict(id=7, transaction_code="INV/7", payment_status="paid", paid_at=T0, updated_at=T0)
    t = make_tables(spark, payments=[paid], product_sales=[line(1, 5), line(2, 9, transaction_id=7), line(2, 9, transaction_id=7),
                                                           line(3, 5, transaction_id=8), line(4, 1, product_id=2)])
    rows = sorted((r.product_id, r.position, r.sale_id, r.transaction_code) for r in inventory.product_sales_history(spark, t).collect())
    assert rows == [(1, 1, 2, "INV/7"), (1, 2, 3, None), (1, 3, 1, None), (2, 1, 4, None)]


def test_stored_uploads(spark, sf_dir):
    rows = ingest_media(spark, sf_dir).collect()
    assert sorted(r.upload_id for r in rows) == sorted({r["id"] for r in bf.table(sf_dir, "uploads")})
    assert {r.verdict for r in rows} == {"accepted", "too_large", "wrong_type"}


def test_batches_write_only_what_they_change(spark, scratch):
    table = Versioned(spark, scratch, ["k"])
    frame = lambda rows: spark.createDataFrame(rows, "k int, x int")
    size = lambda v: sum(f.stat().st_size for f in os.scandir(f"{scratch}/changes/v={v}") if f.name.endswith(".parquet"))
    state = {k: [k] for k in range(20_000)}
    table.write(frame([(k, k) for k in range(20_000)]), 0)
    for batch in range(1, 12):
        changed = [(batch, 7 * batch), (batch, 8 * batch), (100 + batch, -1)]
        table.write(frame(changed), batch, frame([(batch, 0), (batch + 40, 0)]))
        state |= {batch: [7 * batch, 8 * batch], 100 + batch: [-1], batch + 40: []}
        assert size(batch) < size(0) / 5
        if batch % 5 == 0:
            table.write(frame(changed), batch, frame([(batch, 0), (batch + 40, 0)]))
    assert sorted(map(tuple, table.latest("k int, x int").collect())) == sorted((k, x) for k, xs in state.items() for x in xs)
    assert len(table._versions("whole")) == 1


def test_times_without_stock(spark):
    product = lambda i, stock: dict(id=i, name="Oil", stock=stock, created_at=T0, updated_at=T0)
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    sale = lambda i, hours, quantity, of=1: dict(id=i, product_id=of, quantity=quantity, price=Decimal("5.00"), total=Decimal("5.00"), sold_at=at(hours))
    add = lambda i, hours, amount, of=1, operation="add": dict(id=i, product_id=of, amount=amount, operation=operation, created_at=at(hours))
    t = make_tables(
        spark, products=[product(1, 2), product(2, None), product(3, 5), product(4, 0), product(5, 1)],
        product_sales=[sale(1, 1, 2), sale(1, 1, 2), sale(2, 30, 3), sale(3, 100, 1), sale(4, 200, 1), sale(5, 5, 1, of=9), sale(6, 9, 1, of=5)],
        stock_adjustments=[add(1, 50, 4), add(2, 100, 1), add(3, 200, 1, operation=None), add(4, 3, 1, of=4), add(5, 9, 1, of=5)])
    rows = {(r.product_id, r.since): (r.until, r.lowest_stock) for r in inventory.stock_outs(spark, t).collect()}
    # Product 1 holds 2, 0, -3, 1, 1 and -1; product 5 is sold and refilled in the same instant.
    assert rows == {(1, at(1)): (at(50), -3), (1, at(200)): (None, -1), (2, None): (None, 0), (4, None): (at(3), 0)}
    out = {r.product_id for r in inventory.stock_levels(spark, t).collect() if r.stock <= 0}
    assert out == {p for (p, _), (until, _) in rows.items() if until is None}
