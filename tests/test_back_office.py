"""Clash answers, stylists' booked time, and the writers that merge, purge and correct."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chairside.plans import apply, customers, loyalty, requests, revenue
from chairside.sources.tables import Tables, tables
from tests.builders import T0, booking, hm, make_tables, payment, request

DAY = dt.date(2025, 3, 3)  # a Monday


def test_proposed_times_name_their_clashes(spark):
    t = make_tables(
        spark,
        services=[dict(id=1, name="Cut", price=Decimal(50000), duration=60, is_active=True, created_at=T0, updated_at=T0)],
        bookings=[
            booking(1, hm(9), hm(10)), booking(2, hm(10, 30), hm(12)), booking(3, hm(10), hm(11), status="completed"),
            booking(4, hm(10), hm(11), stylist=2), booking(5, hm(23), hm(1), status="pending"), booking(2, hm(10, 30), hm(12)),
        ],
        # Request bodies made up for the test.
        api_requests=[
            request(n, "POST", "/api/bookings", dict(
                service_ids=[1], booking_date="2025-03-03", booking_time=time, **({"stylist_id": who} if who else {})))
            for n, (time, who) in enumerate([("10:00", 1), ("09:30", "1"), ("12:00", 1), ("23:30", 1), ("10:00", None), ("10:00", 9)])
        ],
    )
    rows = {r.request_id: (r.stylist_id, r.clashes, r.is_free) for r in requests.check_proposed_times(spark, t).collect()}
    assert rows == {
        0: (1, [2], False), 1: (1, [1], False), 2: (1, [], True), 3: (1, [5], False), 5: (9, [], True),
    }


@pytest.fixture()
def dest():
    return tempfile.mkdtemp(prefix="chairside-writer-")


def _sums(t):
    return (t.clean("customers").agg(F.sum("loyalty_points")).first()[0], t.bookings.count(), t.clean("reviews").count())


def test_merged_profiles_keep_all_points_and_visits(spark, sf_dir, dest):
    stored = Tables(spark, root=sf_dir)
    assert customers.merge_customer_profiles(spark, stored).count() > 0
    folder = apply.merged_profiles_into(spark, sf_dir, dest)
    after = stored.with_frames(**{n: spark.read.parquet(f"{folder}/{n}") for n in ("customers", "bookings", "reviews")})
    assert _sums(after) == _sums(stored)
    assert customers.merge_customer_profiles(spark, after).count() == 0
    gone = customers.merged_profiles(stored).select("customer_id")
    assert after.bookings.join(gone, "customer_id", "left_semi").count() == 0


def test_purged_catalog_leaves_no_lines_of_deleted_services(spark, sf_dir, dest):
    folder = apply.catalog_purge_into(spark, sf_dir, dest)
    read = lambda name: spark.read.parquet(os.path.join(folder, name))
    gone = Tables(spark, root=sf_dir).clean("services").join(read("services"), "id", "left_anti")
    assert gone.count() > 0 and gone.filter(F.col("is_active")).count() == 0
    assert read("booking_services").join(gone, F.col("service_id") == gone["id"], "left_semi").count() == 0


def test_refunds_enter_the_ledger_once(spark, sf_dir, dest):
    folder = apply.refunds_into(spark, sf_dir, dest)
    back = spark.read.parquet(f"{folder}/loyalty_ledger").filter("type = 'adjustment'")
    assert back.count() == back.select("transaction_id").distinct().count() > 0
    assert back.filter("points > 0").count() == 0


def test_loyalty_entries_count_once(spark, sf_dir, dest):
    t = tables(spark, sf_dir)
    ids = [r.id for r in t.clean("customers").limit(3).collect()]
    manual = spark.createDataFrame([(1, ids[0], 500), (2, ids[0], -120), (3, ids[1], 7), (4, -1, 9), (5, None, 9)], "id long, customer_id long, points long")
    rows = {r.customer_id: r for r in loyalty.post_loyalty_entries(spark, t, manual).collect()}
    assert (rows[ids[0]].manual, rows[ids[1]].manual, rows[ids[2]].manual) == (380, 7, 0)
    held = {r.customer_id: r for r in loyalty.loyalty_balances(spark, t).collect()}
    back = {r.customer_id: r.points for r in loyalty.take_back_refunded_points(spark, t).collect()}
    assert set(rows) == set(held)
    for i, r in rows.items():
        assert (r.awarded, r.taken_back) == (held[i].earned + held[i].completion, back.get(i, 0))
        assert r.balance == held[i].balance - r.taken_back + r.manual

    read = lambda folder, name: spark.read.parquet(f"{folder}/{name}")
    folder = apply.loyalty_into(spark, t, manual, dest)
    written = t.with_frames(customers=read(folder, "customers"), loyalty_ledger=read(folder, "loyalty_ledger"))
    assert {(r.awarded, r.taken_back, r.manual) for r in loyalty.post_loyalty_entries(spark, written, manual).collect()} == {(0, 0, 0)}
    again = apply.loyalty_into(spark, written, manual, dest)
    points = lambda at: {r.id: r.loyalty_points for r in read(at, "customers").collect()}
    assert points(again) == points(folder) == {i: r.balance for i, r in rows.items()}
    assert read(again, "loyalty_ledger").count() == read(folder, "loyalty_ledger").count()


def test_a_payment_refunded_twice(spark, dest):
    # Made-up history: paid, refunded, paid and refunded again, posted after each refund.
    steps = [payment(1, s, m, "50000.00") for m, s in enumerate(["pending", "paid", "refunded", "paid", "refunded"])]
    people = dict(bookings=[booking(1, 0, 600)], customers=[dict(id=1, user_id=1, loyalty_points=3, created_at=T0, updated_at=T0)])
    t = make_tables(spark, payments=steps[:3], **people)
    for until in (3, 4, 5, 5):
        t = t.with_frames(payments=make_tables(spark, payments=steps[:until]).raw("payments"))
        folder = apply.loyalty_into(spark, t, dest=dest)
        t = t.with_frames(customers=spark.read.parquet(f"{folder}/customers"), loyalty_ledger=spark.read.parquet(f"{folder}/loyalty_ledger"))
        assert t.clean("customers").first().loyalty_points == (8 if until == 4 else 3)


def test_payments_at_month_ends(spark):
    at = lambda month, day: dict(updated_at=dt.datetime(2025, month, day))
    feed = [payment(1, "pending", 0) | at(1, 5), payment(1, "failed", 0) | at(1, 20), payment(1, "paid", 0, "30000.00") | at(3, 1),
            payment(2, None, 0) | at(1, 31), payment(2, "paid", 0) | at(4, 30), payment(3, "paid", 0) | at(4, 1)]
    t = make_tables(spark, payments=feed[::-1] + feed[:3])
    rows = {(r.month.month, r.payment_status): (r.payments, int(r.amount)) for r in revenue.payment_month_ends(spark, t).collect()}
    assert rows == {
        (1, "failed"): (1, 25000), (1, None): (1, 25000), (2, "failed"): (1, 25000), (2, None): (1, 25000),
        (3, "paid"): (1, 30000), (3, None): (1, 25000), (4, "paid"): (3, 80000)}
    assert revenue.payment_month_ends(spark, make_tables(spark)).count() == 0


def test_customers_who_return(spark):
    visit = lambda i, customer, month, **extra: booking(
        i, hm(9), hm(10), customer=customer, day=dt.date(2024 + (month - 1) // 12, (month - 1) % 12 + 1, 28)) | dict(status="completed") | extra
    rows = [visit(1, 1, 12), visit(2, 1, 12), visit(3, 2, 12), visit(4, 3, 12), visit(5, 1, 13), visit(6, 3, 13), visit(7, 2, 26),
            visit(8, 4, 13), visit(9, 4, 12, status="cancelled")]
    found = customers.customer_retention(spark, make_tables(spark, bookings=rows + rows[:4])).collect()
    assert {(r.cohort.isoformat(), r.months_since): (r.customers, r.cohort_size, str(r.retention)) for r in found} == {
        ("2024-12-01", 0): (3, 3, "1.0000"), ("2024-12-01", 1): (2, 3, "0.6667"), ("2024-12-01", 14): (1, 3, "0.3333"),
        ("2025-01-01", 0): (1, 1, "1.0000")}
