"""Business rules on small hand-built tables, including odd rows."""

import datetime as dt
from decimal import Decimal

from chairside.plans import customers, dashboard, loyalty, quality, requests, vouchers
from tests.builders import T0, booking, hm, make_tables, payment, request


def test_admission_is_order_dependent(spark):
    t = make_tables(
        spark,
        users=[dict(id=10, role="customer", email="a@example.com", name="A", is_active=True),
               dict(id=20, role="stylist", email="s@example.com", name="S", is_active=True)],
        customers=[dict(id=5, user_id=10, created_at=T0, updated_at=T0),
                   dict(id=3, user_id=10, created_at=T0, updated_at=T0)],
        stylists=[dict(id=1, user_id=20, is_available=True, created_at=T0, updated_at=T0)],
        services=[dict(id=7, name="Cut", price=Decimal("50000.00"), duration=60, is_active=True),
                  dict(id=8, name="Old", price=Decimal("1.00"), duration=30, is_active=False)],
        api_requests=[
            request(1, "POST", "/api/bookings", dict(service_ids=[7], stylist_id=1, booking_date="2025-03-03", booking_time="09:00"), minute=1),
            request(2, "POST", "/api/bookings", dict(service_ids=["7", 7], stylist_id="1", booking_date="2025/03/03", booking_time="9:30"), minute=2),
            request(3, "POST", "/api/bookings", dict(service_ids=[7], stylist_id=1, booking_date="2025-03-03", booking_time="10:00"), minute=3),
            request(4, "POST", "/api/bookings", dict(service_ids=[8, 99], booking_date="2025-03-03", booking_time="11:00"), minute=4),
            request(5, "POST", "/api/bookings", dict(service_ids=[7], stylist_id=2, booking_date="2025-03-03", booking_time="11:00"), minute=5),
            request(6, "POST", "/api/bookings", dict(service_ids=[7], booking_date="2025-02-30", booking_time="09:30\n"), minute=6),
            request(7, "POST", "/api/bookings", '{"service_ids": [7', minute=7),
            request(8, "POST", "/api/bookings", dict(service_ids=[7], stylist_id=0, booking_date="2025-03-03", booking_time="23:30"), minute=8),
            request(9, "POST", "/api/bookings", dict(service_ids=[7], booking_date="2025-03-03", booking_time="10:00"), user=None, minute=9),
        ])
    got = {r.request_id: (r.verdict, r.customer_id, r.start_time, r.end_time, r.total_price)
           for r in requests.admit_bookings(spark, t).collect()}
    assert got[1] == ("accepted", 3, hm(9), hm(10), Decimal("50000.00"))
    assert got[2][0] == "clash"
    assert got[3] == ("accepted", 3, hm(10), hm(11), Decimal("50000.00"))
    assert got[4][0] == "no_services"
    assert got[5][0] == "stylist_unavailable"
    assert got[6][0] == "invalid" and got[7][0] == "invalid"
    assert got[8] == ("accepted", 3, hm(23, 30), hm(0, 30), Decimal("50000.00"))
    assert 9 not in got
    fails = {(r.request_id, r.field) for r in requests.validate_booking_requests(spark, t).collect()}
    assert fails == {(6, "booking_date"), (6, "booking_time"), (7, "body")}


def test_week_number_counts_sundays_and_ignores_year(spark):
    t = make_tables(spark, bookings=[
        booking(1, hm(9), hm(10), day=dt.date(2024, 10, 20)),
        booking(2, hm(9), hm(10), day=dt.date(2025, 10, 19), status="Completed"),
        booking(3, hm(9), hm(10), day=dt.date(2025, 10, 18), status="completed"),
    ])
    r = dashboard.booking_stats(spark, t, as_of=dt.date(2025, 10, 19)).collect()[0]
    # 2025-10-19 is a Sunday and opens week 42; 2024-10-20 is in week 42 of 2024.
    assert (r.total_bookings, r.completed, r.today, r.this_week, r.this_month) == (3, 1, 1, 2, 3)


def test_empty_tables(spark):
    t = make_tables(spark)
    k = dashboard.dashboard_kpis(spark, t).collect()[0]
    assert k.total_bookings == 0 and k.total_revenue == Decimal("0.00") and k.month_revenue == 0
    s = dashboard.booking_stats(spark, t).collect()[0]
    assert s.total_bookings == 0 and s.pending is None and s.total_revenue is None


def test_fanout_weights(spark):
    t = make_tables(
        spark,
        customers=[dict(id=1, user_id=1, created_at=T0, updated_at=T0),
                   dict(id=2, user_id=2, created_at=T0, updated_at=T0)],
        bookings=[booking(1, hm(9), hm(10), status="completed")],
        payments=[payment(1, "paid", 1, amount="100.00"), payment(2, "paid", 1, amount="50.00")],
        reviews=[dict(id=1, booking_id=1, customer_id=1, rating=5, created_at=T0, updated_at=T0),
                 dict(id=2, booking_id=1, customer_id=1, rating=3, created_at=T0, updated_at=T0)])
    got = {r.customer_id: (r.total_bookings, r.total_spent, r.average_rating)
           for r in customers.customer_statistics(spark, t).collect()}
    assert got == {1: (4, Decimal("300.00"), Decimal("4.0000")), 2: (0, Decimal("0.00"), None)}


def test_points_on_each_move_into_paid(spark):
    t = make_tables(spark, bookings=[booking(1, hm(9), hm(10), customer=7)], payments=[
        payment(1, "pending", 1), payment(1, "paid", 2), payment(1, "paid", 3),
        payment(1, "refunded", 4), payment(1, "paid", 5), payment(1, "paid", 5),
        payment(2, "paid", 1, booking_id=99)])
    got = sorted((r.transaction_id, r.updated_at, r.customer_id, r.points)
                 for r in loyalty.payment_loyalty_ledger(spark, t).collect())
    assert got == [(1, T0 + dt.timedelta(minutes=2), 7, 2), (1, T0 + dt.timedelta(minutes=5), 7, 2)]


def test_tier_thresholds(spark):
    rows, bid = [], 0
    for cust, n in ((1, 9), (2, 10), (3, 49), (4, 50)):
        for _ in range(n):
            bid += 1
            rows.append(booking(bid, hm(9), hm(10), customer=cust, status="completed"))
    rows.append(booking(999, hm(9), hm(10), customer=1, status="cancelled"))
    t = make_tables(spark, bookings=rows, customers=[
        dict(id=c, user_id=c, membership_tier=tier, created_at=T0, updated_at=T0)
        for c, tier in ((1, "bronze"), (2, None), (3, "gold"), (4, "gold"), (5, "platinum"))])
    got = {r.customer_id: (r.counted, r.tier, r.changed)
           for r in customers.membership_tiers(spark, t).collect()}
    assert got == {1: (9, "bronze", False), 2: (10, "silver", True), 3: (49, "silver", True),
                   4: (50, "gold", False), 5: (0, "bronze", True)}


def test_discount_decimals_and_voucher_dates(spark):
    day = dt.date(2025, 1, 1)
    t = make_tables(
        spark,
        bookings=[booking(1, hm(9), hm(10))],
        vouchers=[
            dict(id=1, code="P29", name="p", discount_type="percentage", discount_value=Decimal("29.00"),
                 max_usage=0, usage_count=0, valid_from=day, valid_until=dt.date(2025, 12, 31), is_active=True),
            dict(id=2, code="LASTDAY", name="l", discount_type="fixed", discount_value=Decimal("500.00"),
                 valid_from=day, valid_until=dt.date(2025, 1, 1), is_active=True),
            dict(id=3, code="BIG", name="b", discount_type="fixed", discount_value=Decimal("900.00"),
                 valid_from=day, valid_until=dt.date(2025, 12, 31), is_active=True)],
        payments=[payment(1, "paid", 1, amount="100.00", code=" p29 "),
                  payment(2, "paid", 1, amount="100.00", code="LASTDAY", created_minute=240),
                  payment(3, "paid", 1, amount="100.00", code="BIG"),
                  payment(4, "paid", 1, amount="100.00", code="NOPE")])
    got = {r.transaction_id: (r.verdict, r.discount, r.net, r.points)
           for r in vouchers.price_discounts(spark, t).collect()}
    assert got[1] == ("valid", Decimal("29.00"), Decimal("71.00"), 0)
    assert got[2][0] == "expired"
    assert got[3] == ("valid", Decimal("900.00"), Decimal("-800.00"), -8)
    assert got[4][0] == "not_found"
    t2 = t.with_frames(customers=make_tables(spark, customers=[
        dict(id=1, user_id=1, created_at=T0, updated_at=T0)]).raw("customers"))
    listed = {r.voucher_id for r in vouchers.eligible_vouchers(spark, t2, as_of=day).collect()}
    assert listed == {2, 3}


def test_code_backfill_skips_used_suffixes(spark):
    made = dt.datetime(2025, 1, 1, 10)
    rows = [booking(i, hm(9), hm(10), created_at=made, booking_code=c) for i, c in
            ((1, "BK2501010000"), (2, "BK2501010001"), (3, "BK2501010003"), (4, None), (5, None),
             (6, "BK2501010001"), (7, None))]
    rows[-1]["created_at"] = dt.datetime(2025, 1, 2, 1)
    t = make_tables(spark, bookings=rows)
    got = {r.id: r.booking_code for r in quality.assign_document_codes(spark, t).collect()}
    assert got == {4: "BK2501010002", 5: "BK2501010004", 7: "BK2501020000"}


def test_cascade_sets_stylist_null(spark):
    t = make_tables(
        spark,
        users=[dict(id=1, role="stylist", email="s", name="s", is_active=False),
               dict(id=2, role="customer", email="c", name="c", is_active=True)],
        customers=[dict(id=1, user_id=2, created_at=T0, updated_at=T0)],
        stylists=[dict(id=1, user_id=1, created_at=T0, updated_at=T0)],
        bookings=[booking(1, hm(9), hm(10), stylist=1)],
        reviews=[dict(id=1, booking_id=1, customer_id=1, stylist_id=1, rating=5, created_at=T0, updated_at=T0)])
    got = {r.table: (r.rows_deleted, r.rows_nulled, r.rows_left)
           for r in quality.delete_cascade(spark, t).collect()}
    assert got["users"] == (1, 0, 1) and got["stylists"] == (1, 0, 0)
    assert got["bookings"] == (0, 1, 1) and got["reviews"] == (0, 1, 1)
