"""Change primitives: append with defaults, keyed patches, toggles, lookups, pages."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from chairside.operators.changes import append_rows, lookup_rows, paginate, patch_rows, toggle_flags
from tests.builders import T0, booking, hm, rows_of


def test_append_fills_defaults_and_ids(spark):
    table = rows_of(spark, "bookings", [booking(7, hm(9), hm(10))])
    new = spark.createDataFrame([(3, 1, dt.date(2025, 3, 3), hm(11), Decimal("5.00")),
                                 (9, 2, dt.date(2025, 3, 4), hm(12), Decimal("6.00"))],
                                "seq bigint, customer_id bigint, booking_date date, booking_time int, "
                                "total_price decimal(10,2)")
    out = {r.id: r for r in append_rows(table, new, "bookings", as_of=T0).collect()}
    assert set(out) == {7, 10, 16}
    assert out[10].status == "pending" and out[10].created_at == T0 and out[10].stylist_id is None


def test_patch_latest_field_wins_and_null_overwrites(spark):
    table = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id bigint, name string, phone string")
    patches = spark.createDataFrame(
        [(1, 1, ["name"], "first", None), (1, 3, ["name"], "third", None), (1, 2, ["phone"], None, None),
         (2, 5, ["phone"], "ignored-name", "z")],
        "id bigint, seq bigint, fields array<string>, name string, phone string")
    got = {r.id: (r.name, r.phone) for r in patch_rows(table, patches).collect()}
    assert got == {1: ("third", None), 2: ("b", "z")}


def test_toggles_by_parity(spark):
    table = spark.createDataFrame([(1, True), (2, True), (3, None)], "id bigint, is_active boolean")
    toggles = spark.createDataFrame([(1,), (2,), (2,), (3,)], "id bigint")
    got = {r.id: r.is_active for r in toggle_flags(table, toggles, "is_active").collect()}
    assert got == {1: False, 2: True, 3: None}


def test_lookup_and_pages(spark):
    df = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, 30)], "id bigint, user_id bigint")
    keys = spark.createDataFrame([(10,), (10,), (30,), (99,)], "user_id bigint")
    assert sorted(r.id for r in lookup_rows(df, keys, "user_id").collect()) == [1, 2, 4]
    assert sorted(r.id for r in lookup_rows(df, keys, "user_id", single=True).collect()) == [1, 4]
    rows, totals = paginate(df, [F.col("id").desc()], page=2, size=3)
    assert [r.id for r in rows.collect()] == [1]
    assert tuple(totals.collect()[0]) == (4, 2)
