"""Small hand-built tables for rule tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from chairside.sources.tables import DECLARED, Tables

T0 = dt.datetime(2025, 1, 1, 8, 0, 0)


def rows_of(spark, name, rows):
    schema = DECLARED[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def make_tables(spark, **tables):
    """Tables from lists of dicts; every declared table not given is empty."""
    frames = {name: rows_of(spark, name, tables.get(name, [])) for name in DECLARED}
    return Tables(spark, frames=frames)


def booking(id, start, end, stylist=1, day=dt.date(2025, 3, 3), status="confirmed", customer=1,
            price="100000.00", **extra):
    row = dict(id=id, customer_id=customer, stylist_id=stylist, booking_date=day,
               booking_time=start, end_time=end, status=status, total_price=Decimal(price),
               created_at=T0, updated_at=T0)
    row.update(extra)
    return row


def hm(h, m=0):
    return h * 3600 + m * 60


def request(rid, method, path, body=None, user=10, minute=0, query=None, client="198.51.100.1"):
    """An API log row; bodies here are made up for the tests."""
    return dict(request_id=rid, ts=T0 + dt.timedelta(minutes=minute), client=client, user_id=user,
                method=method, path=path, query=query,
                body=json.dumps(body) if isinstance(body, (dict, list)) else body)


def payment(id, status, minute, amount="25000.00", booking_id=1, code=None, created_minute=0):
    return dict(id=id, booking_id=booking_id, transaction_code=f"INV/2025/01/01/{id:06d}",
                payment_method="cash", payment_status=status, amount=Decimal(amount),
                discount_amount=Decimal("0.00"), tax_amount=Decimal("0.00"),
                final_amount=Decimal(amount), voucher_code=code,
                created_at=T0 + dt.timedelta(minutes=created_minute),
                updated_at=T0 + dt.timedelta(minutes=minute))
