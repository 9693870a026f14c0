"""Request-log jobs against row-by-row Python versions (sf0.01)."""

import datetime as dt
import decimal

import pytest

from chairside.plans import requests as R
from tests import bruteforce as bf
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request):
    import os
    return os.path.join(data_root(), request.param)


def _dec(x):
    return None if x is None else decimal.Decimal(x).normalize()


def test_validate_booking_requests(spark, sf_dir):
    got = {(r.request_id, r.field, r.message) for r in R.validate_booking_requests(spark, sf_dir).collect()}
    want = {(r["request_id"], f, m) for r in bf.requests(sf_dir, "POST", r"^/api/bookings\Z")
            for f, m in bf.booking_failures(bf.body(r))}
    assert got == want and want


def test_validate_signups(spark, sf_dir):
    got = {(r.request_id, r.field, r.message) for r in R.validate_signups(spark, sf_dir).collect()}
    want = {(r["request_id"], f, m) for r in bf.requests(sf_dir, "POST", r"^/api/auth/register\Z")
            for f, m in bf.signup_failures(bf.body(r))}
    assert got == want and want


def test_validate_service_requests(spark, sf_dir):
    got = {(r.request_id, r.field, r.message) for r in R.validate_service_requests(spark, sf_dir).collect()}
    rows = (bf.requests(sf_dir, "POST", r"^/api/services\Z")
            + bf.requests(sf_dir, "PUT", r"^/api/services/[0-9]+\Z"))
    want = {(r["request_id"], f, m) for r in rows for f, m in bf.service_failures(bf.body(r))}
    assert got == want


def test_admit_bookings(spark, sf_dir):
    got = {r.request_id: (r.verdict, r.customer_id, r.start_time, r.end_time, _dec(r.total_price))
           for r in R.admit_bookings(spark, sf_dir).collect()}
    want = {k: (v[0], v[1], v[2], v[3], _dec(v[4])) for k, v in bf.admit(sf_dir).items()}
    assert got == want
    assert {v[0] for v in want.values()} >= {"accepted", "clash", "invalid", "no_services"}


def test_booking_request_funnel_adds_up(spark, sf_dir):
    rows = R.booking_request_funnel(spark, sf_dir).collect()
    for r in rows:
        assert r.requests == r.invalid + r.no_services + r.stylist_unavailable + r.clash + r.accepted
    assert sum(r.requests for r in rows) == len(bf.admit(sf_dir))


def test_quote_bookings(spark, sf_dir):
    services = {s["id"]: s for s in bf.table(sf_dir, "services")}
    want = {}
    for r in bf.requests(sf_dir, "POST", r"^/api/bookings\Z"):
        b = bf.body(r)
        if not isinstance(b, dict) or not isinstance(b.get("service_ids"), list):
            continue
        ids = {bf.as_id(x) for x in b["service_ids"]} - {None}
        m = [services[i] for i in ids if i in services and services[i]["is_active"]]
        start = bf.seconds(b.get("booking_time"))
        if m:
            mins = sum(s["duration"] for s in m)
            end = None if start is None else (start + 60 * mins) % 86400
            want[r["request_id"]] = (len(m), _dec(sum(s["price"] for s in m)), mins, end, True)
        else:
            want[r["request_id"]] = (0, None, None, None, False)
    got = {r.request_id: (r.matched, _dec(r.total_price), r.total_minutes, r.end_time, r.quoted)
           for r in R.quote_bookings(spark, sf_dir).collect()}
    assert got == want


def test_cancel_bookings(spark, sf_dir):
    got = {r.request_id: (r.booking_id, r.verdict, r.reason) for r in R.cancel_bookings(spark, sf_dir).collect()}
    assert got == bf.cancel(sf_dir)


def test_register_customers(spark, sf_dir):
    got = {r.request_id: (r.email, r.verdict) for r in R.register_customers(spark, sf_dir).collect()}
    assert got == bf.register(sf_dir)


def test_apply_status_changes(spark, sf_dir):
    got = {r.request_id: (r.booking_id, r.verdict, r.points)
           for r in R.apply_status_changes(spark, sf_dir).collect()}
    assert got == bf.status_changes(sf_dir)


def test_apply_service_changes(spark, sf_dir):
    got = {r.id: {"name": r.name, "price": r.price, "duration": r.duration,
                  "category_id": r.category_id, "is_active": r.is_active}
           for r in R.apply_service_changes(spark, sf_dir).collect()}
    want = bf.service_changes(sf_dir)
    assert set(got) == set(want)
    for k in want:
        w = dict(want[k])
        w["price"] = _dec(w["price"])
        g = dict(got[k])
        g["price"] = _dec(g["price"])
        assert g == w, (k, g, w)


def test_upsert_profiles_latest_valid_edit(spark, sf_dir):
    got = {r.user_id: r for r in R.upsert_profiles(spark, sf_dir).collect()}
    latest = {}
    for r in bf.requests(sf_dir, "PUT", r"^/api/profile\Z"):
        b = bf.body(r)
        if r["user_id"] is None or not isinstance(b, dict) or not isinstance(b.get("name"), str):
            continue
        dob = b.get("date_of_birth")
        if not (dob is None or dob == "" or (isinstance(dob, str) and
                                             __import__("re").match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\Z", dob)
                                             and bf.real_date(dob))):
            continue
        g = b.get("gender")
        if not (g is None or g in ("", "male", "female", "other")):
            continue
        latest[r["user_id"]] = b
    assert set(got) == set(latest)
    for uid, b in latest.items():
        row = got[uid]
        assert row.name == b["name"]
        assert row.address == (b.get("address") or None)
        assert row.gender == (b.get("gender") or None)
        want_dob = dt.date.fromisoformat(b["date_of_birth"]) if b.get("date_of_birth") else None
        assert row.date_of_birth == want_dob
