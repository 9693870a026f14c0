"""Straightforward row-by-row Python versions of the order-dependent jobs.

They read the parquet files with pyarrow and walk requests in arrival order,
so they check the set-oriented Spark plans independently.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\Z|^[0-9]{4}/[0-9]{2}/[0-9]{2}\Z")
TIME_RE = re.compile(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\Z")
EMAIL_RE = re.compile(r"^[^@ \t\n\x0b\f\r]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}\Z")
DIGITS = re.compile(r"^[0-9]+\Z")
JS_SPACE = "\t\n\x0b\f\r                  　﻿"


def table(sf_dir, name):
    return pq.read_table(os.path.join(sf_dir, f"{name}.parquet")).to_pylist()


def distinct_by(rows, key):
    seen, out = set(), []
    for r in rows:
        k = key(r)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def requests(sf_dir, method, pattern):
    rx = re.compile(pattern)
    rows = [r for r in distinct_by(table(sf_dir, "api_requests"), lambda r: r["request_id"])
            if r["method"] == method and rx.search(r["path"])]
    return sorted(rows, key=lambda r: (r["ts"], r["request_id"]))


def body(r):
    try:
        b = json.loads(r["body"]) if r["body"] is not None else None
    except ValueError:
        return None
    return b


def as_id(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, str) and DIGITS.match(x):
        return int(x)
    return None


def real_date(s):
    if not isinstance(s, str) or not DATE_RE.match(s):
        return None
    try:
        return dt.datetime.strptime(s.replace("/", "-"), "%Y-%m-%d").date()
    except ValueError:
        return None


def seconds(s):
    if not isinstance(s, str) or not TIME_RE.match(s):
        return None
    h, m = s.split(":")
    return int(h) * 3600 + int(m) * 60


def booking_failures(b):
    if not isinstance(b, dict):
        return [("body", "Invalid JSON")]
    out = []
    if real_date(b.get("booking_date")) is None:
        out.append(("booking_date", "Valid booking date is required"))
    if seconds(b.get("booking_time")) is None:
        out.append(("booking_time", "Valid time format required (HH:MM)"))
    ids = b.get("service_ids")
    if not isinstance(ids, list) or not ids:
        out.append(("service_ids", "At least one service is required"))
    return out


def js_trim(s):
    return s.strip(JS_SPACE)


def signup_failures(b):
    if not isinstance(b, dict):
        return [("body", "Invalid JSON")]
    out = []
    e = b.get("email")
    if not (isinstance(e, str) and EMAIL_RE.match(e)):
        out.append(("email", "Valid email is required"))
    p = b.get("password")
    if not (isinstance(p, str) and len(p) >= 6):
        out.append(("password", "Password must be at least 6 characters"))
    for key, msg in (("full_name", "Full name is required"), ("phone", "Phone number is required")):
        v = b.get(key)
        if not (isinstance(v, str) and js_trim(v)):
            out.append((key, msg))
    return out


def as_number(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return x
    if isinstance(x, str) and re.match(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z", x):
        return float(x)
    return None


def service_failures(b):
    if not isinstance(b, dict):
        return [("body", "Invalid JSON")]
    out = []
    if as_id(b.get("category_id")) is None:
        out.append(("category_id", "Category ID is required"))
    n = b.get("name")
    if not (isinstance(n, str) and js_trim(n)):
        out.append(("name", "Service name is required"))
    p = as_number(b.get("price"))
    if p is None or p < 0:
        out.append(("price", "Price must be a positive number"))
    d = as_id(b.get("duration"))
    if d is None or d < 1:
        out.append(("duration", "Duration must be at least 1 minute"))
    return out


def admit(sf_dir):
    services = {s["id"]: s for s in table(sf_dir, "services")}
    users = {u["id"]: u for u in table(sf_dir, "users")}
    bookable = {s["id"] for s in table(sf_dir, "stylists")
                if s["is_available"] and users.get(s["user_id"], {}).get("is_active")}
    profile = {}
    for c in table(sf_dir, "customers"):
        profile[c["user_id"]] = min(profile.get(c["user_id"], c["id"]), c["id"])
    busy = defaultdict(list)
    for b in distinct_by(table(sf_dir, "bookings"), lambda r: r["id"]):
        if b["stylist_id"] is None or b["end_time"] is None or b["status"] in ("cancelled", "no_show"):
            continue
        e = b["end_time"] + 86400 if b["end_time"] <= b["booking_time"] else b["end_time"]
        busy[(b["stylist_id"], b["booking_date"])].append((b["booking_time"], e))
    out = {}
    for r in requests(sf_dir, "POST", r"^/api/bookings\Z"):
        if r["user_id"] is None:
            continue
        cid = profile.get(r["user_id"])
        b = body(r)
        if booking_failures(b):
            out[r["request_id"]] = ("invalid", cid, None, None, None)
            continue
        ids = {as_id(x) for x in b["service_ids"]} - {None}
        matched = [services[i] for i in ids if i in services and services[i]["is_active"]]
        if not matched:
            out[r["request_id"]] = ("no_services", cid, None, None, None)
            continue
        raw = b.get("stylist_id")
        sid = as_id(raw)
        has = raw is not None and sid != 0
        if has and sid not in bookable:
            out[r["request_id"]] = ("stylist_unavailable", cid, None, None, None)
            continue
        start = seconds(b["booking_time"])
        end = start + 60 * sum(s["duration"] for s in matched)
        price = sum(s["price"] for s in matched)
        if has:
            key = (sid, real_date(b["booking_date"]))
            if any(s < end and start < e for s, e in busy[key]):
                out[r["request_id"]] = ("clash", cid, None, None, None)
                continue
            busy[key].append((start, end))
        out[r["request_id"]] = ("accepted", cid, start, end % 86400, price)
    return out


def cancel(sf_dir):
    profile = {}
    for c in table(sf_dir, "customers"):
        profile[c["user_id"]] = min(profile.get(c["user_id"], c["id"]), c["id"])
    bookings = {b["id"]: dict(b) for b in table(sf_dir, "bookings")}
    out = {}
    for r in requests(sf_dir, "PUT", r"^/api/bookings/[^/]+/cancel\Z"):
        raw = r["path"].split("/")[3]
        bid = int(raw) if DIGITS.match(raw) else None
        b = body(r)
        reason = b.get("cancellation_reason") if isinstance(b, dict) else None
        cid = profile.get(r["user_id"]) if r["user_id"] is not None else None
        if cid is None:
            out[r["request_id"]] = (bid, "no_profile", None)
        elif bid not in bookings or bookings[bid]["customer_id"] != cid:
            out[r["request_id"]] = (bid, "not_found", None)
        elif bookings[bid]["status"] not in ("pending", "confirmed"):
            out[r["request_id"]] = (bid, "not_cancellable", None)
        else:
            bookings[bid]["status"] = "cancelled"
            text = reason if isinstance(reason, str) and reason != "" else "Cancelled by customer"
            out[r["request_id"]] = (bid, "cancelled", text)
    return out


def register(sf_dir):
    taken = {u["email"].strip(" ").lower() for u in table(sf_dir, "users")}
    out = {}
    for r in requests(sf_dir, "POST", r"^/api/auth/register\Z"):
        b = body(r)
        email = b.get("email") if isinstance(b, dict) else None
        email = email.lower() if isinstance(email, str) else None
        role = b.get("role") if isinstance(b, dict) else None
        if signup_failures(b):
            v = "invalid"
        elif role is not None and role != "" and role != "customer":
            v = "role_not_allowed"
        elif email in taken:
            v = "email_taken"
        else:
            v = "registered"
            taken.add(email)
        out[r["request_id"]] = (email, v)
    return out


def status_changes(sf_dir):
    bookings = {b["id"]: b for b in table(sf_dir, "bookings")}
    out = {}
    for r in requests(sf_dir, "PUT", r"^/api/bookings/admin/[^/]+/status\Z"):
        raw = r["path"].split("/")[4]
        bid = int(raw) if DIGITS.match(raw) else None
        b = body(r)
        target = b.get("status") if isinstance(b, dict) else None
        if not (isinstance(target, str) and target in ("pending", "confirmed", "completed", "cancelled")):
            out[r["request_id"]] = (bid, "invalid_status", 0)
        elif bid not in bookings:
            out[r["request_id"]] = (bid, "not_found", 0)
        else:
            pts = int(bookings[bid]["total_price"] // 10000) if target == "completed" else 0
            out[r["request_id"]] = (bid, "applied", pts)
    return out


def service_changes(sf_dir):
    import decimal
    cats = {c["id"] for c in table(sf_dir, "service_categories")}
    svc = {s["id"]: {k: s[k] for k in ("name", "price", "duration", "category_id", "is_active")}
           for s in table(sf_dir, "services")}
    next_id = max(svc) + 1
    api = distinct_by(table(sf_dir, "api_requests"), lambda r: r["request_id"])
    api.sort(key=lambda r: (r["ts"], r["request_id"]))
    for r in api:
        m, p = r["method"], r["path"]
        b = body(r)

        def fields():
            price = as_number(b.get("price"))
            return {"name": b.get("name"),
                    "price": decimal.Decimal(str(price)).quantize(decimal.Decimal("0.01")),
                    "duration": as_id(b.get("duration")), "category_id": as_id(b.get("category_id"))}
        if m == "POST" and p == "/api/services":
            if service_failures(b) or as_id(b.get("category_id")) not in cats:
                continue
            svc[next_id] = dict(fields(), is_active=True)
            next_id += 1
        elif m == "PUT" and re.match(r"^/api/services/[0-9]+\Z", p):
            sid = int(p.split("/")[3])
            if sid not in svc or service_failures(b) or as_id(b.get("category_id")) not in cats:
                continue
            active = b.get("is_active")
            svc[sid] = dict(fields(), is_active=active if isinstance(active, bool) else None)
        elif m == "PATCH" and re.match(r"^/api/services/[0-9]+/toggle-active\Z", p):
            sid = int(p.split("/")[3])
            if sid in svc and svc[sid]["is_active"] is not None:
                svc[sid]["is_active"] = not svc[sid]["is_active"]
        elif m == "DELETE" and re.match(r"^/api/services/[0-9]+\Z", p):
            svc.pop(int(p.split("/")[3]), None)
    return svc


def first_hit_windows(sf_dir, window=900, limit=100):
    rows = distinct_by(table(sf_dir, "api_requests"), lambda r: r["request_id"])
    by_client = defaultdict(list)
    for r in rows:
        ts = r["ts"]
        if ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        by_client[r["client"]].append((ts, r["request_id"]))
    out = {}
    span = dt.timedelta(seconds=window)
    for client, hits in by_client.items():
        hits.sort()
        start, n, blocked = None, 0, None
        for ts, rid in hits:
            if start is None or ts >= start + span:
                if start is not None:
                    out[(client, start)] = (n, max(0, n - limit), blocked)
                start, n, blocked = ts, 0, None
            n += 1
            if n == limit + 1:
                blocked = rid
        out[(client, start)] = (n, max(0, n - limit), blocked)
    return out


def replay(sf_dir):
    """All bookings after the whole log, walked request by request."""
    stored = {b["id"]: dict(b) for b in table(sf_dir, "bookings")}
    services = {s["id"]: s for s in table(sf_dir, "services")}
    users = {u["id"]: u for u in table(sf_dir, "users")}
    bookable = {s["id"] for s in table(sf_dir, "stylists") if s["is_available"] and users.get(s["user_id"], {}).get("is_active")}
    profile = {}
    for c in table(sf_dir, "customers"):
        profile[c["user_id"]] = min(profile.get(c["user_id"], c["id"]), c["id"])
    by_date, new = defaultdict(list), {}
    for b in stored.values():
        by_date[b["booking_date"]].append(b)

    def clashes(sid, date, start, end):
        for b in by_date[date]:
            if b["stylist_id"] != sid or b["end_time"] is None or b["status"] in ("cancelled", "no_show"):
                continue
            e = b["end_time"] + 86400 * (b["end_time"] <= b["booking_time"])
            if b["booking_time"] < end and start < e:
                return True
        return False

    log = requests(sf_dir, "POST", r"^/api/bookings\Z") + requests(sf_dir, "PUT", r"^/api/bookings/(admin/[^/]+/status|[^/]+/cancel)\Z")
    for r in sorted(log, key=lambda r: (r["ts"], r["request_id"])):
        b, parts = body(r), r["path"].split("/")
        if r["method"] == "POST":
            if r["user_id"] is None or booking_failures(b):
                continue
            matched = [services[i] for i in {as_id(x) for x in b["service_ids"]} - {None} if i in services and services[i]["is_active"]]
            sid = as_id(b.get("stylist_id"))
            has = b.get("stylist_id") is not None and sid != 0
            if not matched or has and sid not in bookable:
                continue
            start, date = seconds(b["booking_time"]), real_date(b["booking_date"])
            end = start + 60 * sum(s["duration"] for s in matched)
            if has and clashes(sid, date, start, end):
                continue
            made = dict(customer_id=profile.get(r["user_id"]), stylist_id=sid if has else None, booking_date=date, booking_time=start,
                        end_time=end % 86400, status="pending", total_price=sum(s["price"] for s in matched))
            new[r["request_id"]] = made
            by_date[date].append(made)
        elif parts[-1] == "status":
            found = stored.get(int(parts[4]) if DIGITS.match(parts[4]) else None)
            if found and isinstance(b, dict) and b.get("status") in ("pending", "confirmed", "completed", "cancelled"):
                found["status"] = b["status"]
                if "stylist_id" in b:
                    found["stylist_id"] = as_id(b["stylist_id"])
        else:
            found = stored.get(int(parts[3]) if DIGITS.match(parts[3]) else None)
            cid = profile.get(r["user_id"]) if r["user_id"] is not None else None
            if found and cid is not None and found["customer_id"] == cid and found["status"] in ("pending", "confirmed"):
                found["status"] = "cancelled"
    names = ("customer_id", "stylist_id", "booking_date", "booking_time", "end_time", "status", "total_price")
    return {(source, i): tuple(b[n] for n in names) for source, rows in (("stored", stored), ("request", new)) for i, b in rows.items()}
