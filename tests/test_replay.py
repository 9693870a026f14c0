"""The booking log replayed in one order."""

import os
from decimal import Decimal

import pytest

from chairside.plans.apply import booking_log_into
from chairside.plans.replay import replay_booking_log
from tests import bruteforce as bf
from tests.builders import T0, booking, hm, make_tables, request
from tests.conftest import data_root


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_replay_matches_a_walk_through_the_log(spark, size):
    sf_dir = os.path.join(data_root(), size)
    rows = replay_booking_log(spark, sf_dir).collect()
    got = {(r.source, r.id): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) and got == bf.replay(sf_dir)


def small(spark):
    """Made-up requests around one booking, 10 to 11 o'clock with stylist 1."""
    ask = lambda i, minute, stylist=1: request(
        i, "POST", "/api/bookings", dict(booking_date="2025-03-03", booking_time="10:00", service_ids=[1], stylist_id=stylist), minute=minute)
    status = lambda i, minute, **body: request(i, "PUT", "/api/bookings/admin/1/status", body, minute=minute)
    cancel = lambda i, minute: request(i, "PUT", "/api/bookings/1/cancel", {}, minute=minute)
    person = dict(is_available=True, is_active=True, created_at=T0, updated_at=T0)
    return make_tables(
        spark, bookings=[booking(1, hm(10), hm(11))] * 2, users=[person | dict(id=i) for i in (10, 11, 12)],
        customers=[dict(id=1, user_id=10, created_at=T0, updated_at=T0)], stylists=[person | dict(id=1, user_id=11), person | dict(id=2, user_id=12)],
        services=[dict(id=1, name="Cut", price=Decimal("5.00"), duration=30, is_active=True)],
        api_requests=[
            ask(1, 0), status(2, 1, status="confirmed", stylist_id=2), ask(3, 2), ask(4, 3, 2), cancel(5, 4), cancel(6, 5), ask(7, 6, 2),
            status(8, 7, status="completed"), cancel(9, 8), status(10, 9, status="pending"), cancel(11, 10), status(12, 11, status="no"), ask(13, 12)])


def test_a_new_booking_meets_the_calendar_of_its_moment(spark, scratch):
    rows = {(r.source, r.id): (r.stylist_id, r.status) for r in replay_booking_log(spark, small(spark)).collect()}
    assert rows == {("stored", 1): (2, "cancelled"), ("request", 3): (1, "pending"), ("request", 7): (2, "pending")}

    folder = booking_log_into(spark, small(spark), scratch)
    read = lambda name: spark.read.parquet(f"{folder}/{name}").collect()
    assert {r.request_id: r.verdict for r in read("booking_quarantine")} == {
        1: "clash", 4: "clash", 6: "not_cancellable", 9: "not_cancellable", 12: "invalid_status", 13: "clash"}
    assert {(r.id, r.status, r.cancellation_reason) for r in read("bookings")} == {
        (1, "cancelled", "Cancelled by customer"), (4, "pending", None), (8, "pending", None)}
    assert {r.booking_id for r in read("booking_services")} == {4, 8}


def test_an_empty_log_changes_nothing(spark):
    assert replay_booking_log(spark, make_tables(spark)).count() == 0
    rows = replay_booking_log(spark, make_tables(spark, bookings=[booking(1, hm(10), None, None)])).collect()
    assert [(r.source, r.id, r.status) for r in rows] == [("stored", 1, "confirmed")]
