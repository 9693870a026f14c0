"""Writers publish consistent table sets and are safe to rerun."""

import os
import tempfile

from pyspark.sql import functions as F

from chairside.plans import apply, requests
from chairside.sources.tables import Tables
from tests.builders import make_tables, payment


def _dest():
    return tempfile.mkdtemp(prefix="chairside-writer-")


def test_admission_writer_is_idempotent(spark, tiny_dir):
    dest = _dest()
    first = apply.admit_bookings_into(spark, tiny_dir, dest)
    b1 = spark.read.parquet(f"{first}/bookings")
    accepted = requests.admit_bookings(spark, tiny_dir).filter(F.col("verdict") == "accepted").count()
    base = Tables(spark, root=tiny_dir).bookings.count()
    assert b1.count() == base + accepted
    assert b1.select("id").distinct().count() == b1.count()
    assert b1.filter(F.col("customer_id").isNull()).count() == 0
    lines = spark.read.parquet(f"{first}/booking_services")
    assert lines.select("id").distinct().count() == lines.count()
    again = apply.admit_bookings_into(spark, tiny_dir, dest)
    assert spark.read.parquet(f"{again}/bookings").exceptAll(b1).count() == 0
    q = spark.read.parquet(f"{first}/booking_quarantine").count()
    total = requests.admit_bookings(spark, tiny_dir).count()
    assert q == total - accepted


def test_service_writer_drops_lines_of_deleted_services(spark, sf_dir):
    dest = apply.service_changes_into(spark, sf_dir, _dest())
    services = spark.read.parquet(f"{dest}/services")
    lines = spark.read.parquet(f"{dest}/booking_services")
    stored = Tables(spark, root=sf_dir)
    gone = stored.clean("services").join(services, "id", "left_anti").select(F.col("id").alias("service_id"))
    assert gone.count() > 0
    assert lines.join(gone, "service_id", "left_semi").count() == 0
    assert stored.booking_services.join(gone, "service_id", "left_anti").count() == lines.count()


def test_cascade_writer_leaves_no_orphans(spark, tiny_dir):
    dest = apply.cascade_into(spark, tiny_dir, _dest())
    r = lambda n: spark.read.parquet(os.path.join(dest, n))
    users, customers, stylists, b = r("users"), r("customers"), r("stylists"), r("bookings")
    removed = Tables(spark, root=tiny_dir).clean("users").join(users, "id", "left_anti").select("id")
    assert customers.join(removed.withColumnRenamed("id", "user_id"), "user_id", "left_semi").count() == 0
    gone_st = Tables(spark, root=tiny_dir).clean("stylists").join(stylists, "id", "left_anti").select(
        F.col("id").alias("stylist_id"))
    assert b.join(gone_st, "stylist_id", "left_semi").count() == 0


def test_status_writer_adds_completion_points(spark, tiny_dir):
    dest = apply.status_changes_into(spark, tiny_dir, _dest())
    after = {r.id: r.loyalty_points for r in spark.read.parquet(f"{dest}/customers").collect()}
    before = {r.id: (r.loyalty_points or 0) for r in Tables(spark, root=tiny_dir).clean("customers").collect()}
    awarded = requests.apply_status_changes(spark, tiny_dir).agg(F.sum("points")).collect()[0][0] or 0
    owners = Tables(spark, root=tiny_dir).bookings.select(F.col("id").alias("booking_id"), "customer_id")
    to_known = (requests.apply_status_changes(spark, tiny_dir).join(owners, "booking_id")
                .join(Tables(spark, root=tiny_dir).clean("customers").select(F.col("id").alias("customer_id")),
                      "customer_id", "left_semi").agg(F.sum("points")).collect()[0][0] or 0)
    assert sum(after.values()) - sum(before.values()) == to_known <= awarded


def test_every_writer_publishes_a_consistent_set(spark, tiny_dir):
    from chairside.sources.schemas import SCHEMAS
    checks = {
        apply.signups_into: ("users", "customers", "signup_quarantine"),
        apply.profile_edits_into: ("users", "customers"),
        apply.cancellations_into: ("bookings", "cancel_quarantine"),
        apply.backfill_into: ("customers",),
        apply.codes_into: ("bookings",),
        apply.voucher_usage_into: ("vouchers", "voucher_usage"),
        apply.outbox_into: ("outbox",),
        apply.payment_snapshot_into: ("payments",),
    }
    for writer, names in checks.items():
        folder = writer(spark, tiny_dir, _dest())
        assert sorted(os.listdir(folder)) == sorted(names), writer.__name__
        for n in names:
            df = spark.read.parquet(f"{folder}/{n}")
            if n in SCHEMAS:
                declared = [f.name for f in SCHEMAS[n].fields]
                assert [f.name for f in df.schema.fields][:len(declared)] == declared
                assert df.select("id").distinct().count() == df.count(), (writer.__name__, n)
    for kind in ("bookings", "signups", "services"):
        folder = apply.validated_requests_into(spark, tiny_dir, kind, _dest())
        acc = spark.read.parquet(f"{folder}/accepted").count()
        quar = spark.read.parquet(f"{folder}/quarantined").count()
        assert acc + quar > 0


def test_codes_writer_fills_every_code(spark, tiny_dir):
    folder = apply.codes_into(spark, tiny_dir, _dest())
    b = spark.read.parquet(f"{folder}/bookings")
    assert b.filter(F.col("booking_code").isNull()).count() == 0


def test_snapshot_upsert_keeps_untouched_rows(spark, tiny_dir):
    from chairside.plans.revenue import transaction_snapshot
    dest = _dest()
    first = apply.payment_snapshot_into(spark, tiny_dir, dest)
    snap = spark.read.parquet(f"{first}/payments")
    newer = (snap.limit(3).drop("version_count")
             .withColumn("updated_at", F.col("updated_at") + F.expr("INTERVAL 1 DAY"))
             .withColumn("payment_status", F.lit("refunded")))
    second = apply.payment_snapshot_into(spark, tiny_dir, dest, appended=newer)
    after = spark.read.parquet(f"{second}/payments")
    changed = {r.id for r in newer.collect()}
    assert after.count() == snap.count()
    assert {r.id for r in after.filter(F.col("payment_status") == "refunded").collect()} >= changed
    same = after.filter(~F.col("id").isin(list(changed))).drop("version_count")
    assert same.exceptAll(transaction_snapshot(spark, tiny_dir).drop("version_count")
                          .filter(~F.col("id").isin(list(changed)))).count() == 0


def test_an_old_version_delivered_again_counts_once(spark, scratch):
    versions = make_tables(spark, payments=[payment(1, "pending", 0), payment(1, "paid", 5), payment(2, "pending", 1)]).raw("payments")
    late = make_tables(spark, payments=[payment(1, "pending", 0), payment(1, "failed", 3), payment(3, "paid", 9)]).raw("payments")
    folder = apply.payment_snapshot_into(spark, {"payments": versions}, scratch)
    for _ in range(2):
        folder = apply.payment_snapshot_into(spark, {"payments": versions}, scratch, appended=late)
        rows = {r.id: (r.payment_status, r.version_count) for r in spark.read.parquet(f"{folder}/payments").collect()}
        assert rows == {1: ("paid", 3), 2: ("pending", 1), 3: ("paid", 1)}
