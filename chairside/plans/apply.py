"""Writers: apply each batch job to the tables and publish the new states together.

Every writer computes the new versions of the tables its job changes and
publishes them as one set with ``store.publish`` (staged, then moved into
place), plus a quarantine table of rejected requests where the job has
one.  A writer never overwrites its input; rerunning it after a stop
republishes the same set, so no request is applied twice.  Each returns
the published folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.columns import counted, tier_of
from chairside.plans import quality, requests
from chairside.plans.customers import as_customer_rows, new_profiles_for
from chairside.plans.params import REPORT_TIME
from chairside.sources.schemas import SCHEMAS
from chairside.sources.store import fresh_folder, publish
from chairside.sources.tables import tables


def _shape(df: DataFrame, name: str) -> DataFrame:
    return df.select([(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in SCHEMAS[name].fields])


def _quarantine(verdicts: DataFrame, api: DataFrame, ok: str) -> DataFrame:
    rejected = verdicts.filter(F.col("verdict") != ok).select("request_id", "verdict")
    return rejected.join(api.select("request_id", "ts", "user_id", "path", "body"), "request_id")


def _dest(spark, dest, label):
    return dest or fresh_folder(spark, label)


def admit_bookings_into(spark: SparkSession, source, dest: str | None = None, as_of=REPORT_TIME) -> str:
    """Create missing profiles for requesting users, append accepted bookings as
    pending with one line per matched service, and quarantine the rest.

    New ids derive from request ids, so a rerun over the same log yields the
    same rows and admits no request twice.
    """
    t = tables(spark, source)
    v = requests.admission_verdicts(t)
    return publish(spark, _dest(spark, dest, "admitted"), _admitted(t, t.bookings, v, as_of) | {
        "booking_quarantine": _quarantine(v, t.api_requests, "accepted")})


def _admitted(t, bookings: DataFrame, verdicts: DataFrame, as_of) -> dict[str, DataFrame]:
    """The tables with accepted bookings, their lines and missing profiles of those who asked for one."""
    users = t.clean("users").join(
        requests.booking_requests(t).select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    profiles = as_customer_rows(new_profiles_for(users, t.clean("customers"), as_of))
    new_b, new_l = requests.admitted_rows(t, verdicts, profiles)
    return {
        "customers": _shape(t.clean("customers"), "customers").unionByName(profiles),
        "bookings": _shape(bookings, "bookings").unionByName(_shape(new_b, "bookings")),
        "booking_services": _shape(t.booking_services, "booking_services").unionByName(_shape(new_l, "booking_services"))}


def booking_log_into(spark: SparkSession, source, dest: str | None = None, as_of=REPORT_TIME) -> str:
    """Write all bookings as the whole log leaves them, new ones with their lines, and
    quarantine the requests that changed nothing."""
    from chairside.plans.replay import refused_requests, replayed
    t = tables(spark, source)
    stored, v, history = replayed(t)
    return publish(spark, _dest(spark, dest, "booking-log"), _admitted(t, stored, v, as_of) | {
        "booking_quarantine": _quarantine(refused_requests(t, v, history), t.api_requests, "")})


def status_changes_into(spark: SparkSession, source, dest: str | None = None) -> str:
    """Write each booking's last applied status (and stylist change), add the
    completion points to the owners' loyalty points, recompute the tier of
    customers with an applied confirmed or completed change, quarantine the
    rejected requests."""
    t = tables(spark, source)
    v = requests.status_change_verdicts(t)
    bookings = requests.bookings_after_status_changes(t, v)
    owners = t.bookings.select(F.col("id").alias("booking_id"), "customer_id")
    applied = v.filter(F.col("verdict") == "applied").join(owners, "booking_id")
    points = applied.groupBy("customer_id").agg(F.sum("points").alias("_pts"))
    refresh = (applied.filter(F.col("target").isin("confirmed", "completed"))
               .select("customer_id").distinct().withColumn("_refresh", F.lit(True)))
    n = bookings.filter(counted("status")).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    c = (t.clean("customers").withColumnRenamed("id", "customer_id")
         .join(points, "customer_id", "left").join(refresh, "customer_id", "left").join(n, "customer_id", "left"))
    c = (c.withColumn("loyalty_points", F.coalesce("loyalty_points", F.lit(0)) + F.coalesce("_pts", F.lit(0)))
         .withColumn("membership_tier", F.when(F.col("_refresh"), tier_of(F.coalesce("_n", F.lit(0))))
                     .otherwise(F.col("membership_tier")))
         .withColumnRenamed("customer_id", "id"))
    return publish(spark, _dest(spark, dest, "status-changes"), {
        "bookings": _shape(bookings, "bookings"), "customers": _shape(c, "customers"),
        "status_quarantine": _quarantine(v, t.api_requests, "applied")})


def cancellations_into(spark: SparkSession, source, dest: str | None = None) -> str:
    """Write cancelled bookings with their reason; quarantine refused requests."""
    t = tables(spark, source)
    v = requests.cancellation_verdicts(t)
    return publish(spark, _dest(spark, dest, "cancellations"), {
        "bookings": _shape(requests.bookings_after_cancellations(t, v), "bookings"),
        "cancel_quarantine": _quarantine(v, t.api_requests, "cancelled")})


def signups_into(spark: SparkSession, source, dest: str | None = None) -> str:
    """Append registered users and their bronze profiles; quarantine the rest."""
    t = tables(spark, source)
    v = requests.signup_verdicts(t)
    users, profiles = requests.registered_rows(t, v)
    return publish(spark, _dest(spark, dest, "signups"), {
        "users": _shape(t.clean("users"), "users").unionByName(_shape(users, "users")),
        "customers": _shape(t.clean("customers"), "customers").unionByName(_shape(profiles, "customers")),
        "signup_quarantine": _quarantine(v, t.api_requests, "registered")})


def profile_edits_into(spark: SparkSession, source, dest: str | None = None) -> str:
    """Update users' name and phone, every profile of each user, and insert
    missing profiles."""
    t = tables(spark, source)
    users, customers = requests.profiles_after_edits(t, requests.profile_edits(t))
    return publish(spark, _dest(spark, dest, "profile-edits"), {
        "users": _shape(users, "users"), "customers": _shape(customers, "customers")})


def service_changes_into(spark: SparkSession, source, dest: str | None = None, as_of=REPORT_TIME) -> str:
    """Write the new service catalog and drop the booking lines of deleted
    services; booking totals are left unchanged."""
    t = tables(spark, source)
    services, deleted = requests.services_after_changes(t)
    stored = t.clean("services").drop("name", "price", "duration", "category_id", "is_active", "description")
    full = services.join(stored, "id", "left").withColumn(
        "created_at", F.coalesce("created_at", F.lit(REPORT_TIME).cast("timestamp"))).withColumn(
        "updated_at", F.coalesce("updated_at", F.lit(REPORT_TIME).cast("timestamp")))
    lines = t.booking_services.join(deleted.withColumnRenamed("id", "service_id"), "service_id", "left_anti")
    return publish(spark, _dest(spark, dest, "service-changes"), {
        "services": _shape(full, "services"), "booking_services": _shape(lines, "booking_services")})


def cascade_into(spark: SparkSession, source, dest: str | None = None) -> str:
    """Delete deactivated users and write the remaining tables, with no kept row
    referring to a removed one along the followed keys."""
    t = tables(spark, source)
    kept, _ = quality.cascade_delete(t, t.clean("users").filter(F.col("is_active") == F.lit(False)))
    return publish(spark, _dest(spark, dest, "cascade"), {n: _shape(df, n) for n, df in kept.items()})


def backfill_into(spark: SparkSession, source, dest: str | None = None, as_of=REPORT_TIME) -> str:
    """Append a bronze, zero-point profile for every user without one."""
    t = tables(spark, source)
    new = as_customer_rows(new_profiles_for(t.clean("users"), t.clean("customers"), as_of))
    return publish(spark, _dest(spark, dest, "backfill"), {
        "customers": _shape(t.clean("customers"), "customers").unionByName(new)})


def codes_into(spark: SparkSession, source, dest: str | None = None) -> str:
    """Write bookings with the backfilled codes."""
    t = tables(spark, source)
    codes = quality.missing_codes(t.bookings).withColumnRenamed("booking_code", "_code")
    b = t.bookings.join(codes, "id", "left").withColumn("booking_code", F.coalesce("booking_code", "_code"))
    return publish(spark, _dest(spark, dest, "codes"), {"bookings": _shape(b, "bookings")})


def voucher_usage_into(spark: SparkSession, source, dest: str | None = None) -> str:
    """Append usage rows for the redemptions and write vouchers with the raised
    usage counts (no validation)."""
    from chairside.plans.vouchers import record_voucher_usage, usage_rows
    t = tables(spark, source)
    counts = record_voucher_usage(spark, t).select(F.col("voucher_id").alias("id"),
                                                   F.col("usage_count").cast("int").alias("_u"))
    v = t.clean("vouchers").join(counts, "id", "left").withColumn("usage_count", F.col("_u")).drop("_u")
    return publish(spark, _dest(spark, dest, "voucher-usage"), {
        "vouchers": _shape(v, "vouchers"), "voucher_usage": usage_rows(t)})


def validated_requests_into(spark: SparkSession, source, kind: str, dest: str | None = None) -> str:
    """Split one kind of request ('bookings', 'signups' or 'services') into
    accepted requests and quarantined ones with all their failures."""
    t = tables(spark, source)
    reqs, fails = {
        "bookings": (requests.booking_requests, requests.booking_request_failures),
        "signups": (requests.signup_requests, requests.signup_failures),
        "services": (requests.service_write_requests, requests.service_request_failures),
    }[kind]
    accepted, quarantined = requests.split_requests(reqs(t), fails(t))
    return publish(spark, _dest(spark, dest, f"validated-{kind}"), {
        "accepted": accepted, "quarantined": quarantined})


def payment_snapshot_into(spark: SparkSession, source, dest: str | None = None,
                          appended: DataFrame | None = None) -> str:
    """Merge the payment feed into a snapshot table, or apply appended feed rows
    to a stored snapshot as an upsert.

    When each version was made is published first, under ``versions``.  After a
    stop between the two, the same rows applied again give the same snapshot.
    """
    from chairside.plans.revenue import apply_payment_feed, payment_snapshot
    dest = _dest(spark, dest, "payment-snapshot")
    if appended is None:
        snap = payment_snapshot(tables(spark, source))
    else:
        from chairside.sources.store import latest_set
        stored = latest_set(spark, dest)
        times = spark.read.parquet(f"{latest_set(spark, f'{dest}/versions')}/payment_versions")
        snap = apply_payment_feed(spark.read.parquet(f"{stored}/payments").join(times, "id"), appended)
    publish(spark, f"{dest}/versions", {"payment_versions": snap.select("id", "version_times")})
    return publish(spark, dest, {"payments": snap.drop("version_times")})


def outbox_into(spark: SparkSession, source, dest: str | None = None, as_of=None) -> str:
    """Write the outgoing message table; nothing is sent."""
    from chairside.plans.outbox import notification_outbox
    from chairside.plans.params import REPORT_DAY
    msgs = notification_outbox(spark, source, as_of or REPORT_DAY)
    return publish(spark, _dest(spark, dest, "outbox"), {"outbox": msgs})


def loyalty_into(spark: SparkSession, source, manual: DataFrame | None = None, dest: str | None = None) -> str:
    """Append all new entries to the loyalty ledger, and write customers with the points that they leave.

    Run on what it has written, it finds no new entry and changes no balance."""
    from chairside.plans import loyalty
    t = tables(spark, source)
    entries = loyalty.new_entries(t, manual).checkpoint()
    left = loyalty.balances_after(t, entries).select(F.col("customer_id").alias("id"), F.col("balance").alias("_points"))
    c = t.clean("customers").join(left, "id").withColumn("loyalty_points", F.col("_points"))
    ledger = t.clean("loyalty_ledger").union(entries) if t.holds("loyalty_ledger") else entries
    return publish(spark, _dest(spark, dest, "loyalty"), {"loyalty_ledger": ledger, "customers": _shape(c, "customers")})


def refunds_into(spark: SparkSession, source, dest: str | None = None) -> str:
    """Write the loyalty ledger with a negative 'adjustment' for each refunded payment,
    and customers with the balance that it leaves them."""
    return loyalty_into(spark, source, dest=dest)


def merged_profiles_into(spark: SparkSession, source, dest: str | None = None) -> str:
    """Write customers with one profile per user, and bookings and reviews that name it."""
    from chairside.plans.customers import merged_profiles
    t = tables(spark, source)
    gone = merged_profiles(t)
    gained = gone.groupBy(F.col("kept_id").alias("id")).agg(F.sum("points").alias("_gained"))
    c = (t.clean("customers").join(gone.select(F.col("customer_id").alias("id")), "id", "left_anti").join(gained, "id", "left")
         .withColumn("loyalty_points", F.when(F.col("_gained").isNull(), F.col("loyalty_points"))
                     .otherwise(F.coalesce("loyalty_points", F.lit(0)) + F.col("_gained"))))
    moved = lambda rows: rows.join(gone.select("customer_id", "kept_id"), "customer_id", "left").withColumn(
        "customer_id", F.coalesce("kept_id", "customer_id"))
    return publish(spark, _dest(spark, dest, "merged-profiles"), {
        "customers": _shape(c, "customers"), "bookings": _shape(moved(t.bookings), "bookings"),
        "reviews": _shape(moved(t.clean("reviews")), "reviews")})


def catalog_purge_into(spark: SparkSession, source, dest: str | None = None) -> str:
    """Write the catalogs without inactive entries, and the booking lines and sales that are left."""
    from chairside.plans.catalog import catalog_purge
    marked = catalog_purge(tables(spark, source))
    return publish(spark, _dest(spark, dest, "catalog-purge"), {
        name: rows.filter(~F.col("gone")).drop("gone") for name, rows in marked.items()})


def assignments_into(spark: SparkSession, source, dest: str | None = None) -> str:
    """Write bookings with the stylists that open ones were given."""
    from chairside.plans.assignment import assign_stylists
    t = tables(spark, source)
    given = assign_stylists(spark, t).select(F.col("booking_id").alias("id"), F.col("stylist_id").alias("_given"))
    b = t.bookings.join(given, "id", "left").withColumn("stylist_id", F.coalesce("stylist_id", "_given"))
    return publish(spark, _dest(spark, dest, "assignments"), {"bookings": _shape(b, "bookings")})


def repairs_into(spark: SparkSession, source, removed: dict[str, DataFrame] | None = None, dest: str | None = None) -> str:
    """Write all tables without broken references, and the deleted rows as ``<table>_quarantine``.

    With ``removed`` (``id`` by table) these rows are deleted first, with all that depends on them."""
    t = tables(spark, source)
    found = quality.follow_references(t, removed)
    frames = {name: rows.filter(~F.col("gone")).drop("gone", "nulled") for name, rows in found.items()}
    frames |= {f"{name}_quarantine": rows.filter("gone").drop("gone", "nulled") for name, rows in found.items()}
    for name in set(removed or ()) - set(found):
        frames[name] = t.clean(name).join(removed[name].select("id").distinct(), "id", "left_anti")
    return publish(spark, _dest(spark, dest, "repairs"), frames)
