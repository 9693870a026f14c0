"""Customer profiles, tiers, directories and per-customer statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chairside.functions.columns import (
    COUNTED_STATUSES, as_timestamp, contains_ci, exact_mean, status_filter, tier_of,
    zero_if_null,
)
from chairside.plans.params import REPORT_TIME
from chairside.plans.staff import fanout_per_booking
from chairside.sources.tables import tables

MONEY_SUM = DecimalType(20, 2)


def counted_per_customer(t) -> DataFrame:
    """customer_id -> distinct bookings with status exactly confirmed or completed."""
    return t.where("bookings", status_filter(*COUNTED_STATUSES)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("counted"))


def membership_tiers(spark: SparkSession, source) -> DataFrame:
    """Every profile's tier recomputed from counted bookings; flags profiles whose
    stored tier differs (a null stored tier counts as different)."""
    t = tables(spark, source)
    c = t.clean("customers").select(F.col("id").alias("customer_id"), "membership_tier")
    out = c.join(counted_per_customer(t), "customer_id", "left").withColumn(
        "counted", zero_if_null("counted").cast("bigint"))
    out = out.withColumn("tier", tier_of("counted"))
    changed = F.col("membership_tier").isNull() | (F.col("tier") != F.col("membership_tier"))
    return out.select("customer_id", "counted", "tier", changed.alias("changed"))


_TIER_SQL = "CASE WHEN {n} >= 50 THEN 'gold' WHEN {n} >= 10 THEN 'silver' ELSE 'bronze' END"

MEMBERSHIP_TIERS_SQL = f"""
WITH n AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM bookings)
           WHERE status IN ('confirmed', 'completed') GROUP BY 1),
x AS (SELECT c.id AS customer_id, coalesce(n.n, 0)::BIGINT AS counted, c.membership_tier FROM customers c LEFT JOIN n ON n.customer_id = c.id)
SELECT customer_id, counted, {_TIER_SQL.format(n="counted")} AS tier,
  (membership_tier IS NULL OR membership_tier <> {_TIER_SQL.format(n="counted")}) AS changed FROM x
"""


def customer_profiles(spark: SparkSession, source) -> DataFrame:
    """Every user with the fields of their lowest-id profile, counted bookings and
    recomputed tier, as the profile page shows them."""
    t = tables(spark, source)
    c = t.clean("customers")
    first = c.groupBy("user_id").agg(F.min("id").alias("customer_id"))
    prof = (first.join(c.select(F.col("id").alias("customer_id"), "address", "date_of_birth",
                                "gender", "preferences", "loyalty_points"), "customer_id")
            .join(counted_per_customer(t), "customer_id", "left"))
    users = t.clean("users").select(F.col("id").alias("user_id"), "email", "name", "phone", "role")
    out = users.join(prof, "user_id", "left")
    n = F.when(F.col("customer_id").isNull(), F.lit(0)).otherwise(zero_if_null("counted"))
    return out.select("user_id", "email", "name", "phone", "role", "customer_id", "address",
                      "date_of_birth", "gender", "preferences",
                      zero_if_null("loyalty_points").cast("bigint").alias("loyalty_points"),
                      tier_of(n).alias("membership_tier"), n.cast("bigint").alias("total_bookings"))


CUSTOMER_PROFILES_SQL = f"""
WITH first AS (SELECT user_id, min(id) AS customer_id FROM customers GROUP BY 1),
n AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM bookings) WHERE status IN ('confirmed', 'completed') GROUP BY 1)
SELECT u.id AS user_id, u.email, u.name, u.phone, u.role, c.id AS customer_id, c.address, c.date_of_birth,
  c.gender, c.preferences, coalesce(c.loyalty_points, 0)::BIGINT AS loyalty_points,
  {_TIER_SQL.format(n="coalesce(n.n, 0)")} AS membership_tier, coalesce(n.n, 0)::BIGINT AS total_bookings
FROM users u LEFT JOIN first f ON f.user_id = u.id LEFT JOIN customers c ON c.id = f.customer_id
LEFT JOIN n ON n.customer_id = c.id
"""


def bookings_and_spend(t) -> DataFrame:
    """customer_id -> distinct bookings (any status) and the final_amount of their
    current payments of any status (0 if none)."""
    per_booking = t.payments.groupBy("booking_id").agg(F.sum("final_amount").alias("spend"))
    b = t.bookings.select(F.col("id").alias("booking_id"), "customer_id").join(
        per_booking, "booking_id", "left")
    return b.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("total_spent"))


def customer_directory(spark: SparkSession, source, search: str | None = None) -> DataFrame:
    """Searchable customer list: contact, active flag, distinct bookings and spend."""
    t = tables(spark, source)
    users = t.clean("users").select(F.col("id").alias("user_id"), "name", "email", "phone",
                                    "is_active")
    c = t.clean("customers").select(F.col("id").alias("customer_id"), "user_id", "created_at")
    out = c.join(users, "user_id")
    if search:
        out = out.filter(contains_ci(search, "name", "phone", "email"))
    out = out.join(bookings_and_spend(t), "customer_id", "left")
    return out.select("customer_id", "user_id", "name", "email", "phone", "is_active", "created_at",
                      zero_if_null("total_bookings").cast("bigint").alias("total_bookings"),
                      F.coalesce("total_spent", F.lit(0)).cast(MONEY_SUM).alias("total_spent"))


_CURRENT = "(SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)"

CUSTOMER_DIRECTORY_SQL = f"""
WITH b AS (SELECT DISTINCT id, customer_id FROM bookings),
s AS (SELECT b.customer_id, count(DISTINCT b.id) AS n, sum(p.final_amount) AS spent
      FROM b LEFT JOIN {_CURRENT} p ON p.booking_id = b.id GROUP BY 1)
SELECT c.id AS customer_id, c.user_id, u.name, u.email, u.phone, u.is_active, c.created_at,
  coalesce(s.n, 0)::BIGINT AS total_bookings, coalesce(s.spent, 0)::DECIMAL(20,2) AS total_spent
FROM customers c JOIN users u ON u.id = c.user_id LEFT JOIN s ON s.customer_id = c.id
WHERE contains(lower(u.name), 'example.net') OR contains(lower(u.phone), 'example.net') OR contains(lower(u.email), 'example.net')
"""


def customer_statistics(spark: SparkSession, source, customers=None, fanout: bool = True) -> DataFrame:
    """Per customer: booking pairings, spend and mean rating given, with the
    payment x review fan-out kept as weights."""
    t = tables(spark, source)
    per_booking = fanout_per_booking(t.bookings, t, paid_only=False, fanout=fanout)
    agg = per_booking.groupBy("customer_id").agg(
        F.sum("pairings").alias("n"), F.sum("w_pay").alias("pay"),
        F.sum("w_rating_sum").alias("rs"), F.sum("w_rating_n").alias("rn"))
    c = t.clean("customers").select(F.col("id").alias("customer_id"))
    if customers is not None:
        c = c.filter(F.col("customer_id").isin(list(customers)))
    return c.join(agg, "customer_id", "left").select(
        "customer_id", zero_if_null("n").cast("bigint").alias("total_bookings"),
        F.coalesce("pay", F.lit(0)).cast(MONEY_SUM).alias("total_spent"),
        exact_mean("rs", "rn", 4, 14).alias("average_rating"))


CUSTOMER_STATISTICS_SQL = f"""
WITH pairs AS (
  SELECT b.customer_id, r.rating, p.final_amount FROM (SELECT DISTINCT * FROM bookings) b
  LEFT JOIN reviews r ON r.booking_id = b.id LEFT JOIN {_CURRENT} p ON p.booking_id = b.id
), agg AS (SELECT customer_id, count(*) AS n, sum(final_amount) AS pay, sum(rating) AS rs, count(rating) AS rn FROM pairs GROUP BY 1)
SELECT c.id AS customer_id, coalesce(agg.n, 0)::BIGINT AS total_bookings, coalesce(agg.pay, 0)::DECIMAL(20,2) AS total_spent,
  round(agg.rs::DECIMAL(38,10) / nullif(agg.rn, 0), 4)::DECIMAL(14,4) AS average_rating
FROM customers c LEFT JOIN agg ON agg.customer_id = c.id
"""


def new_profiles_for(users: DataFrame, existing: DataFrame, as_of) -> DataFrame:
    """Bronze, zero-point profiles for the given users that have none.

    New ids are max(existing id) + user id: distinct and above every
    existing id without a global numbering pass.
    """
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    missing = users.select(F.col("id").alias("user_id")).join(
        existing.select("user_id"), "user_id", "left_anti")
    return missing.crossJoin(top).select(
        "user_id", (F.col("_top") + F.col("user_id")).cast("bigint").alias("customer_id"),
        F.lit(0).cast("bigint").alias("loyalty_points"), F.lit("bronze").alias("membership_tier"),
        F.lit(as_timestamp(as_of)).cast("timestamp").alias("created_at"))


def backfill_customers(spark: SparkSession, source, as_of=REPORT_TIME) -> DataFrame:
    """A bronze, zero-point profile for every user of any role that has none."""
    t = tables(spark, source)
    return new_profiles_for(t.clean("users"), t.clean("customers"), as_of)


def as_customer_rows(new_profiles: DataFrame) -> DataFrame:
    """New profiles in the customers table's shape, for appending."""
    from chairside.sources.schemas import SCHEMAS
    cols = {"id": F.col("customer_id"), "user_id": F.col("user_id"),
            "loyalty_points": F.col("loyalty_points"), "membership_tier": F.col("membership_tier"),
            "created_at": F.col("created_at"), "updated_at": F.col("created_at")}
    return new_profiles.select([
        (cols[f.name] if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in SCHEMAS["customers"].fields])


def merged_profiles(t) -> DataFrame:
    """``customer_id`` of each profile to remove, its points, and ``kept_id``, its user's first profile."""
    first = t.clean("customers").groupBy("user_id").agg(F.min("id").alias("kept_id"))
    return t.clean("customers").join(first, "user_id").filter(F.col("id") != F.col("kept_id")).select(
        F.col("id").alias("customer_id"), "kept_id", F.coalesce("loyalty_points", F.lit(0)).cast("bigint").alias("points"))


def merge_customer_profiles(spark: SparkSession, source) -> DataFrame:
    """The profiles that go because their user has an earlier one, and what moves to that one."""
    t = tables(spark, source)
    gone = merged_profiles(t)
    named = gone.select("customer_id")
    visits = t.raw("bookings").select("id", "customer_id").join(named, "customer_id", "left_semi").distinct()
    reviews = t.clean("reviews").join(named, "customer_id", "left_semi")
    count = lambda rows, name: rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name))
    return (gone.join(count(visits, "visits"), "customer_id", "left").join(count(reviews, "reviews"), "customer_id", "left")
            .select("customer_id", "kept_id", F.coalesce("visits", F.lit(0)).cast("bigint").alias("bookings_moved"),
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews_moved"), F.col("points").alias("points_moved")))


MERGE_CUSTOMER_PROFILES_SQL = """
WITH c AS (SELECT id, coalesce(loyalty_points, 0)::BIGINT AS points, min(id) OVER (PARTITION BY user_id) AS kept_id
  FROM customers WHERE user_id IS NOT NULL)
SELECT c.id AS customer_id, c.kept_id, (SELECT count(DISTINCT b.id) FROM bookings b WHERE b.customer_id = c.id) AS bookings_moved,
  (SELECT count(*) FROM reviews r WHERE r.customer_id = c.id) AS reviews_moved, c.points AS points_moved
FROM c WHERE c.id <> c.kept_id
"""


def customer_retention(spark: SparkSession, source) -> DataFrame:
    """How many of the customers who first came in a given month came (again) in each later month.

    A customer's visits shrink to the set of their months before any shuffle, and
    copies of a booking vanish in it.
    """
    visits = tables(spark, source).raw("bookings").filter(status_filter("completed"))
    month = F.trunc("booking_date", "month")
    seen = visits.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    since = seen.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
    counts = since.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    size = F.first("customers").over(Window.partitionBy("cohort").orderBy("months_since"))
    return counts.withColumn("cohort_size", size).withColumn("retention", exact_mean("customers", "cohort_size", 4, 5))


CUSTOMER_RETENTION_SQL = """
WITH v AS (
  SELECT DISTINCT customer_id, date_trunc('month', booking_date)::DATE AS month FROM bookings WHERE status = 'completed'
), c AS (
  SELECT month, min(month) OVER (PARTITION BY customer_id) AS cohort FROM v
), n AS (
  SELECT cohort, datediff('month', cohort, month)::INT AS months_since, count(*) AS customers FROM c GROUP BY ALL
)
SELECT *, max(customers) OVER (PARTITION BY cohort) AS cohort_size,
  CAST((customers * 20000 + cohort_size) // (2 * cohort_size) AS DECIMAL(9,0)) / 10000 AS retention
FROM n
"""
