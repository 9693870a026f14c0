"""Stylist performance, ratings and review reports.

Several reports count each booking once per (review, payment) pairing, as
the admin pages always have (a booking with two reviews counts its payments
twice, and one with two payments counts its ratings twice; ``fanout=False``
counts each once).  Instead of materializing
that product, each booking's reviews and payments are aggregated first and
the fan-out is applied as weights: payment sums are weighted by the review
count and rating sums by the payment count (each at least 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chairside.functions.columns import (
    as_date, contains_ci, decimal_mean, exact_mean, is_status, status_filter, truthy,
    zero_if_null,
)
from chairside.operators.paging import positions_within
from chairside.plans.params import RANGE_END, RANGE_START
from chairside.sources.tables import tables

MONEY_SUM = DecimalType(20, 2)
RATING4 = DecimalType(14, 4)


def review_totals(t) -> DataFrame:
    """booking_id -> number and rating sum of all reviews naming the booking."""
    return t.clean("reviews").groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("r_n"), F.sum("rating").cast("bigint").alias("r_sum"))


def payment_totals(t, paid_only: bool) -> DataFrame:
    """booking_id -> number and final_amount sum of its current payments."""
    p = t.payments
    if paid_only:
        p = p.filter(is_status("payment_status", "paid"))
    return p.groupBy("booking_id").agg(F.count(F.lit(1)).alias("p_n"),
                                       F.sum("final_amount").alias("p_sum"))


def fanout_per_booking(bookings: DataFrame, t, paid_only: bool, fanout: bool = True) -> DataFrame:
    """Per booking: pairings, payment sum and rating sum/count under the fan-out.

    With ``fanout=False`` every booking counts once and its payments and
    ratings are taken once each.
    """
    b = (bookings.select(F.col("id").alias("booking_id"), "stylist_id", "customer_id")
         .join(review_totals(t), "booking_id", "left")
         .join(payment_totals(t, paid_only), "booking_id", "left"))
    r_w = F.greatest(zero_if_null("r_n"), F.lit(1)) if fanout else F.lit(1)
    p_w = F.greatest(zero_if_null("p_n"), F.lit(1)) if fanout else F.lit(1)
    return b.select(
        "booking_id", "stylist_id", "customer_id",
        (r_w * p_w).alias("pairings"),
        (F.col("p_sum") * r_w).alias("w_pay"),
        (zero_if_null("r_sum") * p_w).alias("w_rating_sum"),
        (zero_if_null("r_n") * p_w).alias("w_rating_n"))


def _stylist_names(t) -> DataFrame:
    users = t.clean("users").select(F.col("id").alias("user_id"), "name")
    return t.clean("stylists").select(F.col("id").alias("stylist_id"), "user_id").join(
        users, "user_id", "left")


def stylist_completed_performance(spark: SparkSession, source) -> DataFrame:
    """Every stylist with a user: stored rating and reviews, and completed-booking
    count, sum and mean value (null sum and mean when none)."""
    t = tables(spark, source)
    done = (t.where("bookings", status_filter("completed"))
            .groupBy("stylist_id").agg(F.count(F.lit(1)).alias("n"),
                                       F.sum("total_price").alias("s")))
    users = t.clean("users").select(F.col("id").alias("user_id"), "name")
    st = t.clean("stylists").select(F.col("id").alias("stylist_id"), "user_id", "rating",
                                    "total_reviews").join(users, "user_id")
    return st.join(done, "stylist_id", "left").select(
        "stylist_id", "name", "rating", "total_reviews",
        zero_if_null("n").cast("bigint").alias("total_bookings"),
        F.col("s").cast(MONEY_SUM).alias("total_revenue"),
        decimal_mean("s", "n", 6, 14).alias("avg_booking_value"))


STYLIST_COMPLETED_PERFORMANCE_SQL = """
WITH d AS (SELECT stylist_id, count(*) AS n, sum(total_price) AS s FROM (SELECT DISTINCT * FROM bookings)
           WHERE status = 'completed' GROUP BY 1)
SELECT st.id AS stylist_id, u.name, st.rating, st.total_reviews, coalesce(d.n, 0)::BIGINT AS total_bookings,
       d.s::DECIMAL(20,2) AS total_revenue, round(d.s::DECIMAL(38,10) / d.n, 6)::DECIMAL(14,6) AS avg_booking_value
FROM stylists st JOIN users u ON u.id = st.user_id LEFT JOIN d ON d.stylist_id = st.id
"""


def stylist_leaderboard(spark: SparkSession, source, fanout: bool = True) -> DataFrame:
    """Every stylist with distinct bookings, mean review rating and paid revenue,
    with the review x payment fan-out kept as weights."""
    t = tables(spark, source)
    per_booking = fanout_per_booking(t.bookings.filter(F.col("stylist_id").isNotNull()), t,
                                     paid_only=True, fanout=fanout)
    agg = per_booking.groupBy("stylist_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("w_pay").alias("pay"),
        F.sum("w_rating_sum").alias("rs"), F.sum("w_rating_n").alias("rn"))
    return _stylist_names(t).join(agg, "stylist_id", "left").select(
        "stylist_id", "name", zero_if_null("n").cast("bigint").alias("total_bookings"),
        F.coalesce(exact_mean("rs", "rn", 4, 14), F.lit(0).cast(RATING4)).alias("average_rating"),
        F.coalesce(F.col("pay"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"))


_CURRENT = "(SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)"

STYLIST_LEADERBOARD_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM bookings),
pairs AS (
  SELECT b.stylist_id, b.id AS bid, r.rating, p.final_amount
  FROM b LEFT JOIN reviews r ON r.booking_id = b.id
  LEFT JOIN (SELECT * FROM {_CURRENT} WHERE payment_status = 'paid') p ON p.booking_id = b.id
), agg AS (
  SELECT stylist_id, count(DISTINCT bid) AS n, sum(rating) AS rs, count(rating) AS rn, sum(final_amount) AS pay
  FROM pairs GROUP BY 1
)
SELECT st.id AS stylist_id, u.name, coalesce(agg.n, 0)::BIGINT AS total_bookings,
  coalesce(round(agg.rs::DECIMAL(38,10) / nullif(agg.rn, 0), 4), 0)::DECIMAL(14,4) AS average_rating,
  coalesce(agg.pay, 0)::DECIMAL(20,2) AS total_revenue
FROM stylists st LEFT JOIN users u ON u.id = st.user_id LEFT JOIN agg ON agg.stylist_id = st.id
"""


def stylist_period_performance(spark: SparkSession, source, start_date=RANGE_START,
                               end_date=RANGE_END, fanout: bool = True) -> DataFrame:
    """Per stylist, for bookings in an inclusive date range: pairings, revenue of
    any payment status, mean rating (0 if none) and distinct customers."""
    t = tables(spark, source)
    b = t.where("bookings", F.col("stylist_id").isNotNull() & F.col("booking_date").between(
        F.lit(as_date(start_date)), F.lit(as_date(end_date))))
    per_booking = fanout_per_booking(b, t, paid_only=False, fanout=fanout)
    agg = per_booking.groupBy("stylist_id").agg(
        F.sum("pairings").alias("n"), F.sum("w_pay").alias("pay"),
        F.sum("w_rating_sum").alias("rs"), F.sum("w_rating_n").alias("rn"),
        F.count_distinct("customer_id").alias("uc"))
    return (t.clean("stylists").select(F.col("id").alias("stylist_id"))
            .join(agg, "stylist_id", "left")
            .select("stylist_id", zero_if_null("n").cast("bigint").alias("total_bookings"),
                    F.coalesce("pay", F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
                    F.coalesce(exact_mean("rs", "rn", 4, 14), F.lit(0).cast(RATING4))
                    .alias("average_rating"),
                    zero_if_null("uc").cast("bigint").alias("unique_customers")))


STYLIST_PERIOD_PERFORMANCE_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM bookings WHERE booking_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
pairs AS (
  SELECT b.stylist_id, b.customer_id, r.rating, p.final_amount
  FROM b LEFT JOIN reviews r ON r.booking_id = b.id LEFT JOIN {_CURRENT} p ON p.booking_id = b.id
), agg AS (
  SELECT stylist_id, count(*) AS n, sum(final_amount) AS pay, sum(rating) AS rs, count(rating) AS rn,
         count(DISTINCT customer_id) AS uc FROM pairs GROUP BY 1
)
SELECT st.id AS stylist_id, coalesce(agg.n, 0)::BIGINT AS total_bookings,
  coalesce(agg.pay, 0)::DECIMAL(20,2) AS total_revenue,
  coalesce(round(agg.rs::DECIMAL(38,10) / nullif(agg.rn, 0), 4), 0)::DECIMAL(14,4) AS average_rating,
  coalesce(agg.uc, 0)::BIGINT AS unique_customers
FROM stylists st LEFT JOIN agg ON agg.stylist_id = st.id
"""


def stylist_directory(spark: SparkSession, source, is_available=None,
                      search: str | None = None) -> DataFrame:
    """Searchable stylist list with email, active flag, distinct bookings and the
    mean rating of all reviews on their bookings (0 if none)."""
    t = tables(spark, source)
    users = t.clean("users").select(F.col("id").alias("user_id"), "name", "email", "is_active")
    st = t.clean("stylists").join(users, "user_id")
    if is_available is not None:
        st = st.filter(F.col("is_available") == F.lit(bool(is_available)))
    if search:
        st = st.filter(contains_ci(search, "name", "specialization"))
    per_booking = (t.bookings.filter(F.col("stylist_id").isNotNull())
                   .select(F.col("id").alias("booking_id"), "stylist_id")
                   .join(review_totals(t), "booking_id", "left"))
    agg = per_booking.groupBy("stylist_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("r_sum").alias("rs"), F.sum("r_n").alias("rn"))
    return (st.withColumnRenamed("id", "stylist_id").join(agg, "stylist_id", "left")
            .select("stylist_id", "name", "specialization", "is_available", "email", "is_active",
                    zero_if_null("n").cast("bigint").alias("total_bookings"),
                    F.coalesce(exact_mean("rs", "rn", 4, 14), F.lit(0).cast(RATING4))
                    .alias("average_rating")))


STYLIST_DIRECTORY_SQL = """
WITH pairs AS (
  SELECT b.stylist_id, b.id AS bid, r.rating FROM (SELECT DISTINCT * FROM bookings) b
  LEFT JOIN reviews r ON r.booking_id = b.id
), agg AS (SELECT stylist_id, count(DISTINCT bid) AS n, sum(rating) AS rs, count(rating) AS rn FROM pairs GROUP BY 1)
SELECT st.id AS stylist_id, u.name, st.specialization, st.is_available, u.email, u.is_active,
  coalesce(agg.n, 0)::BIGINT AS total_bookings,
  coalesce(round(agg.rs::DECIMAL(38,10) / nullif(agg.rn, 0), 4), 0)::DECIMAL(14,4) AS average_rating
FROM stylists st JOIN users u ON u.id = st.user_id LEFT JOIN agg ON agg.stylist_id = st.id
WHERE contains(lower(u.name), 'hair') OR contains(lower(st.specialization), 'hair')
"""


def ranked_stylists(spark: SparkSession, source) -> DataFrame:
    """Bookable stylists (available, active user) ranked by stored rating, then review count."""
    t = tables(spark, source)
    users = t.clean("users").filter(truthy("is_active")).select(
        F.col("id").alias("user_id"), F.col("name").alias("stylist_name"), "avatar")
    cands = t.clean("stylists").filter(truthy("is_available")).join(users, "user_id")
    order = [F.col("rating").desc_nulls_last(), F.col("total_reviews").desc_nulls_last(),
             F.col("id").asc()]
    ranked = positions_within(cands, [], order, position="rank")
    return ranked.select("rank", F.col("id").alias("stylist_id"), "stylist_name", "avatar",
                         "specialization", "experience_years", "rating", "total_reviews")


RANKED_STYLISTS_SQL = """
SELECT (row_number() OVER (ORDER BY st.rating DESC NULLS LAST, st.total_reviews DESC NULLS LAST, st.id))::INTEGER AS rank,
  st.id AS stylist_id, u.name AS stylist_name, u.avatar, st.specialization, st.experience_years, st.rating, st.total_reviews
FROM stylists st JOIN users u ON u.id = st.user_id WHERE st.is_available = true AND u.is_active = true
"""


def recomputed_ratings(t) -> DataFrame:
    """stylist_id -> mean (two decimals, 0 if none) and count of approved reviews."""
    approved = (t.clean("reviews").filter(truthy("is_approved") & F.col("stylist_id").isNotNull())
                .groupBy("stylist_id").agg(F.sum("rating").alias("rs"), F.count(F.lit(1)).alias("rn")))
    return (t.clean("stylists").select(F.col("id").alias("stylist_id"),
                                       F.col("rating").alias("stored_rating"),
                                       F.col("total_reviews").alias("stored_reviews"))
            .join(approved, "stylist_id", "left")
            .select("stylist_id", "stored_rating", "stored_reviews",
                    F.coalesce(exact_mean("rs", "rn", 2, 3), F.lit(0).cast(DecimalType(3, 2)))
                    .alias("rating"),
                    zero_if_null("rn").cast("bigint").alias("total_reviews")))


def stylist_ratings(spark: SparkSession, source) -> DataFrame:
    """Each stylist's rating recomputed from approved reviews, flagging stale caches."""
    t = tables(spark, source)
    r = recomputed_ratings(t)
    stale = (F.col("stored_rating").isNull() | F.col("stored_reviews").isNull()
             | (F.col("rating") != F.col("stored_rating"))
             | (F.col("total_reviews") != F.col("stored_reviews")))
    return r.select("stylist_id", "rating", "total_reviews", stale.alias("stale"))


STYLIST_RATINGS_SQL = """
WITH a AS (SELECT stylist_id, sum(rating) AS rs, count(*) AS rn FROM reviews WHERE is_approved = true AND stylist_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT st.id AS stylist_id, st.rating AS sr, st.total_reviews AS st_n,
    coalesce(round(a.rs::DECIMAL(38,10) / a.rn, 2), 0)::DECIMAL(3,2) AS rating, coalesce(a.rn, 0)::BIGINT AS total_reviews
  FROM stylists st LEFT JOIN a ON a.stylist_id = st.id
)
SELECT stylist_id, rating, total_reviews,
  (sr IS NULL OR st_n IS NULL OR rating <> sr OR total_reviews <> st_n) AS stale FROM r
"""


def average_rating(spark: SparkSession, source) -> DataFrame:
    """Mean rating of visible reviews per stylist, plus one overall row (stylist_id null)."""
    t = tables(spark, source)
    visible = t.clean("reviews").filter(truthy("is_visible"))
    per = visible.filter(F.col("stylist_id").isNotNull()).groupBy("stylist_id").agg(
        F.sum("rating").alias("rs"), F.count(F.lit(1)).alias("rn"))
    per = t.clean("stylists").select(F.col("id").alias("stylist_id")).join(per, "stylist_id", "left")
    overall = visible.agg(F.sum("rating").alias("rs"), F.count(F.lit(1)).alias("rn")).select(
        F.lit(None).cast("bigint").alias("stylist_id"), "rs", "rn")
    both = per.unionByName(overall)
    return both.select("stylist_id",
                       F.coalesce(exact_mean("rs", "rn", 4, 14), F.lit(0).cast(RATING4))
                       .alias("average_rating"),
                       zero_if_null("rn").cast("bigint").alias("review_count"))


AVERAGE_RATING_SQL = """
WITH v AS (SELECT * FROM reviews WHERE is_visible = true),
p AS (SELECT stylist_id, sum(rating) AS rs, count(*) AS rn FROM v WHERE stylist_id IS NOT NULL GROUP BY 1)
SELECT st.id AS stylist_id, coalesce(round(p.rs::DECIMAL(38,10) / p.rn, 4), 0)::DECIMAL(14,4) AS average_rating,
  coalesce(p.rn, 0)::BIGINT AS review_count
FROM stylists st LEFT JOIN p ON p.stylist_id = st.id
UNION ALL
SELECT NULL, coalesce(round(sum(rating)::DECIMAL(38,10) / nullif(count(*), 0), 4), 0)::DECIMAL(14,4), count(*)::BIGINT FROM v
"""


def rating_distribution(spark: SparkSession, source) -> DataFrame:
    """Visible reviews per star value, per stylist and overall (stylist_id null)."""
    t = tables(spark, source)
    visible = t.clean("reviews").filter(truthy("is_visible"))
    per = (visible.filter(F.col("stylist_id").isNotNull()).groupBy("stylist_id", "rating")
           .agg(F.count(F.lit(1)).alias("count")))
    overall = visible.groupBy("rating").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(None).cast("bigint").alias("stylist_id"), "rating", "count")
    return per.unionByName(overall)


RATING_DISTRIBUTION_SQL = """
SELECT stylist_id, rating, count(*)::BIGINT AS count FROM reviews WHERE is_visible = true AND stylist_id IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT NULL, rating, count(*)::BIGINT FROM reviews WHERE is_visible = true GROUP BY 2
"""


def parse_image_list(c) -> F.Column:
    """A JSON array of image paths as array<string>; null when null or not an array."""
    v = F.try_parse_json(c)
    return F.when(F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False)),
                  F.try_variant_get(v, "$", "array<string>"))


def review_search(spark: SparkSession, source, stylist_id=None, rating=None, is_visible=None,
                  search: str | None = None) -> DataFrame:
    """Searchable review list with booking code, customer and stylist names and image lists."""
    t = tables(spark, source)
    r = t.clean("reviews")
    if stylist_id is not None:
        r = r.filter(F.col("stylist_id") == stylist_id)
    if rating is not None:
        r = r.filter(F.col("rating") == rating)
    if is_visible is not None:
        r = r.filter(F.col("is_visible") == F.lit(bool(is_visible)))
    users = t.clean("users").select(F.col("id").alias("user_id"), "name")
    cust = (t.clean("customers").select(F.col("id").alias("customer_id"), "user_id")
            .join(users.withColumnRenamed("name", "customer_name"), "user_id").drop("user_id"))
    sty = (t.clean("stylists").select(F.col("id").alias("stylist_id"), "user_id")
           .join(users.withColumnRenamed("name", "stylist_name"), "user_id", "left").drop("user_id"))
    b = t.bookings.select(F.col("id").alias("booking_id"), "booking_code")
    out = r.join(b, "booking_id").join(cust, "customer_id").join(sty, "stylist_id", "left")
    if search:
        out = out.filter(contains_ci(search, "comment", "customer_name"))
    return out.select(F.col("id").alias("review_id"), "booking_code", "customer_name",
                      "stylist_name", "rating", "comment",
                      parse_image_list(F.col("images")).alias("images"), "created_at")


REVIEW_SEARCH_SQL = """
WITH sn AS (SELECT s.id AS stylist_id, u.name AS stylist_name FROM stylists s LEFT JOIN users u ON u.id = s.user_id)
SELECT r.id AS review_id, b.booking_code, u.name AS customer_name, sn.stylist_name, r.rating, r.comment,
  CASE WHEN json_valid(r.images) AND json_type(r.images) = 'ARRAY' THEN from_json(r.images, '["VARCHAR"]') END AS images,
  r.created_at
FROM reviews r JOIN (SELECT DISTINCT * FROM bookings) b ON b.id = r.booking_id
JOIN customers c ON c.id = r.customer_id JOIN users u ON u.id = c.user_id
LEFT JOIN sn ON sn.stylist_id = r.stylist_id
WHERE r.is_visible = true AND (contains(lower(r.comment), 'bersih') OR contains(lower(u.name), 'bersih'))
"""


def stylist_monthly_reach(spark: SparkSession, source, lg_k: int = 14) -> DataFrame:
    """Approximate distinct customers per stylist and month over completed bookings.

    A DataSketches HLL sketch per (stylist, month) is built map-side and
    merged, so no per-group distinct set is shuffled; the exact booking
    count comes from the same pass.  Small groups are counted exactly (the
    sketch keeps a list of hashes until it fills), large ones with a
    relative standard error of 1.04 / sqrt(2^lg_k), 0.8 % at the default.
    The estimate is clamped to [1, bookings].
    """
    t = tables(spark, source)
    b = t.where("bookings", status_filter("completed") & F.col("stylist_id").isNotNull())
    agg = b.groupBy("stylist_id", F.date_format("booking_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("est"))
    return agg.select("stylist_id", "month", F.col("bookings").cast("bigint"),
                      F.least(F.greatest(F.col("est"), F.lit(1)), F.col("bookings"))
                      .cast("double").alias("customers"))
