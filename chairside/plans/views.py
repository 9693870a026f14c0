"""Wide per-entity views composed from the individual reports.

Each column equals the value its source report gives for the entity; the
reports are combined with joins on the entity key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chairside.functions.columns import status_filter, zero_if_null
from chairside.plans.params import REPORT_DAY
from chairside.sources.tables import tables

MONEY_SUM = DecimalType(20, 2)


def customer_360(spark: SparkSession, source, as_of=REPORT_DAY) -> DataFrame:
    """One wide row per profile: tier, points balance, spend, usable vouchers and
    bookings still to review."""
    from chairside.plans.bookings import reviewable_bookings
    from chairside.plans.customers import bookings_and_spend, membership_tiers
    from chairside.plans.loyalty import loyalty_balances
    from chairside.plans.vouchers import eligible_vouchers
    t = tables(spark, source)
    users = t.clean("users").select(F.col("id").alias("user_id"), "email")
    base = t.clean("customers").select(F.col("id").alias("customer_id"), "user_id").join(
        users, "user_id", "left")
    tiers = membership_tiers(spark, t).select("customer_id", "counted", "tier")
    bal = loyalty_balances(spark, t).select("customer_id", "balance")
    spend = bookings_and_spend(t)
    vouchers = eligible_vouchers(spark, t, as_of).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("eligible_vouchers"))
    todo = reviewable_bookings(spark, t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviewable"))
    out = (base.join(tiers, "customer_id", "left").join(bal, "customer_id", "left")
           .join(spend, "customer_id", "left").join(vouchers, "customer_id", "left")
           .join(todo, "customer_id", "left"))
    return out.select("customer_id", "user_id", "email", "counted", "tier", "balance",
                      zero_if_null("total_bookings").cast("bigint").alias("total_bookings"),
                      F.coalesce("total_spent", F.lit(0)).cast(MONEY_SUM).alias("total_spent"),
                      zero_if_null("eligible_vouchers").cast("bigint").alias("eligible_vouchers"),
                      zero_if_null("reviewable").cast("bigint").alias("reviewable"))


def stylist_scorecard(spark: SparkSession, source) -> DataFrame:
    """One row per stylist: recomputed rating, completed work, paid revenue and
    double-booking clash pairs."""
    from chairside.plans.bookings import clash_counts
    from chairside.plans.staff import recomputed_ratings, stylist_leaderboard
    t = tables(spark, source)
    ratings = recomputed_ratings(t).select("stylist_id", "rating", "total_reviews")
    board = stylist_leaderboard(spark, t).select("stylist_id", "name",
                                                 F.col("total_revenue").alias("paid_revenue"))
    done = (t.where("bookings", status_filter("completed") & F.col("stylist_id").isNotNull())
            .groupBy("stylist_id").agg(F.count(F.lit(1)).alias("completed_bookings"),
                                       F.sum("total_price").alias("completed_revenue")))
    out = (board.join(ratings, "stylist_id", "left").join(done, "stylist_id", "left")
           .join(clash_counts(spark, t), "stylist_id", "left"))
    return out.select("stylist_id", "name", "rating", "total_reviews",
                      zero_if_null("completed_bookings").cast("bigint").alias("completed_bookings"),
                      F.coalesce("completed_revenue", F.lit(0)).cast(MONEY_SUM).alias("completed_revenue"),
                      "paid_revenue", zero_if_null("clash_pairs").cast("bigint").alias("clash_pairs"))


def _scorecard_sql() -> str:
    from chairside.plans.bookings import BOOKING_CONFLICTS_SQL
    from chairside.plans.staff import STYLIST_LEADERBOARD_SQL, STYLIST_RATINGS_SQL
    return f"""
WITH rt AS ({STYLIST_RATINGS_SQL}), lb AS ({STYLIST_LEADERBOARD_SQL}), cl AS ({BOOKING_CONFLICTS_SQL}),
cp AS (SELECT stylist_id, count(*) AS n, sum(total_price) AS s FROM (SELECT DISTINCT * FROM bookings)
       WHERE status = 'completed' AND stylist_id IS NOT NULL GROUP BY 1),
cc AS (SELECT stylist_id, count(*) AS n FROM cl GROUP BY 1)
SELECT lb.stylist_id, lb.name, rt.rating, rt.total_reviews, coalesce(cp.n, 0)::BIGINT AS completed_bookings,
  coalesce(cp.s, 0)::DECIMAL(20,2) AS completed_revenue, lb.total_revenue AS paid_revenue,
  coalesce(cc.n, 0)::BIGINT AS clash_pairs
FROM lb LEFT JOIN rt ON rt.stylist_id = lb.stylist_id LEFT JOIN cp ON cp.stylist_id = lb.stylist_id
LEFT JOIN cc ON cc.stylist_id = lb.stylist_id
"""


def _customer_360_sql() -> str:
    from chairside.plans.bookings import REVIEWABLE_BOOKINGS_SQL
    from chairside.plans.customers import MEMBERSHIP_TIERS_SQL
    from chairside.plans.loyalty import LOYALTY_BALANCES_SQL
    from chairside.plans.vouchers import ELIGIBLE_VOUCHERS_SQL
    current = "(SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)"
    return f"""
WITH mt AS ({MEMBERSHIP_TIERS_SQL}), bal AS ({LOYALTY_BALANCES_SQL}),
ev AS (SELECT customer_id, count(*) AS n FROM ({ELIGIBLE_VOUCHERS_SQL}) GROUP BY 1),
rv AS (SELECT customer_id, count(*) AS n FROM ({REVIEWABLE_BOOKINGS_SQL}) GROUP BY 1),
b AS (SELECT DISTINCT id, customer_id FROM bookings),
sp AS (SELECT b.customer_id, count(DISTINCT b.id) AS n, sum(p.final_amount) AS spent
       FROM b LEFT JOIN {current} p ON p.booking_id = b.id GROUP BY 1)
SELECT c.id AS customer_id, c.user_id, u.email, mt.counted, mt.tier, bal.balance,
  coalesce(sp.n, 0)::BIGINT AS total_bookings, coalesce(sp.spent, 0)::DECIMAL(20,2) AS total_spent,
  coalesce(ev.n, 0)::BIGINT AS eligible_vouchers, coalesce(rv.n, 0)::BIGINT AS reviewable
FROM customers c LEFT JOIN users u ON u.id = c.user_id LEFT JOIN mt ON mt.customer_id = c.id
LEFT JOIN bal ON bal.customer_id = c.id LEFT JOIN sp ON sp.customer_id = c.id
LEFT JOIN ev ON ev.customer_id = c.id LEFT JOIN rv ON rv.customer_id = c.id
"""


STYLIST_SCORECARD_SQL = _scorecard_sql()
CUSTOMER_360_SQL = _customer_360_sql()
