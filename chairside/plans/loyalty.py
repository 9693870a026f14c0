"""Loyalty points: the earn ledger derived from the payment feed, balances and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.columns import zero_if_null
from chairside.operators.paging import page_within
from chairside.sources.tables import tables

POINTS_PER = 10000  # one point per 10,000 rupiah of a payment moving into paid


def earn_entries(versions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Earn entries from distinct payment version rows.

    Per payment id, versions are ordered by updated_at; a version earns when
    it is exactly 'paid' and the previous version has a non-null status
    other than 'paid'.  A first version earns nothing.  The window is per
    payment id, whose version count is small, so no group grows with data.
    """
    w = Window.partitionBy("id").orderBy("updated_at")
    prev = F.lag("payment_status").over(w)
    marked = versions.select("id", "booking_id", "payment_status", "final_amount", "updated_at",
                             prev.alias("_prev"))
    earning = marked.filter((F.col("payment_status") == "paid") & F.col("_prev").isNotNull()
                            & (F.col("_prev") != "paid"))
    owners = bookings.select(F.col("id").alias("booking_id"), "customer_id").dropDuplicates(
        ["booking_id"])
    return earning.join(owners, "booking_id", "left").select(
        F.col("id").alias("transaction_id"), "updated_at", "customer_id",
        F.floor(F.col("final_amount") / POINTS_PER).cast("bigint").alias("points"),
        F.lit("earn").alias("type"))


def payment_loyalty_ledger(spark: SparkSession, source, once: bool = False) -> DataFrame:
    """One earn entry each time an update moves a payment into paid.

    A payment that is paid, refunded and paid again earns twice, as the
    payment trigger does; ``once=True`` keeps only its first award.
    """
    t = tables(spark, source)
    entries = earn_entries(t.payment_versions, t.raw("bookings"))
    if once:
        firsts = entries.groupBy("transaction_id").agg(F.min("updated_at").alias("updated_at"))
        entries = entries.join(firsts, ["transaction_id", "updated_at"], "left_semi")
    return entries


PAYMENT_LOYALTY_LEDGER_SQL = """
WITH v AS (SELECT DISTINCT * FROM payments),
m AS (SELECT *, lag(payment_status) OVER (PARTITION BY id ORDER BY updated_at) AS prev FROM v)
SELECT m.id AS transaction_id, m.updated_at, b.customer_id, floor(m.final_amount / 10000)::BIGINT AS points, 'earn' AS type
FROM m LEFT JOIN (SELECT DISTINCT id, customer_id FROM bookings) b ON b.id = m.booking_id
WHERE m.payment_status = 'paid' AND m.prev IS NOT NULL AND m.prev <> 'paid'
"""


def loyalty_balances(spark: SparkSession, source) -> DataFrame:
    """Each profile's points after this batch: stored points, payment awards and
    completion awards from the admin status changes, with no floor at zero."""
    from chairside.plans.requests import status_change_verdicts
    t = tables(spark, source)
    earned = payment_loyalty_ledger(spark, t).filter(F.col("customer_id").isNotNull()).groupBy(
        "customer_id").agg(F.sum("points").alias("earned"))
    changes = status_change_verdicts(t).filter(F.col("points") != 0)
    owners = t.bookings.select(F.col("id").alias("booking_id"), "customer_id")
    completion = changes.join(owners, "booking_id").groupBy("customer_id").agg(
        F.sum("points").alias("completion"))
    c = t.clean("customers").select(F.col("id").alias("customer_id"), "loyalty_points")
    out = c.join(earned, "customer_id", "left").join(completion, "customer_id", "left")
    return out.select(
        "customer_id", zero_if_null("loyalty_points").cast("bigint").alias("opening"),
        zero_if_null("earned").cast("bigint").alias("earned"),
        zero_if_null("completion").cast("bigint").alias("completion"),
        (zero_if_null("loyalty_points") + zero_if_null("earned") + zero_if_null("completion"))
        .cast("bigint").alias("balance"))


def _balances_sql() -> str:
    from chairside.plans.requests import APPLY_STATUS_CHANGES_SQL
    return f"""
WITH e AS ({PAYMENT_LOYALTY_LEDGER_SQL}),
earned AS (SELECT customer_id, sum(points) AS p FROM e WHERE customer_id IS NOT NULL GROUP BY 1),
s AS ({APPLY_STATUS_CHANGES_SQL}),
comp AS (SELECT b.customer_id, sum(s.points) AS p FROM s JOIN (SELECT DISTINCT id, customer_id FROM bookings) b
         ON b.id = s.booking_id GROUP BY 1)
SELECT c.id AS customer_id, coalesce(c.loyalty_points, 0)::BIGINT AS opening, coalesce(earned.p, 0)::BIGINT AS earned,
  coalesce(comp.p, 0)::BIGINT AS completion,
  (coalesce(c.loyalty_points, 0) + coalesce(earned.p, 0) + coalesce(comp.p, 0))::BIGINT AS balance
FROM customers c LEFT JOIN earned ON earned.customer_id = c.id LEFT JOIN comp ON comp.customer_id = c.id
"""


def loyalty_history(spark: SparkSession, source, page: int = 1, size: int = 10) -> DataFrame:
    """One page of each customer's earn entries, newest first."""
    t = tables(spark, source)
    entries = payment_loyalty_ledger(spark, t).filter(F.col("customer_id").isNotNull())
    order = [F.col("updated_at").desc(), F.col("transaction_id").desc()]
    paged = page_within(entries, "customer_id", order, page, size, with_totals=False)
    return paged.select("customer_id", "position", "transaction_id", "points", "type",
                        F.col("updated_at").alias("created_at"))


LOYALTY_HISTORY_SQL = f"""
WITH e AS ({PAYMENT_LOYALTY_LEDGER_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, transaction_id DESC) AS pos
      FROM e WHERE customer_id IS NOT NULL)
SELECT customer_id, pos::INTEGER AS position, transaction_id, points, type, updated_at AS created_at FROM r WHERE pos <= 10
"""


LOYALTY_BALANCES_SQL = _balances_sql()


def refunded_entries(t) -> DataFrame:
    """What payments that are now refunded had earned: ``transaction_id``, ``customer_id``, ``points``."""
    refunded = t.payments.filter(F.col("payment_status") == "refunded").select(F.col("id").alias("transaction_id"))
    return (payment_loyalty_ledger(t.spark, t).join(refunded, "transaction_id", "left_semi")
            .groupBy("transaction_id", "customer_id").agg(F.sum("points").alias("points")))


def take_back_refunded_points(spark: SparkSession, source) -> DataFrame:
    """The points each customer loses for refunded payments, and the balance left, which may be negative."""
    t = tables(spark, source)
    lost = refunded_entries(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("points").cast("bigint").alias("points"))
    held = loyalty_balances(spark, t).select("customer_id", F.col("balance").alias("held"))
    return lost.join(held, "customer_id").select(
        "customer_id", "payments", "points", (F.col("held") - F.col("points")).alias("balance"))


TAKE_BACK_REFUNDED_POINTS_SQL = f"""
WITH e AS ({PAYMENT_LOYALTY_LEDGER_SQL}), held AS ({LOYALTY_BALANCES_SQL}),
r AS (SELECT id FROM payments GROUP BY id HAVING arg_max(payment_status, updated_at) = 'refunded')
SELECT e.customer_id, count(DISTINCT e.transaction_id) AS payments, sum(e.points)::BIGINT AS points,
  (any_value(held.balance) - sum(e.points))::BIGINT AS balance
FROM e JOIN r ON r.id = e.transaction_id JOIN held ON held.customer_id = e.customer_id GROUP BY 1
"""


def new_entries(t, manual: DataFrame | None = None) -> DataFrame:
    """All points that are due but not in the stored ledger yet, in the ledger's form.

    Each entry has an id that says what it is for, and counts once, however often the
    job runs: an award for a payment or a completed booking, a negative adjustment for a
    refunded payment, or a row of ``manual`` (``id``, ``customer_id`` and signed ``points``).
    A payment that is refunded again gives back what it has earned since.  Entries of
    unknown customers are left out.
    """
    from chairside.plans.requests import status_change_verdicts
    ledger = t.clean("loyalty_ledger") if t.holds("loyalty_ledger") else None
    named = lambda kind, *parts: F.concat_ws("/", F.lit(kind), *parts).alias("entry_id")
    awards = payment_loyalty_ledger(t.spark, t).withColumn("at", F.unix_micros("updated_at"))
    none = F.lit(None).cast("bigint").alias("transaction_id")
    earned = awards.select(named("earn", "transaction_id", "at"), "customer_id", "points", F.lit("earn").alias("type"), "transaction_id")

    owners = t.bookings.select(F.col("id").alias("booking_id"), "customer_id")
    completed = status_change_verdicts(t).filter(F.col("points") != 0).join(owners, "booking_id").select(
        named("completion", "request_id"), "customer_id", F.col("points").cast("bigint"), F.lit("completion"), none)

    refunded = t.payments.filter(F.col("payment_status") == "refunded").select(F.col("id").alias("transaction_id"))
    back = awards.join(refunded, "transaction_id", "left_semi").groupBy("transaction_id", "customer_id").agg(
        F.max("at").alias("at"), F.sum("points").alias("points"))
    if ledger is not None:
        taken = ledger.filter("type = 'adjustment'").groupBy("transaction_id").agg(F.sum("points").alias("taken"))
        back = back.join(taken, "transaction_id", "left").withColumn("points", F.col("points") + zero_if_null("taken"))
    back = back.select(named("refund", "transaction_id", "at"), "customer_id", -F.col("points"), F.lit("adjustment"), "transaction_id")

    entries = earned.union(completed).union(back)
    if manual is not None:
        entries = entries.union(manual.select(named("manual", "id"), "customer_id", F.col("points").cast("bigint"), F.lit("manual"), none))
    entries = entries.join(t.clean("customers").select(F.col("id").alias("customer_id")), "customer_id", "left_semi").select(
        "entry_id", "customer_id", "points", "type", "transaction_id")
    return entries if ledger is None else entries.join(ledger.select("entry_id"), "entry_id", "left_anti")


def balances_after(t, entries: DataFrame) -> DataFrame:
    """What new ledger entries leave each customer: the sums by kind, and the balance, which may be negative."""
    part = lambda *kinds: F.sum(F.when(F.col("type").isin(*kinds), F.col("points")).otherwise(0))
    sums = entries.groupBy("customer_id").agg(
        part("earn", "completion").alias("awarded"), (-part("adjustment")).alias("taken_back"), part("manual").alias("manual"))
    held = t.clean("customers").select(F.col("id").alias("customer_id"), zero_if_null("loyalty_points").alias("held"))
    out = held.join(sums, "customer_id", "left").select(
        "customer_id", "held", *(zero_if_null(c).cast("bigint").alias(c) for c in ("awarded", "taken_back", "manual")))
    return out.select("customer_id", "awarded", "taken_back", "manual",
                      (F.col("held") + F.col("awarded") - F.col("taken_back") + F.col("manual")).cast("bigint").alias("balance"))


def post_loyalty_entries(spark: SparkSession, source, manual: DataFrame | None = None) -> DataFrame:
    """Each customer's balance once all new awards, refunds and manual entries are posted."""
    t = tables(spark, source)
    return balances_after(t, new_entries(t, manual))
