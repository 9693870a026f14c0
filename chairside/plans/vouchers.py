"""Voucher rules: eligibility, validation of attempts, discount pricing, usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chairside.functions.columns import as_date, truthy, zero_if_null
from chairside.operators.paging import positions_within
from chairside.plans.params import REPORT_DAY
from chairside.sources.tables import tables

MONEY_SUM = DecimalType(20, 2)


def voucher_key(c="voucher_code"):
    """A payment's voucher code as matched to vouchers.code: trimmed, upper-cased."""
    return F.upper(F.trim(F.col(c)))


def _redemptions(t) -> DataFrame:
    """Current payments carrying a known voucher code, with the booking's customer."""
    p = t.payments.filter(F.col("voucher_code").isNotNull()).withColumn("code", voucher_key())
    v = t.catalog("vouchers").select(F.col("id").alias("voucher_id"), "code")
    owners = t.bookings.select(F.col("id").alias("booking_id"), "customer_id")
    return p.join(v, "code").join(owners, "booking_id", "left")


def eligible_vouchers(spark: SparkSession, source, as_of=REPORT_DAY) -> DataFrame:
    """For every customer, the vouchers they may still use on a day, with their use count.

    The live vouchers (active, in date, under the global limit) are a slice
    of the fixed voucher catalog, broadcast when its stored size is checked,
    so pairing every customer with them ships a bounded list; the output
    grows linearly with customers.
    """
    t = tables(spark, source)
    day = as_date(as_of)
    live = (t.catalog("vouchers")
            .filter(truthy("is_active") & (F.col("valid_from") <= F.lit(day))
                    & (F.col("valid_until") >= F.lit(day))
                    & (F.col("max_usage").isNull() | (F.col("usage_count") < F.col("max_usage"))))
            .select(F.col("id").alias("voucher_id"), "code", "discount_value", "per_customer_limit"))
    uses = (_redemptions(t).filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "voucher_id").agg(F.count(F.lit(1)).alias("uses")))
    # ``live`` comes from the size-checked voucher catalog; when it is hinted,
    # the pairing is a broadcast nested loop over the bounded list.
    pairs = t.clean("customers").select(F.col("id").alias("customer_id")).crossJoin(live)
    out = pairs.join(uses, ["customer_id", "voucher_id"], "left").withColumn(
        "uses", zero_if_null("uses").cast("bigint"))
    out = out.filter(F.col("per_customer_limit").isNull()
                     | (F.col("uses") < F.col("per_customer_limit")))
    return out.select("customer_id", "voucher_id", "code", "discount_value", "uses")


_CURRENT = "(SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)"

ELIGIBLE_VOUCHERS_SQL = f"""
WITH u AS (
  SELECT b.customer_id, v.id AS voucher_id, count(*) AS n FROM {_CURRENT} p
  JOIN vouchers v ON v.code = upper(trim(p.voucher_code))
  JOIN (SELECT DISTINCT id, customer_id FROM bookings) b ON b.id = p.booking_id GROUP BY 1, 2
)
SELECT c.id AS customer_id, v.id AS voucher_id, v.code, v.discount_value, coalesce(u.n, 0)::BIGINT AS uses
FROM customers c CROSS JOIN vouchers v LEFT JOIN u ON u.customer_id = c.id AND u.voucher_id = v.id
WHERE v.is_active = true AND v.valid_from <= DATE '2025-11-30' AND v.valid_until >= DATE '2025-11-30'
  AND (v.max_usage IS NULL OR v.usage_count < v.max_usage)
  AND (v.per_customer_limit IS NULL OR coalesce(u.n, 0) < v.per_customer_limit)
"""


def voucher_verdicts(t, inclusive_end: bool = False) -> DataFrame:
    """Each voucher attempt on a current payment with its first failed check, or valid.

    Earlier attempts of the same customer on the same voucher are numbered
    with a skew-safe ranking, so a customer or voucher holding a large share
    of attempts is not sent to one task.
    """
    p = (t.payments.filter(F.col("voucher_code").isNotNull())
         .select(F.col("id").alias("transaction_id"), "booking_id", "amount", "created_at",
                 voucher_key().alias("code")))
    owners = t.bookings.select(F.col("id").alias("booking_id"), "customer_id")
    v = t.catalog("vouchers").select(
        F.col("id").alias("voucher_id"), "code", "is_active", "valid_from", "valid_until",
        "min_purchase", "max_usage", "usage_count", "per_customer_limit", "discount_type",
        "discount_value", "max_discount")
    a = p.join(owners, "booking_id", "left").join(v, "code", "left")
    # An attempt whose booking or customer is unknown has no earlier attempts.
    counted = F.col("voucher_id").isNotNull() & F.col("customer_id").isNotNull()
    known = a.filter(counted)
    numbered = positions_within(known, ["customer_id", "voucher_id"],
                                [F.col("created_at").asc(), F.col("transaction_id").asc()],
                                position="_nth")
    a = a.filter(~counted).withColumn("_nth", F.lit(None).cast("int")) \
        .unionByName(numbered)
    ts = F.col("created_at")
    limit = F.col("per_customer_limit")
    verdict = (F.when(F.col("voucher_id").isNull(), "not_found")
               .when(~truthy("is_active"), "inactive")
               .when(ts < F.to_timestamp(F.col("valid_from")), "not_yet_valid")
               .when(ts > (F.to_timestamp(F.date_add("valid_until", 1)) - F.expr("INTERVAL 1 MICROSECOND"))
                     if inclusive_end else ts > F.to_timestamp(F.col("valid_until")), "expired")
               .when(F.col("amount") < F.coalesce("min_purchase", F.lit(0)), "below_minimum")
               .when((F.col("max_usage") > 0) & (F.col("usage_count") >= F.col("max_usage")),
                     "usage_limit")
               .when((limit > 0) & ((F.col("_nth") - 1) >= limit), "customer_limit")
               .otherwise("valid"))
    return a.withColumn("verdict", verdict)


def validate_vouchers(spark: SparkSession, source, inclusive_end: bool = False) -> DataFrame:
    """First failed check of each voucher attempt, against one snapshot of vouchers.

    A voucher expires just after 00:00 UTC of its last day, as the checkout
    check does; ``inclusive_end=True`` keeps the whole last day valid, as
    the voucher listing does.
    """
    t = tables(spark, source)
    return voucher_verdicts(t, inclusive_end).select("transaction_id", "verdict")


VALIDATE_VOUCHERS_SQL = f"""
WITH a AS (
  SELECT p.id AS transaction_id, p.amount, p.created_at, b.customer_id, v.*
  FROM {_CURRENT} p LEFT JOIN (SELECT DISTINCT id, customer_id FROM bookings) b ON b.id = p.booking_id
  LEFT JOIN vouchers v ON v.code = upper(trim(p.voucher_code))
  WHERE p.voucher_code IS NOT NULL
), n AS (
  SELECT *, CASE WHEN id IS NOT NULL THEN row_number() OVER (PARTITION BY customer_id, id ORDER BY created_at, transaction_id) END AS nth FROM a
)
SELECT transaction_id, CASE
  WHEN id IS NULL THEN 'not_found'
  WHEN NOT coalesce(is_active, false) THEN 'inactive'
  WHEN created_at < CAST(valid_from AS TIMESTAMP) AT TIME ZONE 'UTC' THEN 'not_yet_valid'
  WHEN created_at > CAST(valid_until AS TIMESTAMP) AT TIME ZONE 'UTC' THEN 'expired'
  WHEN amount < coalesce(min_purchase, 0) THEN 'below_minimum'
  WHEN max_usage > 0 AND usage_count >= max_usage THEN 'usage_limit'
  WHEN per_customer_limit > 0 AND nth - 1 >= per_customer_limit THEN 'customer_limit'
  ELSE 'valid' END AS verdict
FROM n
"""


def price_discounts(spark: SparkSession, source, cap: bool = False) -> DataFrame:
    """Discount, net amount and one-percent points for each voucher attempt.

    Percentage: floor(amount x value / 100) in exact decimals; fixed: the
    value itself, even above the amount.  Invalid attempts get no discount.
    ``cap=True`` applies the voucher's max_discount and never discounts
    below zero.
    """
    t = tables(spark, source)
    a = voucher_verdicts(t)
    pct = F.floor(F.col("amount") * F.col("discount_value") / F.lit(100))
    discount = (F.when(F.col("verdict") != "valid", F.lit(0))
                .when(F.col("discount_type") == "percentage", pct)
                .otherwise(F.col("discount_value"))).cast(MONEY_SUM)
    if cap:
        discount = F.least(discount, F.coalesce(F.col("max_discount"), discount), F.col("amount")).cast(MONEY_SUM)
    out = a.withColumn("discount", discount).withColumn(
        "net", (F.col("amount") - F.col("discount")).cast(MONEY_SUM))
    return out.select("transaction_id", "verdict", "discount", "net",
                      F.floor(F.col("net") / F.lit(100)).cast("bigint").alias("points"))


PRICE_DISCOUNTS_SQL = f"""
WITH v AS ({VALIDATE_VOUCHERS_SQL}),
a AS (
  SELECT p.id AS transaction_id, p.amount, vv.discount_type, vv.discount_value FROM {_CURRENT} p
  LEFT JOIN vouchers vv ON vv.code = upper(trim(p.voucher_code)) WHERE p.voucher_code IS NOT NULL
), d AS (
  SELECT a.transaction_id, v.verdict, a.amount, CASE WHEN v.verdict <> 'valid' THEN 0
    WHEN a.discount_type = 'percentage' THEN floor(a.amount * a.discount_value / 100) ELSE a.discount_value END AS discount
  FROM a JOIN v USING (transaction_id)
)
SELECT transaction_id, verdict, discount::DECIMAL(20,2) AS discount, (amount - discount)::DECIMAL(20,2) AS net,
  floor((amount - discount) / 100)::BIGINT AS points FROM d
"""


def record_voucher_usage(spark: SparkSession, source) -> DataFrame:
    """Redemptions per voucher from current payments, and the raised usage count.

    Nothing is validated again: inactive, expired and exhausted vouchers
    count too; unknown codes are ignored.
    """
    t = tables(spark, source)
    n = _redemptions(t).groupBy("voucher_id").agg(F.count(F.lit(1)).alias("redemptions"))
    v = t.catalog("vouchers").select(F.col("id").alias("voucher_id"), "code", "usage_count")
    out = v.join(n, "voucher_id", "left").withColumn(
        "redemptions", zero_if_null("redemptions").cast("bigint"))
    return out.select("voucher_id", "code", "redemptions",
                      (zero_if_null("usage_count") + F.col("redemptions")).cast("bigint")
                      .alias("usage_count"))


RECORD_VOUCHER_USAGE_SQL = f"""
WITH n AS (SELECT v.id, count(*) AS n FROM {_CURRENT} p JOIN vouchers v ON v.code = upper(trim(p.voucher_code)) GROUP BY 1)
SELECT v.id AS voucher_id, v.code, coalesce(n.n, 0)::BIGINT AS redemptions,
  (coalesce(v.usage_count, 0) + coalesce(n.n, 0))::BIGINT AS usage_count
FROM vouchers v LEFT JOIN n ON n.id = v.id
"""


def usage_rows(t) -> DataFrame:
    """Redemptions in the voucher_usage table's shape (used_at = payment creation)."""
    r = _redemptions(t)
    return r.select(F.col("voucher_id"), "customer_id", "booking_id",
                    F.col("id").alias("transaction_id"), "discount_amount",
                    F.col("created_at").alias("used_at"))


def voucher_usage_history(spark: SparkSession, source) -> DataFrame:
    """Each voucher's redemptions with customer name and payment code, newest first.

    Positions are numbered per voucher with a skew-safe ranking: one popular
    voucher can hold a large share of all redemptions.
    """
    t = tables(spark, source)
    users = t.clean("users").select(F.col("id").alias("user_id"), F.col("name").alias("customer_name"))
    cust = t.clean("customers").select(F.col("id").alias("customer_id"), "user_id").join(users, "user_id")
    r = _redemptions(t).filter(F.col("customer_id").isNotNull()).join(cust, "customer_id")
    numbered = positions_within(r, ["voucher_id"], [F.col("created_at").desc(), F.col("id").desc()])
    return numbered.select("voucher_id", "position", F.col("id").alias("transaction_id"),
                           "transaction_code", "customer_name", "discount_amount",
                           F.col("created_at").alias("used_at"))


VOUCHER_USAGE_HISTORY_SQL = f"""
WITH r AS (
  SELECT v.id AS voucher_id, p.id AS transaction_id, p.transaction_code, u.name AS customer_name, p.discount_amount, p.created_at
  FROM {_CURRENT} p JOIN vouchers v ON v.code = upper(trim(p.voucher_code))
  JOIN (SELECT DISTINCT id, customer_id FROM bookings) b ON b.id = p.booking_id
  JOIN customers c ON c.id = b.customer_id JOIN users u ON u.id = c.user_id
)
SELECT voucher_id, (row_number() OVER (PARTITION BY voucher_id ORDER BY created_at DESC, transaction_id DESC))::INTEGER AS position,
  transaction_id, transaction_code, customer_name, discount_amount, created_at AS used_at FROM r
"""
