"""Payment reports over the payment version feed.

Every report reads the *current* payment: the version with the greatest
``updated_at`` per payment id (see ``Tables.payments``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chairside.functions.columns import as_date, contains_ci, decimal_mean, is_status
from chairside.operators.versions import latest_versions
from chairside.plans.params import RANGE_END, RANGE_START
from chairside.sources.tables import tables

MONEY_SUM = DecimalType(20, 2)

CURRENT_PAYMENTS_SQL = """
  SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""


def _paid_in_range(t, start_date, end_date) -> DataFrame:
    """Current paid payments whose UTC paid date lies in [start, end]; pushed as a range."""
    start, end = as_date(start_date), as_date(end_date)
    paid_day = F.to_date("paid_at")
    return t.payments.filter(is_status("payment_status", "paid")
                             & (paid_day >= F.lit(start)) & (paid_day <= F.lit(end)))


def payment_snapshot(t) -> DataFrame:
    """The newest version of every payment, and when all its versions were made (``version_times``)."""
    return latest_versions(t.raw("payments"), key="id", order="updated_at", times_as="version_times").withColumn(
        "version_count", F.size("version_times").cast("bigint"))


def transaction_snapshot(spark: SparkSession, source) -> DataFrame:
    """Current state of every payment, merged from the version feed.

    One row per payment id with all fourteen columns of its newest version
    and the number of distinct versions seen.  Late rows are placed by
    ``updated_at``, not arrival.
    """
    return payment_snapshot(tables(spark, source)).drop("version_times")


TRANSACTION_SNAPSHOT_SQL = """
WITH v AS (SELECT DISTINCT * FROM payments)
SELECT * EXCLUDE (rn), (count(*) OVER (PARTITION BY id))::BIGINT AS version_count FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM v
) QUALIFY rn = 1
"""


def apply_payment_feed(snapshot: DataFrame, appended: DataFrame) -> DataFrame:
    """Upsert appended feed rows into a snapshot made by ``payment_snapshot``.

    A payment changes only when an appended row is newer than its stored
    version.  ``version_count`` grows by the versions not seen before, however
    often the feed delivers one.
    """
    cols = [c for c in snapshot.columns if c not in ("version_count", "version_times")]
    new = latest_versions(appended.select(cols), key="id", order="updated_at", times_as="version_times")
    both = snapshot.select(*cols, "version_times").unionByName(new)
    times = F.array_distinct(F.flatten(F.collect_list("version_times")))
    return both.groupBy("id").agg(F.max_by(F.struct(*cols), "updated_at").alias("_row"), times.alias("version_times")).select(
        "_row.*", "version_times", F.size("version_times").cast("bigint").alias("version_count"))


def revenue_summary(spark: SparkSession, source, start_date=RANGE_START,
                    end_date=RANGE_END) -> DataFrame:
    """Count, sum and mean of paid payments and their discounts in an inclusive date range."""
    t = tables(spark, source)
    paid = _paid_in_range(t, start_date, end_date)
    agg = paid.agg(F.count(F.lit(1)).alias("n"), F.sum("final_amount").alias("s"),
                   F.sum(F.coalesce("discount_amount", F.lit(0))).alias("d"))
    return agg.select(
        F.col("n").cast("bigint").alias("total_transactions"),
        F.coalesce("s", F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.coalesce(decimal_mean("s", "n", 6, 14), F.lit(0)).cast(DecimalType(14, 6))
        .alias("average_transaction"),
        F.coalesce("d", F.lit(0)).cast(MONEY_SUM).alias("total_discounts"))


REVENUE_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_PAYMENTS_SQL}),
p AS (SELECT * FROM cur WHERE payment_status = 'paid'
      AND CAST(paid_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30')
SELECT count(*)::BIGINT AS total_transactions,
  coalesce(sum(final_amount), 0)::DECIMAL(20,2) AS total_revenue,
  coalesce(round(sum(final_amount)::DECIMAL(38,10) / count(*), 6), 0)::DECIMAL(14,6) AS average_transaction,
  coalesce(sum(coalesce(discount_amount, 0)), 0)::DECIMAL(20,2) AS total_discounts
FROM p
"""


def daily_revenue(spark: SparkSession, source, start_date=RANGE_START,
                  end_date=RANGE_END) -> DataFrame:
    """Paid payment count and revenue per UTC payment date in an inclusive range."""
    t = tables(spark, source)
    return (_paid_in_range(t, start_date, end_date)
            .groupBy(F.to_date("paid_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("final_amount").cast(MONEY_SUM).alias("revenue")))


DAILY_REVENUE_SQL = f"""
WITH cur AS ({CURRENT_PAYMENTS_SQL})
SELECT CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS date, count(*)::BIGINT AS transaction_count,
       sum(final_amount)::DECIMAL(20,2) AS revenue
FROM cur WHERE payment_status = 'paid'
  AND CAST(paid_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY 1
"""


def daily_revenue_by_created(spark: SparkSession, source) -> DataFrame:
    """Paid payments per UTC creation date over the whole history."""
    t = tables(spark, source)
    paid = t.payments.filter(is_status("payment_status", "paid"))
    agg = paid.groupBy(F.to_date("created_at").alias("transaction_date")).agg(
        F.count_distinct("id").alias("total_transactions"),
        F.sum("final_amount").alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select("transaction_date", F.col("total_transactions").cast("bigint"),
                      F.col("s").cast(MONEY_SUM).alias("total_revenue"),
                      decimal_mean("s", "n", 6, 14).alias("avg_transaction"))


DAILY_REVENUE_BY_CREATED_SQL = f"""
WITH cur AS ({CURRENT_PAYMENTS_SQL})
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS transaction_date,
       count(DISTINCT id)::BIGINT AS total_transactions,
       sum(final_amount)::DECIMAL(20,2) AS total_revenue,
       round(sum(final_amount)::DECIMAL(38,10) / count(*), 6)::DECIMAL(14,6) AS avg_transaction
FROM cur WHERE payment_status = 'paid' GROUP BY 1
"""


def payment_method_breakdown(spark: SparkSession, source, start_date=RANGE_START,
                             end_date=RANGE_END) -> DataFrame:
    """Paid payment count and total per payment method in an inclusive date range."""
    t = tables(spark, source)
    return (_paid_in_range(t, start_date, end_date).groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("final_amount").cast(MONEY_SUM).alias("total")))


PAYMENT_METHOD_BREAKDOWN_SQL = f"""
WITH cur AS ({CURRENT_PAYMENTS_SQL})
SELECT payment_method, count(*)::BIGINT AS count, sum(final_amount)::DECIMAL(20,2) AS total
FROM cur WHERE payment_status = 'paid'
  AND CAST(paid_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY 1
"""


def transaction_search(spark: SparkSession, source, payment_status=None,
                       payment_method=None, start_date=None, end_date=None,
                       search: str | None = None) -> DataFrame:
    """Filterable, searchable payment list with booking code and customer name.

    Filters that are None add nothing; the paid-date range applies only
    when both ends are given.
    """
    t = tables(spark, source)
    p = t.payments
    if payment_status is not None:
        p = p.filter(F.col("payment_status") == payment_status)
    if payment_method is not None:
        p = p.filter(F.col("payment_method") == payment_method)
    if start_date is not None and end_date is not None:
        d = F.to_date("paid_at")
        p = p.filter((d >= F.lit(as_date(start_date))) & (d <= F.lit(as_date(end_date))))
    b = t.bookings.select(F.col("id").alias("booking_id"), "booking_code", "customer_id")
    c = t.clean("customers").select(F.col("id").alias("customer_id"), "user_id")
    u = t.clean("users").select(F.col("id").alias("user_id"), F.col("name").alias("customer_name"))
    out = p.join(b, "booking_id").join(c, "customer_id").join(u, "user_id")
    if search:
        out = out.filter(contains_ci(search, "transaction_code", "booking_code", "customer_name"))
    return out.select(F.col("id").alias("transaction_id"), "transaction_code", "booking_id",
                      "booking_code", "customer_name", "payment_method", "payment_status",
                      "final_amount", "paid_at")


TRANSACTION_SEARCH_SQL = f"""
WITH cur AS ({CURRENT_PAYMENTS_SQL})
SELECT p.id AS transaction_id, p.transaction_code, p.booking_id, b.booking_code,
       u.name AS customer_name, p.payment_method, p.payment_status, p.final_amount, p.paid_at
FROM cur p JOIN (SELECT DISTINCT * FROM bookings) b ON b.id = p.booking_id
JOIN customers c ON c.id = b.customer_id JOIN users u ON u.id = c.user_id
WHERE p.payment_status = 'paid' AND p.payment_method = 'transfer'
  AND CAST(p.paid_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
"""


def payment_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Every booking's total beside its priced lines and what was paid for it.

    Open bookings show a negative ``difference``, double payments a positive one,
    and payments for a booking that does not exist have no status and total.
    Lines and payments are summed per booking before they meet.
    """
    t = tables(spark, source)
    paid = t.payments.filter(F.col("payment_status") == "paid").groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid_amount"))
    lines = t.booking_services.groupBy("booking_id").agg(F.sum("price").alias("line_total"))
    booked = t.bookings.select(F.col("id").alias("booking_id"), "status", "total_price")
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM)
    return booked.join(paid, "booking_id", "full").join(lines, "booking_id", "left").select(
        "booking_id", "status", "total_price", money("line_total").alias("line_total"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"), money("paid_amount").alias("paid_amount"),
        (money("paid_amount") - money("total_price")).cast(MONEY_SUM).alias("difference"))


PAYMENT_RECONCILIATION_SQL = f"""
WITH p AS (SELECT booking_id, count(*) AS payments, sum(amount) AS paid FROM ({CURRENT_PAYMENTS_SQL})
  WHERE payment_status = 'paid' GROUP BY 1),
l AS (SELECT booking_id, sum(price) AS lines FROM (SELECT DISTINCT * FROM booking_services) GROUP BY 1),
b AS (SELECT DISTINCT id, status, total_price FROM bookings)
SELECT coalesce(b.id, p.booking_id) AS booking_id, b.status, b.total_price, coalesce(l.lines, 0)::DECIMAL(20,2) AS line_total,
  coalesce(p.payments, 0)::BIGINT AS payments, coalesce(p.paid, 0)::DECIMAL(20,2) AS paid_amount,
  (coalesce(p.paid, 0) - coalesce(b.total_price, 0))::DECIMAL(20,2) AS difference
FROM b FULL JOIN p ON p.booking_id = b.id LEFT JOIN l ON l.booking_id = coalesce(b.id, p.booking_id)
"""


def payment_month_ends(spark: SparkSession, source) -> DataFrame:
    """Number and amount of payments per status at the end of every month, as they stood then.

    A payment enters its status in the month whose end first finds it there, and
    leaves the one before.  These moves are summed per month and status and then
    carried forward, so no payment is repeated for the months in which it rests.
    """
    t = tables(spark, source)
    month = F.trunc(F.to_date("updated_at"), "month")
    ends = t.raw("payments").groupBy("id", month.alias("month")).agg(
        F.max_by(F.struct("payment_status", "final_amount"), "updated_at").alias("now"))
    before = F.lag("now").over(Window.partitionBy("id").orderBy("month"))
    move = lambda state, sign: F.struct(
        state["payment_status"].alias("payment_status"), F.lit(sign).alias("payments"),
        (state["final_amount"] * sign).cast(MONEY_SUM).alias("amount"))
    moves = ends.withColumn("before", before).select("month", F.explode(F.array_compact(F.array(
        move(F.col("now"), 1), F.when(F.col("before").isNotNull(), move(F.col("before"), -1))))).alias("move"))
    # From here on there is one row per month and status.
    moved = moves.groupBy("month", "move.payment_status").agg(
        F.sum("move.payments").alias("payments"), F.sum("move.amount").alias("amount"))
    one_status = Window.partitionBy("payment_status").orderBy("month")
    last = F.max("month").over(Window.partitionBy(F.lit(0)))
    stands = moved.select(
        "month", "payment_status", F.sum("payments").over(one_status).alias("payments"),
        F.sum("amount").over(one_status).cast(MONEY_SUM).alias("amount"),
        F.coalesce(F.add_months(F.lead("month").over(one_status), -1), last).alias("until"))
    return stands.filter("payments > 0").select(
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"), "payment_status", "payments", "amount")


PAYMENT_MONTH_ENDS_SQL = """
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(updated_at)::TIMESTAMP), max(updated_at)::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM payments
), stands AS (
  SELECT month, payment_status, final_amount FROM months JOIN payments ON updated_at::TIMESTAMP < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY updated_at DESC) = 1
)
SELECT month::DATE AS month, payment_status, count(*) AS payments, sum(final_amount) AS amount FROM stands GROUP BY ALL
"""
