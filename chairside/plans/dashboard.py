"""Admin dashboard reports: headline figures, booking statistics, trends, charts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chairside.functions.columns import (
    as_date, counted, is_status, sunday_week, zero_if_null,
)
from chairside.plans.params import REPORT_DAY
from chairside.sources.tables import tables

MONEY_SUM = DecimalType(20, 2)


def _rank_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    merge of at most k rows per partition, so the rank window below runs on
    k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def dashboard_kpis(spark: SparkSession, source, as_of=REPORT_DAY) -> DataFrame:
    """The ten headline figures of the admin dashboard, in one row.

    Bookings are scanned once: every booking figure is a conditional
    aggregate of the same pass.  The three catalog counts are one-row
    aggregates joined on.
    """
    t = tables(spark, source)
    day = as_date(as_of)
    month_start = day.replace(day=1)
    next_month = (month_start + dt.timedelta(days=32)).replace(day=1)
    b = t.bookings.select("status", "booking_date", "total_price")
    is_counted = counted("status")
    today = F.col("booking_date") == F.lit(day)
    in_month = (F.col("booking_date") >= F.lit(month_start)) & (F.col("booking_date") < F.lit(next_month))
    price = F.col("total_price")

    def money(cond):
        return F.coalesce(F.sum(F.when(cond, price)), F.lit(0)).cast(MONEY_SUM)

    figures = b.agg(
        F.count_if(is_counted).alias("total_bookings"),
        F.count_if(is_counted & today).alias("today_bookings"),
        money(is_counted).alias("total_revenue"),
        money(is_counted & today).alias("today_revenue"),
        money(is_counted & in_month).alias("month_revenue"),
        F.count_if(is_status("status", "pending")).alias("pending_bookings"),
        F.count_if(is_status("status", "confirmed")).alias("confirmed_bookings"),
    )
    customers = t.clean("customers").agg(F.count(F.lit(1)).alias("total_customers"))
    services = t.clean("services").agg(F.count(F.lit(1)).alias("total_services"))
    stylists = t.clean("stylists").agg(
        F.count_if(F.coalesce(F.col("is_available"), F.lit(False))).alias("available_stylists"))
    return (customers.crossJoin(figures).crossJoin(services).crossJoin(stylists)
            .select("total_customers", "total_bookings", "today_bookings", "total_revenue",
                    "today_revenue", "month_revenue", "pending_bookings", "confirmed_bookings",
                    "total_services", "available_stylists"))


DASHBOARD_KPIS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT
  (SELECT count(*) FROM customers)::BIGINT AS total_customers,
  (SELECT count(*) FROM b WHERE status IN ('confirmed','completed'))::BIGINT AS total_bookings,
  (SELECT count(*) FROM b WHERE status IN ('confirmed','completed') AND booking_date = DATE '2025-11-30')::BIGINT AS today_bookings,
  (SELECT coalesce(sum(total_price), 0) FROM b WHERE status IN ('confirmed','completed'))::DECIMAL(20,2) AS total_revenue,
  (SELECT coalesce(sum(total_price), 0) FROM b WHERE status IN ('confirmed','completed') AND booking_date = DATE '2025-11-30')::DECIMAL(20,2) AS today_revenue,
  (SELECT coalesce(sum(total_price), 0) FROM b WHERE status IN ('confirmed','completed') AND year(booking_date) = 2025 AND month(booking_date) = 11)::DECIMAL(20,2) AS month_revenue,
  (SELECT count(*) FROM b WHERE status = 'pending')::BIGINT AS pending_bookings,
  (SELECT count(*) FROM b WHERE status = 'confirmed')::BIGINT AS confirmed_bookings,
  (SELECT count(*) FROM services)::BIGINT AS total_services,
  (SELECT count(*) FROM stylists WHERE is_available)::BIGINT AS available_stylists
"""


def booking_stats(spark: SparkSession, source, as_of=REPORT_DAY, same_year: bool = False) -> DataFrame:
    """Admin booking statistics in one pass over bookings.

    ``this_week`` and ``this_month`` compare the week number (Sundays since
    January 1) and month number only, ignoring the year, as the admin page
    does; ``same_year=True`` also requires the year of as_of.  Over an empty
    table every figure but the total is null.
    """
    t = tables(spark, source)
    day = as_date(as_of)
    week = int(day.strftime("%U"))
    b = t.bookings.select("status", "booking_date", "total_price")
    year_ok = (F.year("booking_date") == F.lit(day.year)) if same_year else F.lit(True)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return b.agg(
        F.count(F.lit(1)).alias("total_bookings"),
        n(is_status("status", "pending")).alias("pending"),
        n(is_status("status", "confirmed")).alias("confirmed"),
        n(is_status("status", "completed")).alias("completed"),
        n(is_status("status", "cancelled")).alias("cancelled"),
        F.sum(F.when(is_status("status", "completed"), F.col("total_price")).otherwise(0))
        .cast(MONEY_SUM).alias("total_revenue"),
        n(F.col("booking_date") == F.lit(day)).alias("today"),
        n((sunday_week("booking_date") == F.lit(week)) & year_ok).alias("this_week"),
        n((F.month("booking_date") == F.lit(day.month)) & year_ok).alias("this_month"),
    )


BOOKING_STATS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT count(*)::BIGINT AS total_bookings,
  sum(CASE WHEN status = 'pending' THEN 1 ELSE 0 END)::BIGINT AS pending,
  sum(CASE WHEN status = 'confirmed' THEN 1 ELSE 0 END)::BIGINT AS confirmed,
  sum(CASE WHEN status = 'completed' THEN 1 ELSE 0 END)::BIGINT AS completed,
  sum(CASE WHEN status = 'cancelled' THEN 1 ELSE 0 END)::BIGINT AS cancelled,
  sum(CASE WHEN status = 'completed' THEN total_price ELSE 0 END)::DECIMAL(20,2) AS total_revenue,
  sum(CASE WHEN booking_date = DATE '2025-11-30' THEN 1 ELSE 0 END)::BIGINT AS today,
  sum(CASE WHEN CAST(strftime(booking_date, '%U') AS INTEGER) = CAST(strftime(DATE '2025-11-30', '%U') AS INTEGER) THEN 1 ELSE 0 END)::BIGINT AS this_week,
  sum(CASE WHEN month(booking_date) = 11 THEN 1 ELSE 0 END)::BIGINT AS this_month
FROM b
"""


def booking_status_breakdown(spark: SparkSession, source) -> DataFrame:
    """Number of distinct bookings per status value as stored (stray spellings apart)."""
    t = tables(spark, source)
    return t.bookings.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


BOOKING_STATUS_BREAKDOWN_SQL = """
SELECT status, count(*)::BIGINT AS count FROM (SELECT DISTINCT * FROM bookings) GROUP BY status
"""


REVENUE_PERIODS = {"week": 7, "month": 30, "year": None}


def revenue_trend(spark: SparkSession, source, as_of=REPORT_DAY,
                  periods=("week", "month", "year")) -> DataFrame:
    """Paid revenue per day (week, month) or per month (year) since a trailing start.

    The start is as_of minus 7 days, 30 days or 12 calendar months, at 00:00
    UTC, with no upper bound.  Current payments are aggregated once per paid
    day from the earliest start; every period is then rolled up from those
    daily totals, so the payment feed is read and shuffled a single time.
    """
    if isinstance(periods, str):
        periods = (periods,)
    for p in periods:
        if p not in REVENUE_PERIODS:
            raise ValueError(f"unknown revenue period {p!r}; use week, month or year")
    t = tables(spark, source)
    day = as_date(as_of)
    starts = {p: (day - dt.timedelta(days=n)) if n else _minus_months(day, 12)
              for p, n in REVENUE_PERIODS.items() if p in periods}
    earliest = min(starts.values())
    paid = t.payments.filter(is_status("payment_status", "paid")
                             & (F.col("paid_at") >= F.lit(earliest).cast("timestamp")))
    daily = paid.groupBy(F.to_date("paid_at").alias("d")).agg(
        F.sum("final_amount").alias("revenue"))
    parts = []
    for p, start in starts.items():
        window = daily.filter(F.col("d") >= F.lit(start))
        fmt = "yyyy-MM" if p == "year" else "yyyy-MM-dd"
        parts.append(window.groupBy(F.date_format("d", fmt).alias("bucket"))
                     .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
                     .select(F.lit(p).alias("period"), "bucket", "revenue"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _minus_months(day: dt.date, months: int) -> dt.date:
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    m += 1
    import calendar
    return dt.date(y, m, min(day.day, calendar.monthrange(y, m)[1]))


REVENUE_TREND_SQL = """
WITH cur AS (
  SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), paid AS (
  SELECT CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS d, final_amount FROM cur
  WHERE payment_status = 'paid' AND paid_at IS NOT NULL
)
SELECT 'week' AS period, strftime(d, '%Y-%m-%d') AS bucket, sum(final_amount)::DECIMAL(20,2) AS revenue
FROM paid WHERE d >= DATE '2025-11-23' GROUP BY 2
UNION ALL
SELECT 'month', strftime(d, '%Y-%m-%d'), sum(final_amount)::DECIMAL(20,2)
FROM paid WHERE d >= DATE '2025-10-31' GROUP BY 2
UNION ALL
SELECT 'year', strftime(d, '%Y-%m'), sum(final_amount)::DECIMAL(20,2)
FROM paid WHERE d >= DATE '2024-11-30' GROUP BY 2
"""


def customer_growth(spark: SparkSession, source, as_of=REPORT_DAY,
                    periods=("month", "day")) -> DataFrame:
    """New customer profiles per month over the last 12 months, or per day over 30 days.

    'month' counts per 'YYYY-MM' since as_of minus 12 calendar months; any
    other period counts per 'YYYY-MM-DD' since as_of minus 30 days.  Every
    profile row counts.  Profiles are aggregated per day once and rolled up.
    """
    if isinstance(periods, str):
        periods = (periods,)
    t = tables(spark, source)
    day = as_date(as_of)
    starts = {p: _minus_months(day, 12) if p == "month" else day - dt.timedelta(days=30)
              for p in periods}
    earliest = min(starts.values())
    daily = (t.clean("customers")
             .filter(F.col("created_at") >= F.lit(earliest).cast("timestamp"))
             .groupBy(F.to_date("created_at").alias("d"))
             .agg(F.count(F.lit(1)).alias("n")))
    parts = []
    for p, start in starts.items():
        fmt = "yyyy-MM" if p == "month" else "yyyy-MM-dd"
        parts.append(daily.filter(F.col("d") >= F.lit(start))
                     .groupBy(F.date_format("d", fmt).alias("bucket"))
                     .agg(F.sum("n").cast("bigint").alias("new_customers"))
                     .select(F.lit(p).alias("period"), "bucket", "new_customers"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


CUSTOMER_GROWTH_SQL = """
SELECT 'month' AS period, strftime(CAST(created_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS bucket,
       count(*)::BIGINT AS new_customers
FROM customers WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) >= DATE '2024-11-30' GROUP BY 2
UNION ALL
SELECT 'day', strftime(CAST(created_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d'), count(*)::BIGINT
FROM customers WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) >= DATE '2025-10-31' GROUP BY 2
"""


def recent_bookings(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The k most recently created bookings of any status, with customer name and email."""
    t = tables(spark, source)
    b = t.bookings.select("id", "customer_id", "status", "booking_date", "total_price",
                          "created_at")
    cust = t.clean("customers").select(F.col("id").alias("customer_id"), "user_id")
    users = t.clean("users").select(F.col("id").alias("user_id"),
                                    F.col("name").alias("customer_name"),
                                    F.col("email").alias("customer_email"))
    joined = b.join(cust, "customer_id").join(users, "user_id")
    order = [F.col("created_at").desc(), F.col("id").desc()]
    return _rank_top(joined, order, k).select(
        "rank", F.col("id").alias("booking_id"), "customer_name", "customer_email", "status",
        "booking_date", "total_price", "created_at")


RECENT_BOOKINGS_SQL = """
SELECT (row_number() OVER (ORDER BY b.created_at DESC, b.id DESC))::INTEGER AS rank,
       b.id AS booking_id, u.name AS customer_name, u.email AS customer_email, b.status,
       b.booking_date, b.total_price, b.created_at
FROM (SELECT DISTINCT * FROM bookings) b
JOIN customers c ON c.id = b.customer_id JOIN users u ON u.id = c.user_id
ORDER BY b.created_at DESC, b.id DESC LIMIT 5
"""


def line_counts(t) -> DataFrame:
    """Distinct booking lines per service id, whatever the booking."""
    return t.booking_services.groupBy("service_id").agg(F.count(F.lit(1)).alias("booking_count"))


def service_demand_chart(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Top k services by booking lines, inactive services included, for the chart."""
    t = tables(spark, source)
    services = t.catalog("services").select(F.col("id").alias("service_id"), "name")
    counts = line_counts(t)
    joined = services.join(counts, "service_id", "left").withColumn(
        "booking_count", zero_if_null("booking_count").cast("bigint"))
    order = [F.col("booking_count").desc(), F.col("service_id").asc()]
    return _rank_top(joined, order, k).select("rank", "service_id", "name", "booking_count")


SERVICE_DEMAND_CHART_SQL = """
WITH lines AS (SELECT service_id, count(*) AS n FROM (SELECT DISTINCT * FROM booking_services) GROUP BY 1)
SELECT (row_number() OVER (ORDER BY coalesce(l.n, 0) DESC, s.id))::INTEGER AS rank,
       s.id AS service_id, s.name, coalesce(l.n, 0)::BIGINT AS booking_count
FROM services s LEFT JOIN lines l ON l.service_id = s.id
ORDER BY rank LIMIT 5
"""
