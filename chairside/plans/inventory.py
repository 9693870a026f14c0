"""Retail stock: levels from sales and adjustments, times without stock, and per-product sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.columns import truthy, zero_if_null
from chairside.operators.paging import positions_within
from chairside.operators.totals import running_total
from chairside.sources.tables import tables


def stock_deltas(sales: DataFrame, adjustments: DataFrame | None = None, *also: str) -> DataFrame:
    """Signed stock changes, with other columns that both tables have: each sale subtracts
    its quantity; an adjustment adds when its operation is 'add' and subtracts otherwise."""
    out = sales.select("product_id", *also, (-F.col("quantity").cast("bigint")).alias("delta"))
    if adjustments is not None:
        out = out.unionByName(adjustments.select(
            "product_id", *also,
            F.when(F.col("operation") == "add", F.col("amount")).otherwise(-F.col("amount"))
            .cast("bigint").alias("delta")))
    return out


def with_low_flag(df: DataFrame) -> DataFrame:
    """Low when active and at or below the reorder level; a null level never flags."""
    return df.withColumn("low_stock", F.coalesce(truthy("is_active") & (F.col("stock") <= F.col("min_stock")),
                                                 F.lit(False)))


def stock_levels(spark: SparkSession, source, sales: DataFrame | None = None,
                 adjustments: DataFrame | None = None) -> DataFrame:
    """Stock per product: opening stock minus new sales plus signed adjustments,
    allowed to go negative, with the low-stock flag.

    Deltas are summed per product (partial aggregation before the shuffle)
    and joined to the fixed product catalog.  Without given sales, the stored
    sales and adjustments count.
    """
    t = tables(spark, source)
    if sales is None:
        sales, adjustments = t.clean("product_sales"), t.clean("stock_adjustments")
    moved = stock_deltas(sales, adjustments).groupBy("product_id").agg(F.sum("delta").alias("moved"))
    p = t.catalog("products").select(F.col("id").alias("product_id"), "name", "is_active", "min_stock",
                                     F.col("stock").alias("opening"))
    out = p.join(moved, "product_id", "left").withColumn(
        "stock", (zero_if_null("opening") + zero_if_null("moved")).cast("bigint"))
    return with_low_flag(out).select("product_id", "name", "opening",
                                     zero_if_null("moved").cast("bigint").alias("moved"), "stock",
                                     "min_stock", "is_active", "low_stock")


def stock_outs(spark: SparkSession, source) -> DataFrame:
    """Every unbroken period in which a product's stock was 0 or less, with the lowest stock in it.

    ``since`` is null if the product started without stock, ``until`` if it still
    has none.  Stock is a running total of the changes, those of one instant
    together; the periods are numbered by a second one over their beginnings.  Both
    add up per day first, so a product with a large share of all sales is spread
    over as many tasks as it has days.
    """
    t = tables(spark, source)
    p = t.catalog("products")
    opening = p.select(F.col("id").alias("product_id"), F.lit(None).cast("timestamp").alias("changed_at"),
                       zero_if_null("stock").cast("bigint").alias("delta"))
    changes = (stock_deltas(t.clean("product_sales").withColumnRenamed("sold_at", "changed_at"),
                            t.clean("stock_adjustments").withColumnRenamed("created_at", "changed_at"), "changed_at")
               .groupBy("product_id", "changed_at").agg(F.sum("delta").alias("delta"))
               .join(p.select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    day = F.coalesce(F.unix_date(F.to_date("changed_at")), F.lit(-(2**31)))
    rows = opening.unionByName(changes).withColumn("day", day)
    rows = running_total(rows, "product_id", "day", "changed_at", F.col("delta"), "stock")
    first, out = F.col("changed_at").isNull(), F.col("stock") <= 0
    was_out = ~first & (F.col("stock") - F.col("delta") <= 0)
    rows = running_total(rows, "product_id", "day", "changed_at", (out & ~was_out).cast("bigint"), "period")
    return rows.filter((F.col("period") > 0) & (out | was_out)).groupBy("product_id", "period").agg(
        F.min(F.when(out & ~was_out, F.col("changed_at"))).alias("since"),
        F.min(F.when(~out, F.col("changed_at"))).alias("until"),
        F.min(F.when(out, F.col("stock"))).alias("lowest_stock")).drop("period")


STOCK_OUTS_SQL = """
WITH d AS (
  SELECT product_id, sold_at AS changed_at, -quantity AS delta FROM (SELECT DISTINCT * FROM product_sales)
  UNION ALL
  SELECT product_id, created_at, CASE WHEN operation = 'add' THEN amount ELSE -amount END FROM (SELECT DISTINCT * FROM stock_adjustments)
), s AS (
  SELECT p.id AS product_id, d.changed_at, coalesce(p.stock, 0) + coalesce(sum(sum(d.delta)) OVER (PARTITION BY p.id ORDER BY d.changed_at), 0) AS stock
  FROM products p JOIN d ON d.product_id = p.id GROUP BY p.id, p.stock, d.changed_at
  UNION ALL SELECT id, NULL, coalesce(stock, 0) FROM products
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)
    - row_number() OVER (PARTITION BY product_id, stock <= 0 ORDER BY changed_at NULLS FIRST) AS run,
    lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST) AS next_change
  FROM s
)
SELECT product_id, CASE WHEN bool_or(changed_at IS NULL) THEN NULL ELSE min(changed_at) END AS since,
  CASE WHEN bool_or(next_change IS NULL) THEN NULL ELSE max(next_change) END AS until, min(stock)::BIGINT AS lowest_stock
FROM runs WHERE stock <= 0 GROUP BY product_id, run
"""


def product_sales_history(spark: SparkSession, source, sales: DataFrame | None = None) -> DataFrame:
    """Each product's sales, newest first, with the payment code and paid time when
    the sale belongs to a payment.  Positions are numbered per product with a
    skew-safe ranking, since one product can hold a large share of sales."""
    t = tables(spark, source)
    sales = t.clean("product_sales") if sales is None else sales
    pays = t.payments.select(F.col("id").alias("transaction_id"), "transaction_code", "paid_at")
    s = sales.join(pays, "transaction_id", "left")
    numbered = positions_within(s, ["product_id"], [F.col("sold_at").desc(), F.col("id").desc()])
    return numbered.select("product_id", "position", F.col("id").alias("sale_id"), "quantity", "price",
                           "total", "sold_at", "transaction_id", "transaction_code", "paid_at")
