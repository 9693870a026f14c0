"""Running stock levels from a stream of product sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.plans.inventory import stock_levels
from chairside.sources.tables import tables
from chairside.streaming.common import Versioned, read_stream, run_update_mode, work_folder

SOLD_SCHEMA = "product_id bigint, sold bigint"


def stream_stock_levels(spark: SparkSession, source, folder: str | None = None, stream_folder: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Running stock per product while sales arrive, with the low-stock flag.

    A streaming ``dropDuplicates`` on the sale id (a sale counts once) feeds
    a running sum of sold quantities per product in update mode; no
    watermark is used, so late sales count.  Each micro-batch writes the
    changed products only.  Stock adjustments are a static table.  The result
    converges to the batch stock levels over the same sales.
    """
    t = tables(spark, source)
    root = work_folder(spark, "stock-levels", folder)
    table = Versioned(spark, f"{root}/sold", ["product_id"])
    running = (read_stream(spark, t, "product_sales", stream_folder, files_per_trigger).dropDuplicates(["id"])
               .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("sold")))
    run_update_mode(running, table.write, f"{root}/checkpoint")
    sold = table.latest(SOLD_SCHEMA).select("product_id", F.col("sold").alias("quantity"))
    return stock_levels(spark, t, sold, t.clean("stock_adjustments"))
