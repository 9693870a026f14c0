"""The nightly rebuild of all derived state, written as one consistent set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.sources.store import fresh_folder, publish
from chairside.sources.tables import tables


def derived_state(spark: SparkSession, source) -> dict[str, DataFrame]:
    """The refreshed tables: payment snapshot, earn ledger, and customers,
    stylists and vouchers with their recomputed points, tiers, ratings and counts."""
    from chairside.plans.customers import membership_tiers
    from chairside.plans.loyalty import loyalty_balances, payment_loyalty_ledger
    from chairside.plans.revenue import transaction_snapshot
    from chairside.plans.staff import stylist_ratings
    from chairside.plans.vouchers import record_voucher_usage
    t = tables(spark, source)
    balances = loyalty_balances(spark, t).select(F.col("customer_id").alias("id"), "balance")
    tiers = membership_tiers(spark, t).select(F.col("customer_id").alias("id"), "tier")
    customers = (t.clean("customers").join(balances, "id", "left").join(tiers, "id", "left")
                 .withColumn("loyalty_points", F.col("balance"))
                 .withColumn("membership_tier", F.col("tier")).drop("balance", "tier"))
    ratings = stylist_ratings(spark, t).select(
        F.col("stylist_id").alias("id"), F.col("rating").alias("_r"),
        F.col("total_reviews").cast("int").alias("_n"))
    stylists = (t.clean("stylists").join(ratings, "id", "left")
                .withColumn("rating", F.col("_r")).withColumn("total_reviews", F.col("_n"))
                .drop("_r", "_n"))
    usage = record_voucher_usage(spark, t).select(F.col("voucher_id").alias("id"),
                                                  F.col("usage_count").cast("int").alias("_u"))
    vouchers = (t.clean("vouchers").join(usage, "id", "left")
                .withColumn("usage_count", F.col("_u")).drop("_u"))
    return {
        "payments": transaction_snapshot(spark, t),
        "loyalty_ledger": payment_loyalty_ledger(spark, t),
        "customers": customers,
        "stylists": stylists,
        "vouchers": vouchers,
    }


def _changed(t, name: str, written: DataFrame):
    """Rows of a written table that differ from the stored state they replace."""
    if name in ("payments", "loyalty_ledger"):
        return written.agg(F.count(F.lit(1)).alias("changed"))
    old = t.clean(name)
    if name == "customers":
        o = old.select("id", F.coalesce("loyalty_points", F.lit(0)).alias("_p"),
                       F.col("membership_tier").alias("_t"))
        cond = (F.col("loyalty_points") != F.col("_p")) | F.col("_t").isNull() \
            | (F.col("membership_tier") != F.col("_t"))
    elif name == "stylists":
        o = old.select("id", F.col("rating").alias("_r"), F.col("total_reviews").alias("_n"))
        cond = F.col("_r").isNull() | F.col("_n").isNull() | (F.col("rating") != F.col("_r")) \
            | (F.col("total_reviews") != F.col("_n"))
    else:
        o = old.select("id", F.coalesce("usage_count", F.lit(0)).alias("_u"))
        cond = F.col("usage_count") != F.col("_u")
    return written.join(o, "id").agg(F.count_if(F.coalesce(cond, F.lit(False))).alias("changed"))


def nightly_refresh(spark: SparkSession, source, dest: str | None = None) -> DataFrame:
    """Rebuild the payment snapshot, loyalty ledger and balances, tiers, stylist
    ratings and voucher counts from one input and publish them together.

    All five tables are written under a staging folder that is then renamed
    to a new immutable set folder (``store.publish``), so readers see either
    the previous set or the new one.  Each run recomputes from the inputs, so a rerun
    after a stop publishes the same tables and never repeats ledger entries.
    Returns per table the rows written and the rows that changed.
    """
    t = tables(spark, source)
    dest = (dest or fresh_folder(spark, "nightly")).rstrip("/")
    state = derived_state(spark, t)
    final = publish(spark, dest, state)
    parts = []
    for name in state:
        written = spark.read.parquet(f"{final}/{name}")
        parts.append(written.agg(F.count(F.lit(1)).alias("rows")).crossJoin(_changed(t, name, written))
                     .select(F.lit(name).alias("table"), F.col("rows").cast("bigint"),
                             F.col("changed").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
