"""The whole booking log in one order: new bookings, status changes and cancellations.

Requests that name a booking can only name stored ones, so what happens to a
stored booking follows from its own requests alone.  That gives each of them a
history: which status and stylist it had between which requests.  A new booking is
then checked against the histories as they stood when it was asked for, and
against new bookings accepted before it.  No request waits for another one's
verdict, so the log is replayed by joins and windows rather than row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.plans.requests import (
    DEFAULT_CANCEL_REASON, MONEY_SUM, admission_verdicts, cancellation_verdicts, status_change_verdicts, takes_time,
    taken_times,
)
from chairside.sources.tables import tables


def booking_history(t) -> DataFrame:
    """Status and stylist of each stored booking after each request that may change it.

    One row per such request: ``booking_id``, ``since`` (its time and id), ``until``
    (those of the next one, or null), ``status``, ``stylist_id``, and for
    cancellations ``reason`` where they took effect.  A status change always takes
    effect; a cancellation does while the booking is pending or confirmed.
    """
    at = F.struct("ts", "request_id").alias("since")
    changes = status_change_verdicts(t).filter("verdict = 'applied'").select(
        "booking_id", at, "target", F.when(F.col("sets_stylist"), F.struct("new_stylist")).alias("moved"),
        F.lit(None).cast("string").alias("reason"))
    cancels = cancellation_verdicts(t).filter(F.col("verdict").isin("cancelled", "not_cancellable")).select(
        "booking_id", at, F.lit(None).cast("string").alias("target"),
        F.lit(None).cast("struct<new_stylist:bigint>").alias("moved"),
        F.when(F.length("_reason") > 0, F.col("_reason")).otherwise(DEFAULT_CANCEL_REASON).alias("reason"))
    stored = t.bookings.select(F.col("id").alias("booking_id"), F.col("status").alias("_status"), F.col("stylist_id").alias("_stylist"))
    events = changes.unionByName(cancels).join(stored, "booking_id")

    order = Window.partitionBy("booking_id").orderBy("since")
    events = (events.withColumn("_set", F.coalesce(F.last("target", ignorenulls=True).over(order), "_status"))
              .withColumn("_sets", F.count("target").over(order))
              .withColumn("_moved", F.last("moved", ignorenulls=True).over(order))
              .withColumn("until", F.lead("since").over(order)))
    # Between two status changes only the first cancellation can take effect.
    cancel = F.count("reason").over(Window.partitionBy("booking_id", "_sets").orderBy("since"))
    open_ = F.coalesce(F.col("_set").isin("pending", "confirmed"), F.lit(False))
    events = events.withColumn("_cancels", F.when(open_, cancel).otherwise(0))
    return events.select(
        "booking_id", "since", "until", F.when(F.col("_cancels") > 0, "cancelled").otherwise(F.col("_set")).alias("status"),
        F.when(F.col("_moved").isNotNull(), F.col("_moved.new_stylist")).otherwise(F.col("_stylist")).alias("stylist_id"),
        F.when((F.col("_cancels") == 1), F.col("reason")).alias("reason"))


def replayed(t) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(stored bookings as the log leaves them, verdicts on new bookings, histories)."""
    from chairside.sources.store import work_root
    work_root(t.spark)
    history = booking_history(t).checkpoint()
    b = t.bookings
    first = history.groupBy("booking_id").agg(F.min("since").alias("until"))
    as_stored = b.join(first.withColumnRenamed("booking_id", "id"), "id", "left").withColumn("since", F.lit(None).cast(first.schema["until"].dataType))
    times = b.select(F.col("id").alias("booking_id"), "booking_date", "booking_time", "end_time")
    columns = ["stylist_id", "booking_date", "booking_time", "end_time", "status", "since", "until"]
    states = as_stored.select(columns).unionByName(history.join(times, "booking_id").select(columns))
    verdicts = admission_verdicts(t, taken_times(states.filter(takes_time()), "since", "until"))

    cancelled = F.when(F.col("reason").isNotNull(), F.struct("reason", "since.ts"))
    last = history.groupBy(F.col("booking_id").alias("id")).agg(
        F.max_by(F.struct("status", "stylist_id"), "since").alias("_now"),
        F.max_by(cancelled, F.when(F.col("reason").isNotNull(), F.col("since"))).alias("_cancelled"))
    changed = F.col("_now").isNotNull()
    stored = b.join(last, "id", "left").select(*[{
        "status": F.when(changed, F.col("_now.status")).otherwise(F.col("status")),
        "stylist_id": F.when(changed, F.col("_now.stylist_id")).otherwise(F.col("stylist_id")),
        "cancellation_reason": F.coalesce("_cancelled.reason", "cancellation_reason"),
        "updated_at": F.coalesce("_cancelled.ts", "updated_at"),
    }.get(c, F.col(c)).alias(c) for c in b.columns])
    return stored, verdicts, history


def refused_requests(t, verdicts: DataFrame, history: DataFrame) -> DataFrame:
    """``request_id`` and ``verdict`` of all requests that changed nothing."""
    cancelled = history.filter("reason is not null").select("since.request_id")
    late = F.when(F.col("verdict") == "cancelled", "not_cancellable").otherwise(F.col("verdict"))
    cancels = cancellation_verdicts(t).join(cancelled, "request_id", "left_anti").select("request_id", late.alias("verdict"))
    changes = status_change_verdicts(t).filter("verdict <> 'applied'").select("request_id", "verdict")
    return verdicts.filter("verdict <> 'accepted'").select("request_id", "verdict").union(changes).union(cancels)


def replay_booking_log(spark: SparkSession, source) -> DataFrame:
    """All bookings after the log: stored ones with their last status and stylist, and accepted new ones."""
    stored, verdicts, _ = replayed(tables(spark, source))
    row = lambda df, source, id_, time, status: df.select(
        F.lit(source).alias("source"), F.col(id_).alias("id"), "customer_id", "stylist_id", "booking_date",
        F.col(time).alias("booking_time"), "end_time", status.alias("status"), F.col("total_price").cast(MONEY_SUM).alias("total_price"))
    return row(stored, "stored", "id", "booking_time", F.col("status")).union(
        row(verdicts.filter("verdict = 'accepted'"), "request", "request_id", "start_time", F.lit("pending")))
