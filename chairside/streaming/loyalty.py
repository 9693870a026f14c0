"""Loyalty awards from a stream of payment versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chairside.plans.loyalty import earn_entries
from chairside.sources.tables import tables
from chairside.streaming.common import Landing, Versioned, read_stream, run_until_caught_up, work_folder

AWARDS_SCHEMA = "transaction_id bigint, updated_at timestamp, customer_id bigint, points bigint, type string"


def stream_loyalty_awards(spark: SparkSession, source, folder: str | None = None,
                          stream_folder: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Emit loyalty awards while payment versions arrive, each award exactly once.

    Each micro-batch lands its versions, then
    recomputes the awards of every payment id it touched from all landed
    versions of those ids, so a late version is placed by updated_at and
    the awards it makes or unmakes are settled.  Only the awards of touched ids
    are written.  Bookings are a static table.
    """
    t = tables(spark, source)
    root = work_folder(spark, "loyalty-awards", folder)
    landing = Landing(spark, f"{root}/landed", ["id", "updated_at"])
    table = Versioned(spark, f"{root}/awards", ["transaction_id"])
    owners = t.raw("bookings")

    def handle(batch: DataFrame, batch_id: int) -> None:
        cols = ["id", "booking_id", "payment_status", "final_amount", "updated_at"]
        touched = landing.append(batch.select(*cols), batch_id).select("id").distinct()
        history = landing.landed(batch_id + 1, touched, "id")
        table.write(earn_entries(history, owners), batch_id, touched.withColumnRenamed("id", "transaction_id"))

    stream = read_stream(spark, t, "payments", stream_folder, files_per_trigger)
    run_until_caught_up(stream, handle, f"{root}/checkpoint")
    return table.latest(AWARDS_SCHEMA)
