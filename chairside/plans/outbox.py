"""The outgoing message table: confirmations, reminders, cancellations, receipts
and welcomes, built from the day's jobs.  Nothing is sent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.columns import as_date, hhmm
from chairside.plans.params import REPORT_DAY
from chairside.sources.tables import tables


def rupiah(amount) -> Column:
    """Money as Indonesian rupiah text, e.g. 'Rp 1.250.000'."""
    text = F.format_number(F.col(amount) if isinstance(amount, str) else amount, 0)
    return F.concat(F.lit("Rp "), F.translate(text, ",", "."))


def _recipients(t) -> DataFrame:
    """booking_id -> e-mail of the booking customer's user, trimmed and lower-cased."""
    users = t.clean("users").select(F.col("id").alias("user_id"),
                                    F.lower(F.trim("email")).alias("recipient"),
                                    F.col("name").alias("customer_name"))
    cust = t.clean("customers").select(F.col("id").alias("customer_id"), "user_id").join(users, "user_id")
    return (t.bookings.select(F.col("id").alias("booking_id"), "customer_id", "stylist_id",
                              "booking_date", "booking_time", "total_price")
            .join(cust, "customer_id"))


def _stylist_line() -> Column:
    return F.when(F.col("stylist_name").isNull(), F.lit("Stylist: assigned automatically")) \
        .otherwise(F.concat(F.lit("Stylist: "), F.col("stylist_name")))


def notification_outbox(spark: SparkSession, source, as_of=REPORT_DAY) -> DataFrame:
    """(kind, source_id, event_time, recipient, subject, body) per message."""
    from chairside.plans.bookings import upcoming_reminders
    from chairside.plans.common import stylist_people
    from chairside.plans.loyalty import payment_loyalty_ledger
    from chairside.plans.requests import (
        cancellation_verdicts, signup_verdicts, status_change_verdicts,
    )
    t = tables(spark, source)
    who = _recipients(t).join(stylist_people(t).select("stylist_id", "stylist_name"),
                              "stylist_id", "left")
    visit = F.concat(F.date_format("booking_date", "EEEE, d MMMM yyyy"), F.lit(" at "),
                     hhmm("booking_time"))

    conf = (status_change_verdicts(t)
            .filter((F.col("verdict") == "applied") & (F.col("target") == "confirmed"))
            .select("request_id", "ts", "booking_id").join(who, "booking_id")
            .select(F.lit("confirmation").alias("kind"), F.col("request_id").alias("source_id"),
                    F.col("ts").alias("event_time"), "recipient",
                    F.lit("Your booking is confirmed").alias("subject"),
                    F.concat_ws("\n", F.concat(F.lit("Hello "), F.col("customer_name"), F.lit(",")),
                                F.concat(F.lit("Your visit on "), visit, F.lit(" is confirmed.")),
                                _stylist_line(),
                                F.concat(F.lit("Total: "), rupiah("total_price"))).alias("body")))
    canc = (cancellation_verdicts(t).filter(F.col("verdict") == "cancelled")
            .select("request_id", "ts", "booking_id", "reason").join(who, "booking_id")
            .select(F.lit("cancellation").alias("kind"), F.col("request_id").alias("source_id"),
                    F.col("ts").alias("event_time"), "recipient",
                    F.lit("Your booking was cancelled").alias("subject"),
                    F.concat_ws("\n", F.concat(F.lit("Hello "), F.col("customer_name"), F.lit(",")),
                                F.concat(F.lit("Your visit on "), visit, F.lit(" was cancelled.")),
                                F.concat(F.lit("Reason: "), F.col("reason"))).alias("body")))
    welcome = (signup_verdicts(t).filter((F.col("verdict") == "registered") & F.col("email").isNotNull())
               .select(F.lit("welcome").alias("kind"), F.col("request_id").alias("source_id"),
                       F.col("ts").alias("event_time"), F.col("email").alias("recipient"),
                       F.lit("Welcome to the salon").alias("subject"),
                       F.lit("Your account is ready. Book your first visit any time.").alias("body")))
    ledger = payment_loyalty_ledger(spark, t)
    pays = t.payments.select(F.col("id").alias("transaction_id"), "booking_id", "transaction_code",
                             "final_amount")
    points_line = F.when(F.col("points") != 0,
                         F.concat(F.lit("You earned "), F.col("points").cast("string"), F.lit(" points.")))
    receipt = (ledger.join(pays, "transaction_id").join(who, "booking_id")
               .select(F.lit("receipt").alias("kind"), F.col("transaction_id").alias("source_id"),
                       F.col("updated_at").alias("event_time"), "recipient",
                       F.concat(F.lit("Payment received: "), F.col("transaction_code")).alias("subject"),
                       F.concat_ws("\n", F.concat(F.lit("We received "), rupiah("final_amount"),
                                                  F.lit(" for "), F.col("transaction_code"), F.lit(".")),
                                   points_line).alias("body")))
    day = as_date(as_of) + dt.timedelta(days=1)
    remind = (upcoming_reminders(spark, t, day).select("booking_id").join(who, "booking_id")
              .select(F.lit("reminder").alias("kind"), F.col("booking_id").alias("source_id"),
                      F.to_timestamp(F.col("booking_date")).alias("event_time"), "recipient",
                      F.lit("Reminder: your visit tomorrow").alias("subject"),
                      F.concat_ws("\n", F.concat(F.lit("Hello "), F.col("customer_name"), F.lit(",")),
                                  F.concat(F.lit("See you on "), visit, F.lit(".")),
                                  _stylist_line()).alias("body")))
    out = conf.unionByName(canc).unionByName(welcome).unionByName(receipt).unionByName(remind)
    return out.filter(F.col("recipient").isNotNull())
