"""The API rate limit re-aimed as log analysis over the request log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators.rate_windows import FIRST_HIT_SCHEMA, first_hit_windows
from chairside.sources.tables import tables
from chairside.streaming.common import (
    Landing, Versioned, read_stream, run_until_caught_up, run_update_mode, work_folder,
)

WINDOW_SECONDS = 15 * 60
LIMIT = 100

EPOCH_SCHEMA = "client string, window_start timestamp, hits bigint, excess bigint"


def request_rate_audit_epoch(spark: SparkSession, source, folder: str | None = None,
                             stream_folder: str | None = None, files_per_trigger: int | None = None,
                             window_seconds: int = WINDOW_SECONDS, limit: int = LIMIT) -> DataFrame:
    """Hits and excess per client in clock-aligned windows, kept current as the
    log streams in.

    A streaming ``dropDuplicates`` on the request id feeds a count per
    (client, window) in update mode, with no watermark, so late rows count
    in the window of their ts; each micro-batch writes the changed windows.
    """
    t = tables(spark, source)
    root = work_folder(spark, "rate-audit-epoch", folder)
    table = Versioned(spark, f"{root}/windows", ["client", "window_start"])
    stream = read_stream(spark, t, "api_requests", stream_folder, files_per_trigger)
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / window_seconds) * window_seconds)
    running = (stream.dropDuplicates(["request_id"])
               .groupBy("client", start.alias("window_start"))
               .agg(F.count(F.lit(1)).alias("hits")))

    def handle(changed: DataFrame, batch_id: int) -> None:
        out = changed.withColumn("excess", F.greatest(F.col("hits") - limit, F.lit(0)).cast("bigint"))
        table.write(out, batch_id)

    run_update_mode(running, handle, f"{root}/checkpoint")
    return table.latest(EPOCH_SCHEMA)


def request_rate_audit(spark: SparkSession, source, folder: str | None = None,
                       stream_folder: str | None = None, files_per_trigger: int | None = None,
                       window_seconds: int = WINDOW_SECONDS, limit: int = LIMIT) -> DataFrame:
    """Hits and excess per client and limiter window, where a window opens at
    the client's first hit after the previous window expired.

    A streaming ``dropDuplicates`` drops repeated request ids; each batch
    appends its new requests to a landed log, then re-chains each touched
    client from its last window that starts a full window before the
    batch's earliest hit (earlier windows cannot change), and replaces that
    client's later windows.  The result is
    placed by ts, so it depends neither on arrival order nor on the split
    into micro-batches.
    """
    t = tables(spark, source)
    root = work_folder(spark, "rate-audit", folder)
    landing = Landing(spark, f"{root}/landed", ["request_id"])
    table = Versioned(spark, f"{root}/windows", ["client", "window_start"])

    span = F.expr(f"INTERVAL {int(window_seconds)} SECONDS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = landing.append(batch.select("request_id", "client", "ts"), batch_id)
        lows = new.groupBy("client").agg(F.min("ts").alias("_min_new"))
        prev = table.before(batch_id)
        if prev is None:
            restart = lows.withColumn("_from", F.lit(None).cast("timestamp"))
        else:
            # A hit at time x can only change windows starting at or after
            # x - window; the last earlier window start stays exact, so each
            # touched client is re-chained from there.
            starts = prev.join(lows, "client").filter(F.col("window_start") <= F.col("_min_new") - span)
            restart = lows.join(starts.groupBy("client").agg(F.max("window_start").alias("_from")),
                                "client", "left")
        history = (landing.landed(batch_id + 1, restart, "client")
                   .join(restart.select("client", "_from"), "client")
                   .filter(F.col("_from").isNull() | (F.col("ts") >= F.col("_from")))
                   .drop("_from"))
        fresh = first_hit_windows(history, window_seconds, limit)
        replaced = None if prev is None else prev.join(restart, "client").filter(
            F.col("_from").isNull() | (F.col("window_start") >= F.col("_from")))
        table.write(fresh, batch_id, replaced)

    # Repeated request ids are dropped by the stream's own de-duplication
    # state, so each batch only appends its new rows to the landed log.
    stream = read_stream(spark, t, "api_requests", stream_folder, files_per_trigger).dropDuplicates(
        ["request_id"])
    run_until_caught_up(stream, handle, f"{root}/checkpoint")
    return table.latest(FIRST_HIT_SCHEMA)
