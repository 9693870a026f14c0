"""Running stylist ratings from a stream of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.columns import exact_mean, truthy
from chairside.streaming.common import Versioned, read_stream, run_update_mode, work_folder

RATINGS_SCHEMA = "stylist_id bigint, rating_sum bigint, review_count bigint"


def _with_rating(df: DataFrame) -> DataFrame:
    return df.select("stylist_id", "rating_sum", "review_count",
                     exact_mean("rating_sum", "review_count", 2, 3).alias("rating"))


def stream_stylist_ratings(spark: SparkSession, source, folder: str | None = None,
                           stream_folder: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Keep each stylist's approved-review rating current while reviews arrive.

    A streaming ``dropDuplicates`` on the review id (a review counts once,
    however often it arrives) feeds a streaming aggregate per stylist in
    update mode; the state store holds one running sum and count per
    stylist.  No watermark is used, so late reviews still count.  Each
    micro-batch writes the changed stylists only.  Returns the final rating table.
    """
    root = work_folder(spark, "stylist-ratings", folder)
    table = Versioned(spark, f"{root}/ratings", ["stylist_id"])
    stream = read_stream(spark, source, "reviews", stream_folder, files_per_trigger)
    running = (stream.dropDuplicates(["id"])
               .filter(truthy("is_approved") & F.col("stylist_id").isNotNull())
               .groupBy("stylist_id")
               .agg(F.sum("rating").cast("bigint").alias("rating_sum"),
                    F.count(F.lit(1)).alias("review_count")))

    def handle(changed: DataFrame, batch_id: int) -> None:
        table.write(_with_rating(changed), batch_id)

    run_update_mode(running, handle, f"{root}/checkpoint")
    return _with_rating(table.latest(RATINGS_SCHEMA).select("stylist_id", "rating_sum", "review_count"))
