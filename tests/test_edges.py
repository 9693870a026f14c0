"""Edge cases: tables stored as folders, unusual bodies, null keys, exact means, lists without filters."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chairside.functions.columns import decimal_mean, exact_mean
from chairside.functions.requests import body_variant, is_object
from chairside.plans import catalog, revenue
from chairside.sources.tables import tables
from chairside.streaming.ratings import stream_stylist_ratings


def test_stream_reads_a_folder_table(spark, tiny_dir, scratch):
    for name in ("reviews", "stylists", "bookings"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    rows = lambda folder: sorted(map(str, stream_stylist_ratings(spark, folder).collect()))
    assert rows(scratch) == rows(tiny_dir) != []
    with pytest.raises(FileNotFoundError):
        stream_stylist_ratings(spark, os.path.join(scratch, "nothing"))


def test_body_must_be_one_object(spark, tiny_dir):
    tables(spark, tiny_dir)
    bodies = {'{"a":1}': True, ' {"a":1}\n': True, '{"a":1,"a":2}': True, '{"a":1} x': False, '{"a":1}}': False,
              '{"a":1}] x': False, '{"a":1}} x': False, '{"a":1},{"b":2}': False, "[1]": False, "": False, None: False, '{"a"': False}
    got = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_object(body_variant()).alias("ok"))
    assert {r.body: r.ok for r in got.collect()} == bodies


def test_means_round_once(spark):
    sums = spark.createDataFrame([(20002, 20001), (1, 8), (5, 0), (20001, 20000)], "s long, n long")
    got = sums.select(exact_mean("s", "n", 4, 14), decimal_mean(F.col("s").cast("decimal(20,2)") / 4, "n", 6, 14)).collect()
    assert [r[0] for r in got] == [Decimal("1.0000"), Decimal("0.1250"), None, Decimal("1.0001")]


def test_filters_and_columns_reach_the_scan(spark, tiny_dir):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    from chairside.plans.requests import validate_signups
    assert "EqualTo(method,POST)" in plan(validate_signups(spark, tiny_dir))
    scan = next(x for x in plan(revenue.revenue_summary(spark, tiny_dir)).splitlines() if "ReadSchema" in x)
    assert "transaction_code" not in scan[scan.index("ReadSchema"):]
