"""Running totals of keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, key: str, slot: str, order: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a key's rows up to this one, by ``order`` (nulls first).

    ``slot`` cuts a key's rows into stretches in the same order, such as days, and is
    never null.  Only a total per slot meets all others of its key, so no task gets a
    key as a whole.  ``order`` must be unique within a key.
    """
    df = df.withColumn("_value", value)
    earlier = Window.partitionBy(key).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    slots = df.groupBy(key, slot).agg(F.sum("_value").alias("_sum")).select(
        key, slot, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, slot).orderBy(F.col(order).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn(name, F.sum("_value").over(within)).join(slots, [key, slot])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_value", "_before"))
