"""Connected components of a large graph, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labels(links: DataFrame) -> DataFrame:
    """``node`` and ``part`` after two hops towards smaller nodes: equal parts are connected, others may be."""
    both = links.union(links.select("b", "a"))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    next_low = low.select(F.col("a").alias("low"), F.col("low").alias("lower"))
    return low.join(next_low, "low").select(F.col("a").alias("node"), F.col("lower").alias("part"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the undirected links ``a``, ``b``.

    Each round hangs the larger neighbours of a node on its smallest one, then
    does the same among the smaller neighbours alone. Links turn into stars in
    a number of rounds that grows with the logarithm of the longest path. Rows
    go to the checkpoint folder after each round, so a lost executor costs no
    more than one round.
    """
    links = links.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        hung = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = hung.union(least.select("a", "low")).distinct().checkpoint()
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select(F.col("b").alias("node")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select("node", F.col("node").alias("component"))
            )
