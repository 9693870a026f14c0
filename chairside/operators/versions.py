"""Merging a version feed into current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(feed: DataFrame, key: str, order: str,
                    times_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Rows tied on (key, order) must be copies.  Planned as a hash aggregate of
    ``max_by(struct)``, so each task keeps only the newest row per key before
    the shuffle (map-side combine) and arrival order plays no part.
    ``times_as`` adds the distinct ``order`` values of the key, one for each version.
    """
    cols = feed.columns
    aggs = [F.max_by(F.struct(*cols), F.col(order)).alias("_row")]
    if times_as:
        aggs.append(F.collect_set(order).alias(times_as))
    out = feed.groupBy(key).agg(*aggs).select("_row.*", *([times_as] if times_as else []))
    return out


def latest_columns(feed: DataFrame, key: str, order: str) -> DataFrame:
    """As ``latest_versions``, each column on its own, so that columns nobody reads are never scanned."""
    rest = [c for c in feed.columns if c not in (key, order)]
    return feed.groupBy(key).agg(*[F.max_by(c, order).alias(c) for c in rest], F.max(order).alias(order)).select(feed.columns)


def upsert_versions(snapshot: DataFrame, appended: DataFrame, key: str, order: str) -> DataFrame:
    """Apply appended feed rows to a snapshot: a row replaces the stored one only if newer."""
    cols = snapshot.columns
    union = snapshot.select(cols).unionByName(appended.select(cols))
    return latest_versions(union, key, order)
