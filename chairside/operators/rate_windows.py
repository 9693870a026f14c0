"""Request-rate windows per client: clock-aligned and first-hit anchored."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_HIT_SCHEMA = ("client string, window_start timestamp, hits bigint, excess bigint, "
                    "first_blocked_request bigint")

# A client's hits are chained in spans of this many windows (two at least).
SPAN_WINDOWS = 16


def epoch_windows(requests: DataFrame, window_seconds: int = 900, limit: int = 100) -> DataFrame:
    """Hits and excess per client in fixed windows aligned to 1970-01-01 00:00 UTC."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / window_seconds) * window_seconds)
    return (requests.groupBy("client", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("hits"))
            .withColumn("excess", F.greatest(F.col("hits") - limit, F.lit(0)).cast("bigint")))


class _Spans:
    """The (client, span) groups of a partition sorted by client, span, time and id.

    A group holds the hits of its span and those of the window's length after it.
    Hits are keyed by group and time since the span's start, so one sorted search
    serves all groups; ``after`` is the first hit outside the window that a hit
    would open, or the end of its group.
    """

    def __init__(self, batches, window_us: int):
        pdf = pd.concat(list(batches), ignore_index=True)
        client, span = pdf["client"].to_numpy(dtype=object), pdf["span"].to_numpy(dtype=np.int64)
        new = np.ones(len(pdf), dtype=bool)
        new[1:] = (client[1:] != client[:-1]) | (span[1:] != span[:-1])
        self.pdf, self.window, self.length = pdf, window_us, SPAN_WINDOWS * window_us
        self.group = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        self.end = np.append(first[1:], len(pdf))
        self.client, self.span = client[first], span[first]
        self.key = self.keyed(self.group, pdf["ts_us"].to_numpy(dtype=np.int64))
        self.own = self.key - self.group * 2 * self.length < self.length
        self.after = np.searchsorted(self.key, self.key + window_us)

    def keyed(self, group, ts):
        return group * 2 * self.length + ts - self.span[group] * self.length


def _jumps(window_us: int):
    """For each time from which a span's first window may open, the same time for the next span."""
    def run(batches):
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        s = _Spans(batches, window_us)
        n = len(s.key)
        ts = np.append(s.pdf["ts_us"].to_numpy(dtype=np.int64), 0)
        # Hits behind the span, and the end of each group, are where its chains leave it.
        leaves = np.append(np.where(s.own & (s.after < s.end[s.group]), s.after, np.arange(n)), n)
        ends = s.own & (s.after == s.end[s.group])
        while True:
            further = leaves[leaves]
            if (further == leaves).all():
                break
            leaves = further
        late = (s.span + 1) * s.length + window_us
        exits = lambda at, group: np.where(
            (at == s.end[group]) | np.append(ends, True)[np.minimum(leaves[at], n)], late[group], ts[leaves[at]])
        early = np.flatnonzero(s.own & (s.key - s.group * 2 * s.length < window_us))
        groups = np.unique(s.group[s.own])
        start = s.span[groups] * s.length + window_us
        rest = np.searchsorted(s.key, s.keyed(groups, start))
        group = np.concatenate([s.group[early], groups])
        yield pd.DataFrame({
            "client": s.client[group], "span": s.span[group], "entry": np.concatenate([ts[early], start]),
            "next": np.concatenate([exits(early, s.group[early]), exits(rest, groups)])}).drop_duplicates()
    return run


def _chain(window_us: int, limit: int):
    """The windows of each span from its ``entry`` on, all spans of a partition in step."""
    def run(batches):
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        s = _Spans(batches, window_us)
        ts, ids = s.pdf["ts_us"].to_numpy(dtype=np.int64), s.pdf["request_id"].to_numpy(dtype=np.int64)
        group = np.arange(len(s.end))
        at = np.searchsorted(s.key, s.keyed(group, s.pdf["entry"].to_numpy(dtype=np.int64)[s.end - 1]))
        while True:
            inside = (at < s.end[group]) & np.append(s.own, False)[at]
            group, at = group[inside], at[inside]
            if not len(at):
                return
            hits = s.after[at] - at
            blocked = pd.array(ids[np.minimum(at + limit, len(ids) - 1)], dtype="Int64")
            blocked[hits <= limit] = pd.NA
            yield pd.DataFrame({"client": s.client[group], "start_us": ts[at], "hits": hits,
                                "excess": np.maximum(hits - limit, 0), "first_blocked_request": blocked})
            at = s.after[at]
    return run


def _entries(jumps: DataFrame) -> DataFrame:
    """The time from which each span's first window opens: ``client``, ``span``, ``entry``.

    It is known where the span before has no hits, or is left at the same time however
    it is entered.  Elsewhere it follows from the spans before, by pointer doubling:
    each round doubles the number of spans that a jump crosses.
    """
    key = ["client", "span"]
    spans = jumps.groupBy(*key).agg(F.min("entry").alias("first"), F.min("next").alias("low"), F.max("next").alias("high"))
    before = spans.select("client", (F.col("span") + 1).alias("span"), F.col("low").alias("from_low"), F.col("high").alias("from_high"))
    spans = spans.join(before, key, "left").select(
        *key, F.when(F.col("from_low").isNull(), F.col("first"))
        .when(F.col("from_low") == F.col("from_high"), F.col("from_low")).alias("entry")).checkpoint()
    reached = spans.filter("entry IS NOT NULL")
    unknown = spans.filter("entry IS NULL").select("client", F.col("span").alias("to"))
    hops = jumps.withColumn("to", F.col("span") + 1).join(unknown, ["client", "to"]).select(*key, "entry", "to", "next").checkpoint()
    while not hops.isEmpty():
        more = reached.join(hops, [*key, "entry"]).select("client", F.col("to").alias("span"), F.col("next").alias("entry"))
        reached = reached.union(more).checkpoint()
        onward = hops.select("client", F.col("span").alias("to"), F.col("entry").alias("next"),
                             F.col("to").alias("far"), F.col("next").alias("last"))
        hops = hops.join(onward, ["client", "to", "next"]).select(
            *key, "entry", F.col("far").alias("to"), F.col("last").alias("next")).checkpoint()
    return reached


def first_hit_windows(requests: DataFrame, window_seconds: int = 900, limit: int = 100) -> DataFrame:
    """Windows that open at a client's first hit after the previous one expired.

    A window holds the hits before start + window; the next hit opens the next
    window.  So each window depends on the one before, but a client is not one
    task's work: its hits are cut into spans of fixed length, and each span becomes
    a small table that says when it is left, for every time at which it may be
    entered.  These tables give each span's first window (``_entries``), and then all
    spans are chained on their own.  Hits without a client or time do not count.
    """
    from chairside.sources.store import work_root
    spark = requests.sparkSession
    work_root(spark)
    window_us = window_seconds * 1_000_000
    length = SPAN_WINDOWS * window_us
    hits = requests.filter("client IS NOT NULL AND ts IS NOT NULL").select(
        "client", "request_id", F.unix_micros("ts").alias("ts_us"))
    span = F.floor(F.col("ts_us") / length)
    # The last window of a span may reach into the next one.
    reach = F.floor((F.col("ts_us") - window_us) / length)
    held = hits.withColumn("span", F.explode(F.array_distinct(F.array(span, reach))))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    arranged = lambda rows: rows.repartition(parts, "client", "span").sortWithinPartitions("client", "span", "ts_us", "request_id")
    jumps = arranged(held).mapInPandas(_jumps(window_us), "client string, span bigint, entry bigint, next bigint").checkpoint()
    chained = arranged(held.join(_entries(jumps), ["client", "span"])).mapInPandas(
        _chain(window_us, limit),
        "client string, start_us bigint, hits bigint, excess bigint, first_blocked_request bigint")
    return chained.select("client", F.timestamp_micros("start_us").alias("window_start"),
                          "hits", "excess", "first_blocked_request")
