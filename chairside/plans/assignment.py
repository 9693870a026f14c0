"""Stylists for open bookings: a maximal matching of visits and free time.

Visits and stylists of a date are dealt into pieces of bounded size, and each piece
places its visits one after another.  Free time only shrinks, so whoever could not take
a visit once cannot take it later either: a second pass that brings the visits left over
together with all stylists of their date leaves nobody who could still be served.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.columns import SECONDS_PER_DAY, occupying_filter, truthy
from chairside.plans.schedule import stylist_schedule, weekly_shifts
from chairside.sources.tables import tables

PIECE_VISITS = 2000
SHIFT, BUSY, VISIT = range(3)
PLACED = "booking_id bigint, date date, start int, end int, stylist_id bigint"


def visit_end() -> F.Column:
    """When a booking ends, in seconds since its date began; one that ends at or before its start ends the next day."""
    return F.when(F.col("end_time") <= F.col("booking_time"), F.col("end_time") + SECONDS_PER_DAY).otherwise(F.col("end_time"))


def open_visits(t) -> DataFrame:
    """Pending and confirmed bookings without a stylist: ``booking_id``, ``date``, ``start`` and ``end``."""
    wanted = F.col("stylist_id").isNull() & F.col("end_time").isNotNull() & F.col("status").isin("pending", "confirmed")
    return t.where("bookings", wanted).select(
        F.col("id").alias("booking_id"), F.col("booking_date").alias("date"), F.col("booking_time").alias("start"), visit_end().alias("end"))


def working_time(spark: SparkSession, t, dates: DataFrame) -> DataFrame:
    """Shifts and stored bookings of bookable stylists on the given dates: ``kind``, ``id``, ``date``, ``start``, ``end``."""
    active = t.clean("users").filter(truthy("is_active")).select(F.col("id").alias("user_id"))
    staff = t.clean("stylists").filter(truthy("is_available")).join(active, "user_id", "left_semi").select(F.col("id").alias("stylist_id"))
    first, last = dates.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return spark.createDataFrame([], "kind int, id bigint, date date, start int, end int")
    shifts = stylist_schedule(spark, t, weekly_shifts(t), first, last).filter(truthy("is_available")).select(
        F.lit(SHIFT).alias("kind"), "stylist_id", "date", F.col("start_time").alias("start"), F.col("end_time").alias("end"))
    taken = F.col("stylist_id").isNotNull() & F.col("end_time").isNotNull() & F.col("status").isNotNull() & occupying_filter("status")
    busy = t.where("bookings", taken).select(
        F.lit(BUSY).alias("kind"), "stylist_id", F.col("booking_date").alias("date"), F.col("booking_time").alias("start"), visit_end().alias("end"))
    return shifts.union(busy).join(staff, "stylist_id", "left_semi").join(dates, "date", "left_semi").select(
        "kind", F.col("stylist_id").alias("id"), "date", "start", "end")


def free_time(shifts: list[tuple[int, int]], busy: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What is left of each shift between the busy times, which may overlap and come sorted."""
    gaps = []
    for start, end in shifts:
        for from_, to in busy:
            if start < to and from_ < end:
                gaps.append((start, from_))
                start = to
        gaps.append((start, end))
    return [(start, end) for start, end in gaps if start < end]


class Day:
    """The free time of a piece's stylists, and who takes the visits."""

    def __init__(self, gaps: list[tuple[int, int, int]]):
        self.gaps = np.array(gaps, np.int64).reshape(-1, 3)

    def place(self, start: int, end: int) -> int | None:
        """Give a visit to the stylist whose free time it fills best."""
        owner, begins, ends = self.gaps.T
        fits = np.flatnonzero((begins <= start) & (end <= ends))
        if not len(fits):
            return None
        stylist = owner[fits[np.argmin((ends - begins)[fits])]]
        cut = (owner == stylist) & (begins < end) & (start < ends)
        before, after = self.gaps[cut], self.gaps[cut]
        before[:, 2], after[:, 1] = np.minimum(before[:, 2], start), np.maximum(after[:, 1], end)
        parts = np.concatenate([before, after])
        self.gaps = np.concatenate([self.gaps[~cut], parts[parts[:, 1] < parts[:, 2]]])
        return int(stylist)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place the visits of each piece; a piece's rows come together, its stylists first, each with shifts before bookings."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, piece in groupby(rows, key=lambda row: row[:2]):
        day, gaps = None, []
        for (is_visit, stylist), own in groupby(piece, key=lambda row: (row[2], None if row[2] else row[3])):
            if not is_visit:
                spans = {SHIFT: [], BUSY: []}
                for *_, kind, start, end in own:
                    spans[kind].append((start, end))
                gaps += [(stylist, *gap) for gap in free_time(spans[SHIFT], spans[BUSY])]
                continue
            day, placed = day or Day(gaps), []
            for date, _, _, booking, _, start, end in own:
                placed.append((booking, date, start, end, day.place(start, end)))
                if len(placed) == PIECE_VISITS:
                    yield _batch(placed)
                    placed = []
            yield _batch(placed)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.date32(), pa.int32(), pa.int32(), pa.int64())
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["booking_id", "date", "start", "end", "stylist_id"])


def place_visits(visits: DataFrame, working: DataFrame, pieces: DataFrame) -> DataFrame:
    """One pass over all dates, each in as many pieces as ``pieces`` (``date``, ``pieces``) says."""
    rows = working.unionByName(visits.select(F.lit(VISIT).alias("kind"), F.col("booking_id").alias("id"), "date", "start", "end"))
    # One row a date.
    dealt = rows.join(F.broadcast(pieces), "date").select(
        "date", F.pmod(F.xxhash64("id"), "pieces").alias("piece"), (F.col("kind") == VISIT).alias("is_visit"), "id", "kind", "start", "end")
    return dealt.repartition("date", "piece").sortWithinPartitions(*dealt.columns).mapInArrow(_place, PLACED)


def assign_stylists(spark: SparkSession, source) -> DataFrame:
    """A stylist who is on shift and free for each open booking, or null if nobody could take it.

    One shift must cover the whole visit, and no two visits of a stylist overlap.
    """
    t = tables(spark, source)
    visits = open_visits(t).checkpoint()
    pieces = visits.groupBy("date").agg(F.ceil(F.count(F.lit(1)) / PIECE_VISITS).alias("pieces"))
    working = working_time(spark, t, pieces.select("date"))
    first = place_visits(visits, working, pieces).checkpoint()
    placed, left = first.filter("stylist_id is not null"), first.filter("stylist_id is null")
    taken = placed.select(F.lit(BUSY).alias("kind"), F.col("stylist_id").alias("id"), "date", "start", "end")
    # Dates in one piece have met all their stylists.
    again = pieces.filter("pieces > 1").select("date", F.lit(1).cast("bigint").alias("pieces"))
    second = place_visits(left, working.unionByName(taken), again)
    done = left.join(F.broadcast(again), "date", "left_anti")
    return placed.unionByName(done).unionByName(second).select("booking_id", "stylist_id")
