"""Scalar column expressions used across the jobs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Statuses a report counts as business done.
COUNTED_STATUSES = ("confirmed", "completed")
# Statuses that free the stylist's time; any other status occupies it.
FREEING_STATUSES = ("cancelled", "no_show")

SECONDS_PER_DAY = 86400


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_status(c, *values: str) -> Column:
    """Exact, case-sensitive status test; a null status matches nothing."""
    c = col_or(c)
    return F.coalesce(c.isin(*values), F.lit(False))


def status_filter(*values: str, status="status") -> Column:
    """Filter form of ``is_status``: a plain IN that Spark pushes to the scan
    (a null status fails a filter either way)."""
    return col_or(status).isin(*values)


def occupying_filter(status="status") -> Column:
    """Filter form of ``occupying``, pushable to the scan."""
    c = col_or(status)
    return c.isNull() | ~c.isin(*FREEING_STATUSES)


def occupying(status="status") -> Column:
    """True when a booking holds its time slot (null status included)."""
    return ~F.coalesce(col_or(status).isin(*FREEING_STATUSES), F.lit(False))


def counted(status="status") -> Column:
    return is_status(status, *COUNTED_STATUSES)


def truthy(c) -> Column:
    """A boolean flag that is exactly true; null counts as false."""
    return F.coalesce(col_or(c), F.lit(False))


def sunday_week(d) -> Column:
    """Week number counting Sundays from January 1 to the date, inclusive (0-53)."""
    d = col_or(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def round_half_up(c, scale: int, precision: int) -> Column:
    """Round a decimal half up and fix the result type to decimal(precision, scale)."""
    return F.round(col_or(c), scale).cast(DecimalType(precision, scale))


def exact_mean(total, count, scale: int, precision: int) -> Column:
    """total / count, rounded half up once, in whole numbers; null when count is 0.

    ``total`` is a whole number or has at most ``scale`` decimals.
    """
    total, count = col_or(total), F.nullif(col_or(count), F.lit(0)).cast(DecimalType(18, 0))
    units = (F.abs(total).cast(DecimalType(26, 2)) * F.lit(2 * 10**scale)).cast(DecimalType(36, 0))
    rounded = F.call_function("div", units + count, count * F.lit(2))
    signed = F.when(total < 0, -rounded).otherwise(rounded)
    return (signed.cast(DecimalType(20, 0)) * F.lit(Decimal(1).scaleb(-scale))).cast(DecimalType(precision, scale))


def decimal_mean(total, count, scale: int, precision: int) -> Column:
    """Mean of a decimal(…,2) money sum, rounded half up."""
    return exact_mean(total, count, scale, precision)


def contains_ci(term: str, *cols, fold_accents: bool = False) -> Column:
    """Case-insensitive substring match of a search term against any column.

    With ``fold_accents`` the match also ignores accents ('keratin' finds
    'Kerátin'), through Spark's accent-insensitive collation.
    """
    if fold_accents:
        needle = F.collate(F.lit(term), "UNICODE_CI_AI")
        conds = [F.coalesce(F.collate(col_or(c), "UNICODE_CI_AI").contains(needle), F.lit(False))
                 for c in cols]
    else:
        needle = F.lower(F.lit(term))
        conds = [F.coalesce(F.lower(col_or(c)).contains(needle), F.lit(False)) for c in cols]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def tier_of(counted_bookings) -> Column:
    """Membership tier from counted bookings: 50+ gold, 10+ silver, else bronze."""
    n = col_or(counted_bookings)
    return (F.when(n >= 50, F.lit("gold"))
            .when(n >= 10, F.lit("silver"))
            .otherwise(F.lit("bronze")))


def hhmm(seconds) -> Column:
    s = col_or(seconds)
    return F.format_string("%02d:%02d", F.floor(s / 3600).cast("int"),
                           F.floor((s % 3600) / 60).cast("int"))


def hhmmss(seconds) -> Column:
    s = col_or(seconds)
    return F.when(s.isNull(), F.lit(None)).otherwise(
        F.format_string("%02d:%02d:%02d", F.floor(s / 3600).cast("int"),
                        F.floor((s % 3600) / 60).cast("int"), (s % 60).cast("int")))


def day_start(d) -> Column:
    """00:00 UTC of a date as a timestamp."""
    return F.to_timestamp(col_or(d))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(str(value))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def zero_if_null(c) -> Column:
    return F.coalesce(col_or(c), F.lit(0))
