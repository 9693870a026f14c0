"""Change primitives over whole batches: append, keyed patch, flag toggles, lookups, pages.

Row writes of an online system become set operations: a batch of inserts is
a union with fresh ids, a batch of patches is a per-key "latest value of
each field" aggregate joined back, and toggles are a parity count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.columns import as_timestamp
from chairside.sources.schemas import SCHEMAS

# Column defaults the data definition declares; created_at and updated_at
# default to the batch time.
DEFAULTS: dict[str, dict[str, object]] = {
    "bookings": {"status": "pending"},
    "customers": {"loyalty_points": 0, "membership_tier": "bronze"},
    "products": {"stock": 0, "min_stock": 10, "is_active": True},
    "reviews": {"is_approved": True, "is_visible": True},
    "services": {"is_active": True, "is_popular": False},
    "stylists": {"experience_years": 0, "is_available": True, "rating": 0, "total_reviews": 0},
    "payments": {"payment_status": "pending", "discount_amount": 0, "tax_amount": 0},
    "users": {"is_active": True},
    "vouchers": {"min_purchase": 0, "usage_count": 0, "is_active": True},
}


def append_rows(table: DataFrame, rows: DataFrame, name: str, as_of, seq: str = "seq") -> DataFrame:
    """Insert a batch: absent columns take their declared defaults, timestamps
    take ``as_of``, and new ids are max(id) + seq, where ``seq`` is a positive,
    unique arrival number of the batch (gaps are fine).  No global numbering
    pass is needed, and the same batch always gets the same ids."""
    ts = F.lit(as_timestamp(as_of)).cast("timestamp")
    top = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    given = set(rows.columns)
    defaults = DEFAULTS.get(name, {})
    cols = []
    for f in SCHEMAS[name].fields:
        if f.name == "id":
            expr = F.col("_top") + F.col(seq)
        elif f.name in given:
            expr = F.col(f.name)
        elif f.name in ("created_at", "updated_at"):
            expr = ts
        elif f.name in defaults:
            expr = F.lit(defaults[f.name])
        else:
            expr = F.lit(None)
        cols.append(expr.cast(f.dataType).alias(f.name))
    new = rows.crossJoin(top).select(cols)
    return table.select([f.name for f in SCHEMAS[name].fields]).unionByName(new)


def patch_rows(table: DataFrame, patches: DataFrame, key: str = "id", seq: str = "seq",
               fields: str = "fields", as_of=None) -> DataFrame:
    """Keyed update of the supplied fields only.

    ``patches`` holds the key, an arrival ``seq``, a ``fields`` array naming
    the columns the patch sets, and the new values.  Per column, the value
    of the latest patch that sets it wins; an explicit null overwrites.  The
    per-key aggregate runs map-side first, so a hot key is combined before
    the shuffle.
    """
    cols = [c for c in table.columns if c != key and c in patches.columns]
    aggs = [F.max_by(F.struct(F.col(c).alias("v")),
                     F.when(F.array_contains(F.col(fields), c), F.col(seq))).alias(f"_p_{c}")
            for c in cols]
    aggs += [F.max(F.when(F.array_contains(F.col(fields), c), F.col(seq))).alias(f"_s_{c}") for c in cols]
    latest = patches.groupBy(key).agg(*aggs)
    out = table.join(latest, key, "left")
    for c in cols:
        out = out.withColumn(c, F.when(F.col(f"_s_{c}").isNotNull(), F.col(f"_p_{c}.v"))
                             .otherwise(F.col(c)))
    if as_of is not None and "updated_at" in table.columns:
        touched = F.lit(False)
        for c in cols:
            touched = touched | F.col(f"_s_{c}").isNotNull()
        out = out.withColumn("updated_at", F.when(touched, F.lit(as_timestamp(as_of)).cast("timestamp"))
                             .otherwise(F.col("updated_at")))
    return out.select(table.columns)


def toggle_flags(table: DataFrame, toggles: DataFrame, column: str, key: str = "id") -> DataFrame:
    """Flip a boolean flag once per toggle event: flipped when the count is odd.
    A null flag stays null."""
    counts = toggles.groupBy(key).agg(F.count(F.lit(1)).alias("_flips"))
    out = table.join(counts, key, "left")
    odd = F.coalesce(F.col("_flips") % 2 == 1, F.lit(False))
    return out.withColumn(column, F.when(odd, ~F.col(column)).otherwise(F.col(column))).select(table.columns)


def lookup_rows(df: DataFrame, keys: DataFrame, on: str | list[str], single: bool = False,
                id_col: str = "id") -> DataFrame:
    """Rows of ``df`` whose ``on`` values appear in ``keys`` (a semi join, so
    repeated keys return each row once).  With ``single``, a non-unique key
    returns only its lowest-id row."""
    on = [on] if isinstance(on, str) else list(on)
    hit = df.join(keys.select(*on).distinct(), on, "left_semi")
    if not single:
        return hit
    firsts = hit.groupBy(*on).agg(F.min(id_col).alias(id_col))
    return hit.join(firsts, on + [id_col], "left_semi")


def paginate(df: DataFrame, order: list, page: int = 1, size: int = 10) -> tuple[DataFrame, DataFrame]:
    """(rows at offset (page - 1) x size, one row of total_items and total_pages).

    The page is a top-(page x size) per task followed by one small merge
    (``offset`` + ``limit``), so no task sorts the whole frame.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    rows = df.orderBy(*order).offset((page - 1) * size).limit(size)
    totals = df.agg(F.count(F.lit(1)).alias("total_items")).withColumn(
        "total_pages", F.ceil(F.col("total_items") / F.lit(size)).cast("bigint"))
    return rows, totals


def stamp(as_of) -> F.Column:
    return F.lit(as_timestamp(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc)).cast("timestamp")


def numbered(df: DataFrame, order: list, name: str = "seq") -> DataFrame:
    """A small batch numbered 1, 2, ... in ``order`` (for batches held by one task)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
