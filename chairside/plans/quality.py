"""Data quality and maintenance: constraint audit, cascading deletes, code backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators.paging import positions_within
from chairside.operators.versions import latest_versions
from chairside.sources.schemas import DOMAINS, FOREIGN_KEYS, NOT_NULL, SHOP_FOREIGN_KEYS, TABLE_NAMES
from chairside.sources.tables import tables

# Unique keys besides the primary keys, with the normalization they compare under.
UNIQUE_KEYS = (
    ("users", "email", lambda c: F.lower(F.trim(c))),
    ("vouchers", "code", lambda c: c),
    ("payments", "transaction_code", lambda c: c),
)

AUDIT_SCHEMA = "rule string, table_name string, column_name string, violations bigint"


def audited_tables(t) -> dict[str, DataFrame]:
    """Distinct rows of every table; payments reduced to the latest row per id.

    The rules that read a table are parts of one query, so Spark shuffles its
    rows once and reuses that exchange; nothing stays cached.
    """
    out = {}
    for name in TABLE_NAMES:
        if name == "payments":
            df = latest_versions(t.raw(name), key="id", order="updated_at")
        else:
            df = t.raw(name).distinct()
        out[name] = df
    return out


def _table_rules(name: str, df: DataFrame) -> DataFrame:
    """Primary key, not-null, domain and range counts of one table in one pass.

    Rows are grouped by the table's key once; per key the row count and the
    conditional counts are taken, then summed, so the key rule and the row
    rules share a single shuffle.
    """
    first = df.columns[0]
    checks = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL[name]]
    checks += [("domain", c, F.col(c).isNotNull() & ~F.col(c).isin(*allowed))
               for (tb, c), allowed in DOMAINS.items() if tb == name]
    if name == "reviews":
        checks.append(("range", "rating", F.col("rating").isNotNull() & ~F.col("rating").between(1, 5)))
    per_key = df.groupBy(first).agg(F.count(F.lit(1)).alias("_n"),
                                    *[F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)])
    totals = per_key.agg(F.count_if((F.col("_n") >= 2) & F.col(first).isNotNull()).alias("_pk"),
                         *[F.sum(f"_c{i}").alias(f"_c{i}") for i in range(len(checks))])
    entries = [("primary_key", first, "_pk")] + [(rule, col, f"_c{i}") for i, (rule, col, _) in enumerate(checks)]
    stacked = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"),
                                           F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias("violations"))
                                  for r, c, v in entries]))
    return totals.select(stacked.alias("e")).select(
        "e.rule", F.lit(name).alias("table_name"), "e.column_name", "e.violations")


def _duplicated_values(df: DataFrame, col) -> DataFrame:
    return (df.select(col.alias("_k")).filter(F.col("_k").isNotNull()).groupBy("_k")
            .agg(F.count(F.lit(1)).alias("_n")).agg(F.count_if(F.col("_n") >= 2).alias("v")))


def constraint_audit(spark: SparkSession, source) -> DataFrame:
    """Rows or values that break each declared key, not-null, domain, range and
    foreign-key rule, one row per rule with zero counts included.

    Per table, the key and row rules are one grouped pass; unique keys are
    grouped counts; foreign keys are anti joins against the parent keys.
    Each table is read and de-duplicated once.
    """
    t = tables(spark, source)
    data = audited_tables(t)
    parts = [_table_rules(name, data[name]) for name in TABLE_NAMES]

    def rows(rule, table, column, counts: DataFrame):
        parts.append(counts.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                                   F.lit(column).alias("column_name"),
                                   F.col("v").cast("bigint").alias("violations")))

    for name, column, norm in UNIQUE_KEYS:
        rows("unique", name, column, _duplicated_values(data[name], norm(F.col(column))))
    for child, col, parent, pcol, _ in FOREIGN_KEYS:
        keys = data[parent].select(F.col(pcol).alias("_p")).distinct()
        # Child values are counted per value first (combined map-side), so a
        # value held by a large share of rows ships one row per task.
        values = (data[child].select(F.col(col).alias("_p")).filter(F.col("_p").isNotNull())
                  .groupBy("_p").agg(F.count(F.lit(1)).alias("_n")))
        orphans = values.join(keys, "_p", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("v"))
        rows("foreign_key", child, col, orphans)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ cascade
CASCADE_TABLES = ("users", "customers", "stylists", "bookings", "booking_services", "payments",
                  "reviews")


def cascade_delete(t, removed_users: DataFrame) -> tuple[dict, dict]:
    """Delete users and follow the foreign keys parent-first.

    Cascade keys remove child rows whose parent was removed; set-null keys
    keep the child and clear the reference.  Returns (remaining tables,
    per-table (removed rows, kept rows, kept rows that were nulled)).
    Every step is a semi or anti join against the removed key set, so the
    work is proportional to the tables, with no per-row lookups.
    """
    rows = {n: (t.payment_versions if n == "payments" else t.raw(n).distinct())
            for n in CASCADE_TABLES}
    removed_keys = {"users": removed_users.select(F.col("id").alias("_k")).distinct()}
    kept, removed, nulled = {}, {}, {}
    order = ("users", "customers", "stylists", "bookings", "booking_services", "payments", "reviews")
    for name in order:
        df = rows[name]
        if name == "users":
            gone = df.join(removed_keys["users"].withColumnRenamed("_k", "id"), "id", "left_semi")
            stay = df.join(removed_keys["users"].withColumnRenamed("_k", "id"), "id", "left_anti")
        else:
            flag = F.lit(False)
            for child, col, parent, pcol, action in FOREIGN_KEYS:
                if child == name and action == "cascade" and parent in removed_keys:
                    k = removed_keys[parent].select(F.col("_k").alias(f"_c_{col}"),
                                                    F.lit(True).alias(f"_hit_{col}"))
                    df = df.join(k, df[col] == k[f"_c_{col}"], "left").drop(f"_c_{col}")
                    flag = flag | F.coalesce(F.col(f"_hit_{col}"), F.lit(False))
            df = df.withColumn("_gone", flag)
            hits = [c for c in df.columns if c.startswith("_hit_")]
            gone = df.filter("_gone").drop("_gone", *hits)
            stay = df.filter(~F.col("_gone")).drop("_gone", *hits)
        null_flag = F.lit(False)
        for child, col, parent, pcol, action in FOREIGN_KEYS:
            if child == name and action == "set_null" and parent in removed_keys:
                k = removed_keys[parent].select(F.col("_k").alias(f"_n_{col}"),
                                                F.lit(True).alias(f"_nul_{col}"))
                stay = stay.join(k, stay[col] == k[f"_n_{col}"], "left").drop(f"_n_{col}")
                hit = F.coalesce(F.col(f"_nul_{col}"), F.lit(False))
                stay = stay.withColumn(col, F.when(hit, F.lit(None)).otherwise(F.col(col)))
                null_flag = null_flag | hit
        stay = stay.withColumn("_nulled", null_flag)
        stay = stay.drop(*[c for c in stay.columns if c.startswith("_nul_")])
        removed_keys[name] = gone.select(F.col("id").alias("_k")).distinct()
        kept[name] = stay.drop("_nulled")
        removed[name] = gone
        nulled[name] = stay
    counts = {n: (removed[n], nulled[n]) for n in order}
    return kept, counts


def delete_cascade(spark: SparkSession, source) -> DataFrame:
    """Delete deactivated users with their dependent rows; report per table."""
    t = tables(spark, source)
    users = t.clean("users").filter(F.col("is_active") == F.lit(False))
    _, counts = cascade_delete(t, users)
    parts = []
    for name, (gone, stay) in counts.items():
        a = gone.agg(F.count(F.lit(1)).alias("rows_deleted"))
        b = stay.agg(F.count_if(F.col("_nulled")).alias("rows_nulled"),
                     F.count(F.lit(1)).alias("rows_left"))
        parts.append(a.crossJoin(b).select(F.lit(name).alias("table"),
                                           F.col("rows_deleted").cast("bigint"),
                                           F.col("rows_nulled").cast("bigint"),
                                           F.col("rows_left").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DELETE_CASCADE_SQL = """
WITH du AS (SELECT id FROM users WHERE is_active = false),
c AS (SELECT * FROM customers), s AS (SELECT * FROM stylists),
dc AS (SELECT id FROM c WHERE user_id IN (SELECT id FROM du)),
ds AS (SELECT id FROM s WHERE user_id IN (SELECT id FROM du)),
b AS (SELECT DISTINCT * FROM bookings),
db AS (SELECT id FROM b WHERE customer_id IN (SELECT id FROM dc)),
l AS (SELECT DISTINCT * FROM booking_services),
p AS (SELECT DISTINCT * FROM payments),
r AS (SELECT * FROM reviews),
dr AS (SELECT id FROM r WHERE customer_id IN (SELECT id FROM dc) OR booking_id IN (SELECT id FROM db))
SELECT 'users' AS "table", (SELECT count(*) FROM du)::BIGINT AS rows_deleted, 0::BIGINT AS rows_nulled,
       (SELECT count(*) FROM users WHERE id NOT IN (SELECT id FROM du))::BIGINT AS rows_left
UNION ALL SELECT 'customers', (SELECT count(*) FROM dc), 0, (SELECT count(*) FROM c WHERE id NOT IN (SELECT id FROM dc))
UNION ALL SELECT 'stylists', (SELECT count(*) FROM ds), 0, (SELECT count(*) FROM s WHERE id NOT IN (SELECT id FROM ds))
UNION ALL SELECT 'bookings', (SELECT count(*) FROM db),
  (SELECT count(*) FROM b WHERE id NOT IN (SELECT id FROM db) AND stylist_id IN (SELECT id FROM ds)),
  (SELECT count(*) FROM b WHERE id NOT IN (SELECT id FROM db))
UNION ALL SELECT 'booking_services', (SELECT count(*) FROM l WHERE booking_id IN (SELECT id FROM db)), 0,
  (SELECT count(*) FROM l WHERE booking_id NOT IN (SELECT id FROM db))
UNION ALL SELECT 'payments', (SELECT count(*) FROM p WHERE booking_id IN (SELECT id FROM db)), 0,
  (SELECT count(*) FROM p WHERE booking_id NOT IN (SELECT id FROM db))
UNION ALL SELECT 'reviews', (SELECT count(*) FROM dr),
  (SELECT count(*) FROM r WHERE id NOT IN (SELECT id FROM dr) AND stylist_id IN (SELECT id FROM ds)),
  (SELECT count(*) FROM r WHERE id NOT IN (SELECT id FROM dr))
"""


# ---------------------------------------------------------------- doc codes
CODE_ALPHABET_SIZE = 36


class SuffixesExhausted(RuntimeError):
    """A day needs more booking codes than four base-36 characters allow."""


CODE_KINDS = {
    # kind: (table, code column, prefix pattern of the creation date, suffix length)
    "booking": ("bookings", "booking_code", ("BK", "yyMMdd", ""), 4),
    "invoice": ("payments", "transaction_code", ("INV/", "yyyy/MM/dd", "/"), 6),
}


def missing_codes(rows: DataFrame, kind: str = "booking") -> DataFrame:
    """New codes for rows without one: prefix of the creation date + the k-th free suffix.

    Booking codes are 'BK' + yyMMdd + 4 base-36 characters, invoice codes
    'INV/yyyy/MM/dd/' + 6.  Within a day, the k-th uncoded row by id takes
    the k-th smallest suffix that no existing code of that day's prefix
    uses.  With the used suffixes sorted, the number of free suffixes below
    the j-th used one is u_j - (j - 1); the k-th free suffix is k - 1 plus
    the count of used suffixes whose free-below count is at most k - 1.
    That count comes from ranking the used and the wanted entries together
    per day, with no per-candidate probing; every ranking is the skew-safe
    one of ``positions_within``, so a busy day is spread over many tasks.
    """
    _, code_col, (head, fmt, tail), width = CODE_KINDS[kind]
    space = CODE_ALPHABET_SIZE ** width
    plen = len(head) + len(fmt) + len(tail)
    prefix = F.concat(F.lit(head), F.date_format(F.to_date("created_at"), fmt), F.lit(tail))
    todo = rows.filter(F.col(code_col).isNull()).select("id", prefix.alias("prefix"))
    todo = positions_within(todo, ["prefix"], [F.col("id")], position="_k").withColumn("k", F.col("_k") - 1)
    used = (rows.filter(F.col(code_col).isNotNull())
            .select(F.substring(code_col, 1, plen).alias("prefix"),
                    F.substring(code_col, plen + 1, 1000).alias("suffix"))
            .filter(F.col("suffix").rlike(rf"^[0-9A-Z]{{{width}}}\z"))
            .join(todo.select("prefix").distinct(), "prefix", "left_semi")
            .select("prefix", F.conv("suffix", 36, 10).cast("bigint").alias("u")).distinct())
    used = positions_within(used, ["prefix"], [F.col("u")], position="_j").withColumn(
        "free_below", F.col("u") - (F.col("_j") - 1))
    # In the merged order (position, used before wanted), a wanted entry k
    # sits after exactly k wanted ones, so its merged rank minus (k + 1) is
    # the number of used suffixes at or below it.
    events = (used.select("prefix", F.col("free_below").alias("pos"), F.lit(0).alias("kind"),
                          F.col("u").alias("tie"), F.lit(None).cast("bigint").alias("id"))
              .unionByName(todo.select("prefix", F.col("k").alias("pos"), F.lit(1).alias("kind"),
                                       F.col("k").alias("tie"), "id")))
    merged = positions_within(events, ["prefix"], [F.col("pos"), F.col("kind"), F.col("tie")], position="_m")
    picked = merged.filter(F.col("kind") == 1).withColumn(
        "n", F.col("pos") + (F.col("_m") - (F.col("pos") + 1)))
    check = F.when(F.col("n") >= space,
                   F.raise_error(F.concat(F.lit("code suffixes exhausted for "), F.col("prefix"))))
    code = F.concat(F.col("prefix"), F.lpad(F.conv(F.col("n").cast("string"), 10, 36), width, "0"))
    return picked.select("id", F.coalesce(check.cast("string"), code).alias(code_col))


def assign_document_codes(spark: SparkSession, source, kind: str = "booking") -> DataFrame:
    """Backfill missing booking codes (or invoice codes of current payments),
    unique within each creation day."""
    t = tables(spark, source)
    return missing_codes(t.bookings if kind == "booking" else t.payments, kind)


# ----------------------------------------------------------------- references
#: Tables with references, each after all tables that it refers to.
REFERRING = ("services", "customers", "stylists", "stylist_schedules", "bookings", "booking_services", "payments",
             "reviews", "product_sales")


def follow_references(t, removed: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The rows of every referring table with ``gone`` and ``nulled``, as broken references leave them.

    A row is gone if a reference that it can't do without names no row that stays, and
    other broken references become null.  ``removed`` names rows (``id``) to delete from
    any table first, so that what depends on them goes too.  Parents come before their
    children, so one pass finds all, and only the keys of rows that stay are passed on.
    """
    removed, staying, out = removed or {}, {}, {}

    def keys(name: str) -> DataFrame:
        if name not in staying:
            rows = out[name].filter(~F.col("gone")) if name in out else t.clean(name)
            if name in removed and name not in out:
                rows = rows.join(removed[name].select("id").distinct(), "id", "left_anti")
            staying[name] = rows.select(F.col("id").alias("_key")).distinct().withColumn("_found", F.lit(True)).checkpoint()
        return staying[name]

    for name in REFERRING:
        rows, gone, nulled = t.clean(name), F.lit(False), F.lit(False)
        columns = rows.columns
        if name in removed:
            rows = rows.join(removed[name].select("id").distinct().withColumn("_removed", F.lit(True)), "id", "left")
            gone = F.col("_removed").isNotNull()
        for child, column, parent, _, action in FOREIGN_KEYS + SHOP_FOREIGN_KEYS:
            if child != name:
                continue
            key, found = f"_key_{column}", f"_found_{column}"
            rows = rows.join(keys(parent).withColumnsRenamed({"_key": key, "_found": found}), F.col(column) == F.col(key), "left")
            broken = F.col(column).isNotNull() & F.col(found).isNull()
            if action == "cascade":
                gone = gone | broken
            else:
                nulled = nulled | broken
        rows = rows.withColumn("gone", gone).withColumn("nulled", nulled & ~F.col("gone"))
        loose = {column for child, column, *_, action in FOREIGN_KEYS + SHOP_FOREIGN_KEYS if child == name and action == "set_null"}
        mended = [F.when(F.col("gone") | F.col(f"_found_{c}").isNotNull(), F.col(c)).alias(c) if c in loose else F.col(c) for c in columns]
        out[name] = rows.select(*mended, "gone", "nulled")
    return out


def repair_references(spark: SparkSession, source, removed: dict[str, DataFrame] | None = None) -> DataFrame:
    """How many rows of each table go, lose a reference, and stay, once no broken reference is left."""
    counts = [
        rows.agg(F.count_if("gone").alias("rows_deleted"), F.count_if("nulled").alias("rows_nulled"), F.count_if(~F.col("gone")).alias("rows_left"))
        .select(F.lit(name).alias("table"), "rows_deleted", "rows_nulled", "rows_left")
        for name, rows in follow_references(tables(spark, source), removed).items()
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
