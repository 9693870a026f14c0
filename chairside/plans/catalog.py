"""Service, product and voucher catalogs: listings, counts, popularity, lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chairside.functions.columns import contains_ci, is_status, truthy, zero_if_null
from chairside.functions.requests import digits_to_long, path_part, route
from chairside.sources.tables import tables

MONEY_SUM = DecimalType(20, 2)


def _category_names(t) -> DataFrame:
    return t.catalog("service_categories").select(
        F.col("id").alias("category_id"), F.col("name").alias("category_name"))


def service_catalog(spark: SparkSession, source, category_id=None, is_active=None,
                    search: str | None = None) -> DataFrame:
    """Filterable, searchable service catalog with category names.

    Services whose category is null or unknown stay, with a null category
    name.  A listing orders by category id, then name.
    """
    t = tables(spark, source)
    s = t.clean("services")
    if category_id is not None:
        s = s.filter(F.col("category_id") == category_id)
    if is_active is not None:
        s = s.filter(F.col("is_active") == F.lit(bool(is_active)))
    if search:
        s = s.filter(contains_ci(search, "name"))
    return s.join(_category_names(t), "category_id", "left").select(
        F.col("id").alias("service_id"), "name", "description", "price", "duration", "image",
        "is_active", "category_id", "category_name")


SERVICE_CATALOG_SQL = """
SELECT s.id AS service_id, s.name, s.description, s.price, s.duration, s.image, s.is_active,
       s.category_id, c.name AS category_name
FROM services s LEFT JOIN service_categories c ON c.id = s.category_id
WHERE s.is_active = true AND contains(lower(s.name), lower('CUT'))
"""


def category_service_counts(spark: SparkSession, source) -> DataFrame:
    """Every category with its number of active services; empty categories give 0."""
    t = tables(spark, source)
    active = (t.clean("services").filter(truthy("is_active"))
              .groupBy("category_id").agg(F.count(F.lit(1)).alias("service_count")))
    return (t.clean("service_categories")
            .select(F.col("id").alias("category_id"), F.col("name").alias("category_name"),
                    "description")
            .join(active, "category_id", "left")
            .select("category_id", "category_name", "description",
                    zero_if_null("service_count").cast("bigint").alias("service_count")))


CATEGORY_SERVICE_COUNTS_SQL = """
SELECT c.id AS category_id, c.name AS category_name, c.description,
       count(s.id)::BIGINT AS service_count
FROM service_categories c LEFT JOIN services s ON s.category_id = c.id AND s.is_active = true
GROUP BY c.id, c.name, c.description
"""


def popular_services(spark: SparkSession, source, k: int = 6) -> DataFrame:
    """Top k active services by booking lines, any booking status, for the catalog page.

    Ties break on lower-cased name, then id.
    """
    t = tables(spark, source)
    counts = t.booking_services.groupBy("service_id").agg(F.count(F.lit(1)).alias("n"))
    cands = (t.catalog("services").filter(truthy("is_active"))
             .join(counts.withColumnRenamed("service_id", "id"), "id", "left")
             .join(_category_names(t), "category_id", "left")
             .withColumn("booking_count", zero_if_null("n").cast("bigint")))
    order = [F.col("booking_count").desc(), F.lower("name").asc(), F.col("id").asc()]
    top = cands.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("id").alias("service_id"), F.col("name").alias("service_name"), "price",
        "duration", "category_name", "booking_count")


POPULAR_SERVICES_SQL = """
WITH n AS (SELECT service_id, count(*) AS n FROM (SELECT DISTINCT * FROM booking_services) GROUP BY 1)
SELECT (row_number() OVER (ORDER BY coalesce(n.n, 0) DESC, lower(s.name), s.id))::INTEGER AS rank,
       s.id AS service_id, s.name AS service_name, s.price, s.duration, c.name AS category_name,
       coalesce(n.n, 0)::BIGINT AS booking_count
FROM services s LEFT JOIN n ON n.service_id = s.id
LEFT JOIN service_categories c ON c.id = s.category_id
WHERE s.is_active = true
ORDER BY rank LIMIT 6
"""


def completed_service_revenue(spark: SparkSession, source) -> DataFrame:
    """Lines and booked revenue per service over completed bookings, with category.

    Lines are semi-joined to completed bookings (a semi join needs no
    de-duplicated bookings), aggregated per service, and only then joined to
    the small service catalog.
    """
    t = tables(spark, source)
    done = t.raw("bookings").filter(is_status("status", "completed")).select(
        F.col("id").alias("booking_id"))
    lines = t.booking_services.join(done, "booking_id", "left_semi")
    per_service = lines.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("booking_count"),
        F.sum("price").cast(MONEY_SUM).alias("total_revenue"))
    services = t.catalog("services").select(F.col("id").alias("service_id"), "name",
                                            "category_id")
    return (per_service.join(services, "service_id")
            .join(_category_names(t), "category_id", "left")
            .select(F.col("service_id").alias("id"), "name", "category_id", "category_name",
                    F.col("booking_count").cast("bigint"), "total_revenue"))


COMPLETED_SERVICE_REVENUE_SQL = """
SELECT s.id, s.name, s.category_id, c.name AS category_name, count(*)::BIGINT AS booking_count,
       sum(l.price)::DECIMAL(20,2) AS total_revenue
FROM (SELECT DISTINCT * FROM booking_services) l
JOIN (SELECT DISTINCT id FROM bookings WHERE status = 'completed') b ON b.id = l.booking_id
JOIN services s ON s.id = l.service_id
LEFT JOIN service_categories c ON c.id = s.category_id
GROUP BY s.id, s.name, s.category_id, c.name
"""


def service_lookups(spark: SparkSession, source) -> DataFrame:
    """Answer the service-detail requests of the API log: the named service, or not found."""
    t = tables(spark, source)
    pattern = r"^/api/services/([0-9]+)\z"
    reqs = route(t, "GET", pattern).select(
        "request_id", digits_to_long(path_part(pattern)).alias("service_id"))
    services = t.catalog("services").select(
        F.col("id").alias("service_id"), "name", "price", "duration", "is_active", "category_id",
        F.lit(True).alias("found"))
    return (reqs.join(services, "service_id", "left")
            .join(_category_names(t), "category_id", "left")
            .select("request_id", "service_id", F.coalesce("found", F.lit(False)).alias("found"),
                    "name", "price", "duration", "is_active", "category_name"))


SERVICE_LOOKUPS_SQL = r"""
WITH r AS (
  SELECT DISTINCT request_id, TRY_CAST(regexp_extract(path, '^/api/services/([0-9]+)$', 1) AS BIGINT) AS service_id
  FROM api_requests WHERE method = 'GET' AND regexp_matches(path, '^/api/services/[0-9]+$')
)
SELECT r.request_id, r.service_id, (s.id IS NOT NULL) AS found, s.name, s.price, s.duration,
       s.is_active, c.name AS category_name
FROM r LEFT JOIN services s ON s.id = r.service_id
LEFT JOIN service_categories c ON c.id = s.category_id
"""


def product_search(spark: SparkSession, source, is_active=None,
                   search: str | None = None) -> DataFrame:
    """Filterable, searchable retail product list (name, description or brand)."""
    t = tables(spark, source)
    p = t.clean("products")
    if is_active is not None:
        p = p.filter(F.col("is_active") == F.lit(bool(is_active)))
    if search:
        p = p.filter(contains_ci(search, "name", "description", "brand"))
    return p.select("id", "name", "brand", "category", "price", "stock", "min_stock", "is_active")


PRODUCT_SEARCH_SQL = """
SELECT id, name, brand, category, price, stock, min_stock, is_active FROM products
WHERE is_active = true AND (contains(lower(name), 'serum') OR contains(lower(description), 'serum')
  OR contains(lower(brand), 'serum'))
"""


def low_stock(spark: SparkSession, source) -> DataFrame:
    """Active products at or below their reorder level; a null level never flags."""
    t = tables(spark, source)
    return (t.clean("products")
            .filter(truthy("is_active") & (F.col("stock") <= F.col("min_stock")))
            .select("id", "name", "stock", "min_stock"))


LOW_STOCK_SQL = """
SELECT id, name, stock, min_stock FROM products WHERE is_active = true AND stock <= min_stock
"""


def voucher_search(spark: SparkSession, source, is_active=None,
                   search: str | None = None) -> DataFrame:
    """Filterable, searchable voucher list (code or description)."""
    t = tables(spark, source)
    v = t.clean("vouchers")
    if is_active is not None:
        v = v.filter(F.col("is_active") == F.lit(bool(is_active)))
    if search:
        v = v.filter(contains_ci(search, "code", "description"))
    return v.select("id", "code", "name", "discount_type", "discount_value", "min_purchase",
                    "max_usage", "usage_count", "valid_from", "valid_until", "is_active")


VOUCHER_SEARCH_SQL = """
SELECT id, code, name, discount_type, discount_value, min_purchase, max_usage, usage_count,
       valid_from, valid_until, is_active FROM vouchers
WHERE contains(lower(code), 'hemat') OR contains(lower(description), 'hemat')
"""


def user_directory(spark: SparkSession, source, role: str | None = None) -> DataFrame:
    """Account list with email, role, active flag and creation time, optionally for one role."""
    t = tables(spark, source)
    u = t.clean("users")
    if role is not None:
        u = u.filter(F.col("role") == role)
    return u.select("id", "email", "role", "is_active", "created_at")


USER_DIRECTORY_SQL = """
SELECT id, email, role, is_active, created_at FROM users WHERE role = 'stylist'
"""


def catalog_purge(t) -> dict[str, DataFrame]:
    """The catalog tables and what hangs on them, each row marked ``gone`` if it is to be deleted.

    Inactive entries go, and with them the booking lines of services and the
    sales of products.  Lines and sales of entries that were missing before stay.
    """
    inactive = F.coalesce(F.col("is_active") == F.lit(False), F.lit(False))
    marked = {name: t.clean(name).distinct().withColumn("gone", inactive) for name in ("services", "products", "vouchers")}
    for child, key, parent in (("booking_services", "service_id", "services"), ("product_sales", "product_id", "products")):
        deleted = marked[parent].filter("gone").select(F.col("id").alias(key), F.lit(True).alias("gone")).distinct()
        marked[child] = t.clean(child).join(deleted, key, "left").withColumn("gone", F.coalesce("gone", F.lit(False)))
    return marked


def purge_inactive_catalog(spark: SparkSession, source) -> DataFrame:
    """How many rows deleting the inactive services, products and vouchers removes from each table."""
    counts = [
        rows.agg(F.count_if("gone").alias("rows_deleted"), F.count_if(~F.col("gone")).alias("rows_left"))
        .select(F.lit(name).alias("table"), "rows_deleted", "rows_left")
        for name, rows in catalog_purge(tables(spark, source)).items()
    ]
    return reduce(DataFrame.union, counts)


PURGE_INACTIVE_CATALOG_SQL = """
WITH s AS (SELECT DISTINCT * FROM services), p AS (SELECT DISTINCT * FROM products), v AS (SELECT DISTINCT * FROM vouchers),
rows AS (SELECT 'services' AS name, is_active IS FALSE AS gone FROM s UNION ALL SELECT 'products', is_active IS FALSE FROM p
  UNION ALL SELECT 'vouchers', is_active IS FALSE FROM v
  UNION ALL SELECT 'booking_services', service_id IN (SELECT id FROM s WHERE is_active IS FALSE) FROM (SELECT DISTINCT * FROM booking_services)
  UNION ALL SELECT 'product_sales', product_id IN (SELECT id FROM p WHERE is_active IS FALSE) FROM (SELECT DISTINCT * FROM product_sales))
SELECT name AS table, count(*) FILTER (gone) AS rows_deleted, count(*) FILTER (NOT gone) AS rows_left FROM rows GROUP BY name
"""
