"""Declared schemas of the twelve raw tables.

Money is ``decimal(10,2)`` rupiah, times of day are ``int`` seconds since
midnight, timestamps are UTC.  Tables are always read with these schemas,
never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

MONEY = DecimalType(10, 2)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    "service_categories": _struct(
        ("id", LongType()), ("name", StringType()), ("description", StringType()),
        ("icon", StringType()), ("created_at", TimestampType())),
    "services": _struct(
        ("id", LongType()), ("category_id", LongType()), ("name", StringType()),
        ("description", StringType()), ("price", MONEY), ("duration", IntegerType()),
        ("image", StringType()), ("is_active", BooleanType()), ("is_popular", BooleanType()),
        ("created_at", TimestampType()), ("updated_at", TimestampType())),
    "products": _struct(
        ("id", LongType()), ("name", StringType()), ("description", StringType()),
        ("price", MONEY), ("stock", LongType()), ("min_stock", LongType()),
        ("category", StringType()), ("brand", StringType()), ("image", StringType()),
        ("is_active", BooleanType()), ("created_at", TimestampType()),
        ("updated_at", TimestampType())),
    "vouchers": _struct(
        ("id", LongType()), ("code", StringType()), ("name", StringType()),
        ("description", StringType()), ("discount_type", StringType()),
        ("discount_value", MONEY), ("min_purchase", MONEY), ("max_discount", MONEY),
        ("max_usage", IntegerType()), ("usage_count", IntegerType()),
        ("valid_from", DateType()), ("valid_until", DateType()), ("is_active", BooleanType()),
        ("created_at", TimestampType()), ("updated_at", TimestampType()),
        ("per_customer_limit", IntegerType())),
    "users": _struct(
        ("id", LongType()), ("role", StringType()), ("email", StringType()),
        ("name", StringType()), ("phone", StringType()), ("avatar", StringType()),
        ("is_active", BooleanType()), ("created_at", TimestampType()),
        ("updated_at", TimestampType())),
    "customers": _struct(
        ("id", LongType()), ("user_id", LongType()), ("address", StringType()),
        ("loyalty_points", LongType()), ("membership_tier", StringType()),
        ("date_of_birth", DateType()), ("gender", StringType()), ("preferences", StringType()),
        ("created_at", TimestampType()), ("updated_at", TimestampType())),
    "stylists": _struct(
        ("id", LongType()), ("user_id", LongType()), ("specialization", StringType()),
        ("bio", StringType()), ("experience_years", IntegerType()),
        ("is_available", BooleanType()), ("rating", DecimalType(3, 2)),
        ("total_reviews", IntegerType()), ("created_at", TimestampType()),
        ("updated_at", TimestampType())),
    "bookings": _struct(
        ("id", LongType()), ("customer_id", LongType()), ("stylist_id", LongType()),
        ("booking_date", DateType()), ("booking_time", IntegerType()),
        ("end_time", IntegerType()), ("status", StringType()), ("total_price", MONEY),
        ("notes", StringType()), ("cancellation_reason", StringType()),
        ("created_at", TimestampType()), ("updated_at", TimestampType()),
        ("booking_code", StringType())),
    "booking_services": _struct(
        ("id", LongType()), ("booking_id", LongType()), ("service_id", LongType()),
        ("price", MONEY), ("created_at", TimestampType())),
    "payments": _struct(
        ("id", LongType()), ("booking_id", LongType()), ("transaction_code", StringType()),
        ("payment_method", StringType()), ("payment_status", StringType()),
        ("amount", MONEY), ("discount_amount", MONEY), ("tax_amount", MONEY),
        ("final_amount", MONEY), ("voucher_code", StringType()),
        ("payment_proof", StringType()), ("paid_at", TimestampType()),
        ("created_at", TimestampType()), ("updated_at", TimestampType())),
    "reviews": _struct(
        ("id", LongType()), ("booking_id", LongType()), ("customer_id", LongType()),
        ("stylist_id", LongType()), ("rating", IntegerType()), ("comment", StringType()),
        ("images", StringType()), ("is_approved", BooleanType()), ("is_visible", BooleanType()),
        ("admin_reply", StringType()), ("created_at", TimestampType()),
        ("updated_at", TimestampType())),
    "api_requests": _struct(
        ("request_id", LongType()), ("ts", TimestampType()), ("client", StringType()),
        ("user_id", LongType()), ("method", StringType()), ("path", StringType()),
        ("query", StringType()), ("body", StringType()), ("user_agent", StringType())),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Tables of the shop floor, kept beside the twelve: only the jobs on shifts, stock
# and uploads read them.
SHOP_SCHEMAS: dict[str, StructType] = {
    "stylist_schedules": _struct(
        ("id", LongType()), ("stylist_id", LongType()), ("day_of_week", StringType()),
        ("start_time", IntegerType()), ("end_time", IntegerType()), ("is_available", BooleanType()),
        ("created_at", TimestampType())),
    "product_sales": _struct(
        ("id", LongType()), ("product_id", LongType()), ("transaction_id", LongType()),
        ("quantity", IntegerType()), ("price", MONEY), ("total", MONEY), ("sold_at", TimestampType())),
    "stock_adjustments": _struct(
        ("id", LongType()), ("product_id", LongType()), ("amount", LongType()), ("operation", StringType()),
        ("created_at", TimestampType())),
    "loyalty_ledger": _struct(
        ("entry_id", StringType()), ("customer_id", LongType()), ("points", LongType()), ("type", StringType()),
        ("transaction_id", LongType())),
    "uploads": _struct(
        ("id", LongType()), ("path", StringType()), ("field_name", StringType()), ("request_path", StringType()),
        ("original_name", StringType()), ("mime_type", StringType()), ("size", LongType()), ("uploaded_at", TimestampType())),
}

# Columns a row may never leave empty, per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "service_categories": ("created_at", "id", "name"),
    "services": ("created_at", "duration", "id", "name", "price", "updated_at"),
    "products": ("created_at", "id", "name", "price", "updated_at"),
    "vouchers": ("code", "created_at", "discount_type", "discount_value", "id", "name",
                 "updated_at", "valid_from", "valid_until"),
    "users": ("created_at", "email", "id", "name", "role", "updated_at"),
    "customers": ("created_at", "id", "updated_at", "user_id"),
    "stylists": ("created_at", "id", "updated_at", "user_id"),
    "bookings": ("booking_date", "booking_time", "created_at", "customer_id", "id",
                 "total_price", "updated_at"),
    "booking_services": ("booking_id", "created_at", "id", "price", "service_id"),
    "payments": ("amount", "booking_id", "created_at", "final_amount", "id",
                 "payment_method", "transaction_code", "updated_at"),
    "reviews": ("booking_id", "created_at", "customer_id", "id", "rating", "updated_at"),
    "api_requests": ("client", "method", "path", "request_id", "ts"),
}

# Columns whose equal values mark copies of one row; tables not listed hold
# each key once.  Payments is a version feed: one row per (id, updated_at).
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "bookings": ("id",),
    "booking_services": ("id",),
    "payments": ("id", "updated_at"),
    "api_requests": ("request_id",),
    "product_sales": ("id",),
    "stock_adjustments": ("id",),
    "uploads": ("id",),
}

# Allowed values of the enumerated columns, as the data definition declares them.
DOMAINS: dict[tuple[str, str], tuple[str, ...]] = {
    ("users", "role"): ("admin", "customer", "stylist"),
    ("customers", "membership_tier"): ("bronze", "silver", "gold", "platinum"),
    ("customers", "gender"): ("male", "female", "other"),
    ("bookings", "status"): ("pending", "confirmed", "in_progress", "completed", "cancelled",
                             "no_show"),
    ("payments", "payment_method"): ("cash", "transfer", "credit_card", "debit_card",
                                     "e_wallet"),
    ("payments", "payment_status"): ("pending", "paid", "failed", "refunded"),
    ("vouchers", "discount_type"): ("percentage", "fixed"),
}

# Foreign keys among the stored tables: (child table, child column, parent
# table, parent column, action on parent delete).
FOREIGN_KEYS: tuple[tuple[str, str, str, str, str], ...] = (
    ("bookings", "customer_id", "customers", "id", "cascade"),
    ("bookings", "stylist_id", "stylists", "id", "set_null"),
    ("booking_services", "booking_id", "bookings", "id", "cascade"),
    ("booking_services", "service_id", "services", "id", "cascade"),
    ("customers", "user_id", "users", "id", "cascade"),
    ("reviews", "booking_id", "bookings", "id", "cascade"),
    ("reviews", "customer_id", "customers", "id", "cascade"),
    ("reviews", "stylist_id", "stylists", "id", "set_null"),
    ("services", "category_id", "service_categories", "id", "set_null"),
    ("stylists", "user_id", "users", "id", "cascade"),
    ("payments", "booking_id", "bookings", "id", "cascade"),
    ("api_requests", "user_id", "users", "id", "none"),
)

SHOP_FOREIGN_KEYS: tuple[tuple[str, str, str, str, str], ...] = (
    ("stylist_schedules", "stylist_id", "stylists", "id", "cascade"),
    ("product_sales", "product_id", "products", "id", "cascade"),
    ("product_sales", "transaction_id", "payments", "id", "set_null"),
)

# Tables partitioned by month when written: table -> timestamp column.
MONTH_PARTITIONED: dict[str, str] = {
    "bookings": "created_at",
    "booking_services": "created_at",
    "payments": "created_at",
    "reviews": "created_at",
    "api_requests": "ts",
}

# Fixed catalogs: their size does not grow with the business, so they may be
# broadcast to every task.
CATALOGS: tuple[str, ...] = ("service_categories", "services", "products", "vouchers")
