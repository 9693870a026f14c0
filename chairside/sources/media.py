"""Upload rules as a bulk manifest: type checks, size limit, target folder, clean names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.sources.tables import tables

MAX_BYTES = 5 * 1024 * 1024
# Accepted image types, matched anywhere in the extension and in the MIME type.
IMAGE_TYPES = r"jpeg|jpg|png|gif|webp"
# Target folder by upload field or request path, first match wins.
FOLDER_RULES = (
    ("service_image", "services", "uploads/services"),
    ("stylist_photo", "stylists", "uploads/stylists"),
    ("product_image", "products", "uploads/products"),
    ("gallery_image", "gallery", "uploads/gallery"),
    ("profile_photo", "profile", "uploads/profiles"),
    ("review_image", "reviews", "uploads/reviews"),
    ("payment_proof", "payments", "uploads/payments"),
)
DEFAULT_FOLDER = "uploads"


def extension(name) -> Column:
    """The file extension with its dot, as path.extname gives it ('' when none)."""
    base = F.regexp_extract(name, r"([^/]*)\z", 1)
    return F.regexp_extract(base, r"^.+?(\.[^.]*)\z", 1)


def target_folder(field: Column, request_path: Column) -> Column:
    expr = None
    for fld, fragment, folder in FOLDER_RULES:
        cond = F.coalesce((field == fld) | request_path.contains(fragment), F.lit(False))
        expr = F.when(cond, F.lit(folder)) if expr is None else expr.when(cond, F.lit(folder))
    return expr.otherwise(F.lit(DEFAULT_FOLDER))


def clean_name(name) -> Column:
    return F.regexp_replace(name, r"[^a-zA-Z0-9.-]", "_")


def media_manifest(uploads: DataFrame, max_bytes: int = MAX_BYTES, keep: tuple[Column, ...] = ()) -> DataFrame:
    """One row per upload: verdict (accepted, wrong_type, too_large), target folder
    and cleaned file name.  Pure column expressions, evaluated in the scan."""
    ext = F.lower(extension(F.col("original_name")))
    type_ok = F.coalesce(ext.rlike(IMAGE_TYPES) & F.col("mime_type").rlike(IMAGE_TYPES), F.lit(False))
    size_ok = F.coalesce(F.col("size") <= F.lit(max_bytes), F.lit(False))
    verdict = F.when(~type_ok, "wrong_type").when(~size_ok, "too_large").otherwise("accepted")
    folder = target_folder(F.col("field_name"), F.coalesce(F.col("request_path"), F.lit("")))
    name = clean_name(F.col("original_name"))
    return uploads.select(
        *keep, "path", "field_name", "original_name", "mime_type", F.col("size").cast("bigint").alias("size"),
        verdict.alias("verdict"), folder.alias("folder"), name.alias("clean_name"),
        F.when(verdict == "accepted", F.concat_ws("/", folder, name)).alias("target_path"))


def ingest_media(spark: SparkSession, source) -> DataFrame:
    """The manifest of all stored uploads, with ``upload_id`` and ``uploaded_at``."""
    uploads = tables(spark, source).clean("uploads")
    return media_manifest(uploads, keep=(F.col("id").alias("upload_id"), F.col("uploaded_at")))


def scan_uploads(spark: SparkSession, folder: str, field_name: str | None = None,
                 request_path: str | None = None) -> DataFrame:
    """Upload metadata of the files under a folder, without reading their content.

    Spark's binaryFile source lists path, length and modification time; the
    MIME type is taken from the extension.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", "length"))
    name = F.regexp_extract("path", r"([^/]*)\z", 1)
    ext = F.lower(extension(name))
    mime = (F.when(ext.isin(".jpg", ".jpeg"), "image/jpeg").when(ext == ".png", "image/png")
            .when(ext == ".gif", "image/gif").when(ext == ".webp", "image/webp")
            .otherwise("application/octet-stream"))
    return files.select("path", F.lit(field_name).cast("string").alias("field_name"),
                        F.lit(request_path).cast("string").alias("request_path"),
                        name.alias("original_name"), mime.alias("mime_type"),
                        F.col("length").alias("size"))
