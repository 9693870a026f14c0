"""Typed access to the raw tables.

``Tables`` reads each table once with its declared schema and exposes the
clean forms the jobs work on: distinct bookings and booking lines (rows equal
in ``id`` are copies), the payment version feed with copies removed, and the
current payment per id.  A ``Tables`` object can also be built from
DataFrames, which is how jobs are composed and tested on small inputs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.sources.schemas import CATALOGS, COPY_KEYS, SCHEMAS, SHOP_SCHEMAS

DECLARED = SCHEMAS | SHOP_SCHEMAS


# Largest stored catalog (compressed parquet bytes) hinted for broadcast.
CATALOG_BROADCAST_BYTES = 32 * 1024 * 1024


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds an incompatible type."""


class Tables:
    """The raw tables of one source, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 layout: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.layout = layout or ("{root}/{name}." + ("parquet" if fmt == "parquet" else fmt))
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[str, DataFrame] = {}
        self._catalog_ok: dict[str, bool] = {}
        self._shaped: dict[str, DataFrame] = {}

    # -- raw access -------------------------------------------------------
    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} was not supplied")
        return self.layout.format(root=self.root.rstrip("/"), name=name)

    def raw(self, name: str) -> DataFrame:
        """All rows of a table as stored, with the declared schema.

        Files are read with the declared schema directly; DataFrames passed
        in are cast to it once (absent columns become null).
        """
        if name not in self._shaped:
            if name in self._frames:
                df = self._frames[name]
                if name in DECLARED and df.schema != DECLARED[name]:
                    present = set(df.columns)
                    df = df.select([
                        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in DECLARED[name].fields])
            else:
                reader = self.spark.read.schema(DECLARED[name]).format(self.fmt)
                if self.fmt == "csv":
                    reader = reader.option("header", "true")
                df = reader.load(self.path(name))
            self._shaped[name] = df
        return self._shaped[name]

    def holds(self, name: str) -> bool:
        """Whether the table was given or is stored."""
        from chairside.sources.store import path_exists
        return name in self._frames or (self.root is not None and path_exists(self.spark, self.path(name)))

    def __getitem__(self, name: str) -> DataFrame:
        return self.clean(name)

    def clean(self, name: str) -> DataFrame:
        """Rows with copies removed: one row per copy key, where the table has one."""
        if name not in self._derived:
            df = self.raw(name)
            keys = COPY_KEYS.get(name)
            if keys:
                df = df.dropDuplicates(list(keys))
            self._derived[name] = df
        return self._derived[name]

    def where(self, name: str, condition) -> DataFrame:
        """Rows matching ``condition`` with copies removed.

        Copies are identical rows, so filtering before de-duplicating gives
        the same result, and the predicate reaches the parquet scan (row
        group skipping) instead of waiting behind the de-duplication shuffle.
        """
        df = self.raw(name).filter(condition)
        keys = COPY_KEYS.get(name)
        return df.dropDuplicates(list(keys)) if keys else df

    def stored_bytes(self, name: str) -> int | None:
        """Size of a stored table on disk, from file-system metadata (no job)."""
        if self.root is None or name in self._frames:
            return None
        from chairside.sources.store import _fs, path_exists
        path = self.path(name)
        if not path_exists(self.spark, path):
            return None
        fs, p = _fs(self.spark, path)
        return int(fs.getContentSummary(p).getLength())

    def catalog(self, name: str) -> DataFrame:
        """A fixed catalog table, hinted for broadcast when its size is checked.

        Catalogs (categories, services, products, vouchers) are reference
        lists that do not grow with bookings, so shipping them to every task
        avoids shuffling the large side of the join.  The hint is given only
        when the stored files are at most ``CATALOG_BROADCAST_BYTES``;
        otherwise (or for tables passed in as DataFrames) the join is left
        to adaptive execution, which measures the side at run time.
        """
        if name not in CATALOGS:
            raise ValueError(f"{name} is not a fixed catalog")
        df = self.clean(name)
        if name not in self._catalog_ok:
            size = self.stored_bytes(name)
            self._catalog_ok[name] = size is not None and size <= CATALOG_BROADCAST_BYTES
        return F.broadcast(df) if self._catalog_ok[name] else df

    # -- clean forms --------------------------------------------------------
    @property
    def bookings(self) -> DataFrame:
        return self.clean("bookings")

    @property
    def booking_services(self) -> DataFrame:
        return self.clean("booking_services")

    @property
    def payment_versions(self) -> DataFrame:
        """Distinct payment version rows: one per (id, updated_at)."""
        return self.clean("payments")

    @property
    def payments(self) -> DataFrame:
        """Current state of every payment: its row with the greatest updated_at."""
        if "payments_current" not in self._derived:
            from chairside.operators.versions import latest_columns
            self._derived["payments_current"] = latest_columns(
                self.raw("payments"), key="id", order="updated_at")
        return self._derived["payments_current"]

    @property
    def api_requests(self) -> DataFrame:
        return self.clean("api_requests")

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced, for composing change pipelines."""
        merged = {k: v for k, v in self._frames.items()}
        merged.update(frames)
        return Tables(self.spark, self.root, merged, self.layout, self.fmt)


def jdbc_tables(spark: SparkSession, url: str, properties: dict, partitions: int = 64,
                names=None) -> Tables:
    """The tables read from a relational database over JDBC, in parallel.

    Each table is read in ``partitions`` slices of its ``id`` range
    (``spark.read.jdbc`` with lowerBound/upperBound), the bounds coming from
    one ``min``/``max`` query the database answers from its key index, and
    cast to the declared schema.  The database's JDBC driver must be on the
    classpath.
    """
    frames = {}
    for name in names or tuple(SCHEMAS):
        key = "request_id" if name == "api_requests" else "id"
        bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b",
                                 properties=properties).collect()[0]
        lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
        frames[name] = spark.read.jdbc(url, name, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                                       numPartitions=partitions, properties=properties)
    return Tables(spark, frames=frames)


def tables(spark: SparkSession, source) -> Tables:
    """Accept a folder path or an existing ``Tables`` object.

    Every day, month and week in the jobs is a UTC calendar unit, so the
    session's time zone is set to UTC when it is anything else.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Of a key that a JSON body repeats, the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        return Tables(spark, frames=source)
    return Tables(spark, root=str(source))


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when a stored file lacks a declared column or holds another type.

    Reads only the file footer, so it costs no scan.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name} is missing from {path}")
        have = stored[field.name]
        if have != field.dataType and not _compatible(have, field.dataType):
            raise SchemaMismatch(
                f"{name}.{field.name}: stored {have.simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def _compatible(have, want) -> bool:
    from pyspark.sql.types import IntegerType, LongType, TimestampNTZType, TimestampType
    widening = {(IntegerType(), LongType()), (TimestampNTZType(), TimestampType())}
    return (have, want) in widening
