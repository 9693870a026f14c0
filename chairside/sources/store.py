"""Writing and checking stored tables: census, typed copies, first-time seeding,
JSON document export, and a shared work folder.

Folder operations (existence, atomic rename) use the Hadoop FileSystem of
the session, so they work the same on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from chairside.sources.schemas import MONTH_PARTITIONED, SCHEMAS, TABLE_NAMES
from chairside.sources.tables import Tables, check_schema, tables

# Tables a deployment is expected to hold: the stored tables plus the leave
# calendar, which the data definition declares but exports do not ship yet.
DEPLOYMENT_TABLES = TABLE_NAMES + ("stylist_leaves",)
# The minimal set the service needs to start.
REQUIRED_TABLES = ("users", "customers", "bookings", "services")


# -------------------------------------------------------------- file system
def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomic on HDFS and local disks; the commit step of a staged write."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise IOError(f"could not move {src} to {dst}")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    This is the checkpoint folder the cluster names (``spark.checkpoint.dir``
    or the context's checkpoint dir).  Where none is set, a folder under the
    session's warehouse, which a cluster keeps on shared storage, is used
    and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_chairside_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_all(tasks, parallelism: int = 4) -> None:
    """Run independent write actions as concurrent Spark jobs.

    Each task is a no-argument callable that writes one table.  Small
    tables leave most of a cluster idle when written one after another; the
    scheduler interleaves concurrent jobs.  The first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


# ------------------------------------------------------------------- census
CENSUS_SCHEMA = StructType([StructField("table", StringType(), False),
                            StructField("present", BooleanType(), False),
                            StructField("rows", LongType(), True)])


def census(spark: SparkSession, source, names=REQUIRED_TABLES) -> DataFrame:
    """Presence and row count (repeated rows included) of each named table.

    An absent table gives present false and a null count; it does not fail
    the job.  Names match file names exactly, case included.
    """
    t = tables(spark, source)
    parts = []
    absent = []
    for name in names:
        path = t.path(name)
        if path_exists(spark, path):
            df = spark.read.parquet(path)
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), F.lit(True).alias("present"), F.col("rows")))
        else:
            absent.append((name, False, None))
    out = spark.createDataFrame(absent, CENSUS_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out


def table_census(spark: SparkSession, source) -> DataFrame:
    """Deployment check over every table a deployment is expected to hold."""
    return census(spark, source, DEPLOYMENT_TABLES)


# ------------------------------------------------------------- typed copies
def _month_parts(df: DataFrame, name: str) -> DataFrame:
    col = MONTH_PARTITIONED.get(name)
    if col is None:
        return df
    return df.withColumn("month", F.date_format(F.col(col), "yyyy-MM"))


def write_table(df: DataFrame, name: str, dest: str, mode: str = "overwrite",
                distinct: bool = False) -> None:
    """Write one table; month-partitioned tables gain a ``month`` folder level.

    Month-partitioned tables are range-partitioned on (month, every column)
    first, so each task writes a contiguous run of months (few files per
    month instead of one per task and month).  With ``distinct``, exact
    repeat rows are dropped; the range partitioning already clusters equal
    rows, so the de-duplication adds no second shuffle.
    """
    out = _month_parts(df, name)
    if name in MONTH_PARTITIONED:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(parts, "month", *[c for c in df.columns])
    if distinct:
        out = out.distinct()
    writer = out.write.mode(mode)
    if name in MONTH_PARTITIONED:
        writer = writer.partitionBy("month")
    writer.parquet(f"{dest.rstrip('/')}/{name}")


def read_copy(spark: SparkSession, dest: str, name: str) -> DataFrame:
    """Read a typed copy back with its declared schema (partition column dropped)."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{dest.rstrip('/')}/{name}")
    return df.select([f.name for f in SCHEMAS[name].fields])


LOAD_SCHEMA = StructType([StructField("table", StringType(), False),
                          StructField("rows_read", LongType(), False),
                          StructField("rows_written", LongType(), False)])


def load_tables(spark: SparkSession, source, dest: str | None = None) -> DataFrame:
    """Read the stored tables with declared schemas, drop exact repeat rows and
    write typed copies, month-partitioned where the table is a fact table.

    Fails before writing anything if a file lacks a declared column or holds
    an incompatible type.  Each table is written in overwrite mode, so a
    rerun after a stop replaces partial output.  Payments keep every
    distinct version row.
    """
    t = tables(spark, source)
    dest = dest or fresh_folder(spark, "typed-copies")
    for name in TABLE_NAMES:
        if t.root is not None:
            check_schema(spark, t.path(name), name)
    write_all([(lambda n=name: write_table(t.raw(n), n, dest, distinct=True)) for name in TABLE_NAMES])
    counts = []
    for name in TABLE_NAMES:
        raw = t.raw(name)
        written = read_copy(spark, dest, name)
        counts.append(raw.agg(F.count(F.lit(1)).alias("rows_read")).crossJoin(
            written.agg(F.count(F.lit(1)).alias("rows_written")))
            .select(F.lit(name).alias("table"), "rows_read", "rows_written"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def bootstrap_tables(spark: SparkSession, source, dest: str | None = None) -> DataFrame:
    """Create and seed the destination tables, only when none of them exists yet.

    Every table is first written under a staging folder, which is renamed once
    it is complete; from there the tables move into place.  A run that finds
    such a folder finishes what a stopped one has begun.  Otherwise, with any
    table present, nothing is written.
    """
    t = tables(spark, source)
    dest = (dest or fresh_folder(spark, "bootstrap")).rstrip("/")
    ready = f"{dest}/_ready"
    stopped = path_exists(spark, ready)
    if not stopped and any(path_exists(spark, f"{dest}/{n}") for n in TABLE_NAMES):
        rows = [(n, "skipped", 0) for n in TABLE_NAMES]
        return spark.createDataFrame(rows, "table string, action string, rows_written bigint")
    if not stopped:
        stage = f"{dest}/_staging-{uuid.uuid4().hex[:12]}"
        write_all([(lambda n=name: write_table(t.raw(n), n, stage, distinct=True)) for name in TABLE_NAMES])
        rename(spark, stage, ready)
    for name in TABLE_NAMES:
        if path_exists(spark, f"{ready}/{name}"):
            rename(spark, f"{ready}/{name}", f"{dest}/{name}")
    # The folder is empty now; under this name it says that nothing is under way.
    rename(spark, ready, f"{dest}/_done-{uuid.uuid4().hex[:12]}")
    parts = [read_copy(spark, dest, n).agg(F.count(F.lit(1)).alias("rows_written")).select(
        F.lit(n).alias("table"), F.lit("created").alias("action"), "rows_written")
        for n in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_tables(spark: SparkSession, dest: str) -> Tables:
    """A ``Tables`` view over copies written by ``load_tables`` or ``bootstrap_tables``."""
    frames = {n: read_copy(spark, dest, n) for n in TABLE_NAMES if path_exists(spark, f"{dest}/{n}")}
    return Tables(spark, frames=frames)


# --------------------------------------------------------------- documents
def export_json(df: DataFrame, dest: str) -> None:
    """Write any result as JSON lines, nested arrays as JSON arrays, with null
    values written out instead of dropped."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(dest)


def export_json_lines(docs: DataFrame, dest: str) -> None:
    """Write one JSON document per line from a ``document`` column of JSON text."""
    docs.select("document").write.mode("overwrite").text(dest)


# ------------------------------------------------------------- publishing
def publish(spark: SparkSession, dest: str, frames: dict) -> str:
    """Write a set of tables together and make them visible at once.

    Every table is written under a staging folder, which is then renamed to
    a new, never-reused ``<dest>/set-<UTC time>-<token>`` folder.  Sets are
    immutable: readers of an older set keep working, and ``latest_set``
    finds the newest one.  A stop before the rename leaves only a staging
    folder that no reader looks at.  Returns the published folder.
    """
    import datetime as dt
    dest = dest.rstrip("/")
    token = uuid.uuid4().hex[:12]
    stage = f"{dest}/_stage-{token}"
    write_all([(lambda n=name, d=df: d.write.mode("overwrite").parquet(f"{stage}/{n}"))
               for name, df in frames.items()])
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    final = f"{dest}/set-{stamp}-{token}"
    rename(spark, stage, final)
    return final


def latest_set(spark: SparkSession, dest: str) -> str | None:
    """The newest published set under ``dest``, or None."""
    if not path_exists(spark, dest):
        return None
    fs, p = _fs(spark, dest)
    names = sorted(st.getPath().getName() for st in fs.listStatus(p)
                   if st.getPath().getName().startswith("set-"))
    return f"{dest.rstrip('/')}/{names[-1]}" if names else None


def published_counts(spark: SparkSession, folder: str, names) -> DataFrame:
    parts = [spark.read.parquet(f"{folder}/{n}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
