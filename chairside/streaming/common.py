"""Shared plumbing for the streaming jobs: sources, landing and versioned results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.sources.store import _fs, fresh_folder, path_exists
from chairside.sources.tables import DECLARED, Tables

#: Fewer changes than this are merged by every reader.
FEWEST_CHANGES = 8


def read_stream(spark: SparkSession, source, name: str, folder: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream with its declared schema.

    By default the stream reads ``<source>/<name>.parquet``, which may be one
    file or a folder of files; ``folder`` streams every file of another folder
    instead.  New files arrive as new micro-batches.  A missing table fails.
    """
    reader = spark.readStream.schema(DECLARED[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if folder is not None:
        return reader.parquet(folder)
    root = source.root if isinstance(source, Tables) else str(source)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    fs, stored = _fs(spark, path)
    if fs.getFileStatus(stored).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    The checkpoint records which files each batch consumed; a restart with
    the same checkpoint resumes after the last committed batch.
    """
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class Versioned:
    """A keyed table kept as what each batch changed: ``<root>/changes/v=<batch id>``.

    The rows that the latest batch has written for a key are the key's rows; a row
    marked ``_gone`` says that there are none.  So a batch writes no more than it
    changes.  Once the changes outweigh the last whole version, a batch also writes a
    new one, ``<root>/whole/v=<batch id>``, which bounds what a reader merges.  A folder counts
    once Spark's commit marker is present, and a batch sees only earlier ones,
    so replaying it writes the same again.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def _versions(self, kind: str, below: int | None = None) -> list[int]:
        folder = f"{self.root}/{kind}"
        if not path_exists(self.spark, folder):
            return []
        fs, p = _fs(self.spark, folder)
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(v for v in out if below is None or v < below)

    def _paths(self, below: int | None = None) -> tuple[list[str], list[str]]:
        """The last whole version, if any, and the changes since."""
        whole = self._versions("whole", below)[-1:]
        later = [v for v in self._versions("changes", below) if not whole or v > whole[0]]
        return [f"{self.root}/whole/v={v}" for v in whole], [f"{self.root}/changes/v={v}" for v in later]

    def _bytes(self, paths: list[str]) -> int:
        return sum(fs.getContentSummary(p).getLength() for fs, p in (_fs(self.spark, path) for path in paths))

    def before(self, batch_id: int | None) -> DataFrame | None:
        """The table as the batches before ``batch_id`` (or all) have left it."""
        whole, changes = self._paths(batch_id)
        if not whole + changes:
            return None
        parts = [self.spark.read.option("basePath", f"{self.root}/{kind}").parquet(*paths)
                 for kind, paths in (("whole", whole), ("changes", changes)) if paths]
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        last = F.max("v").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_last", last).filter("v = _last and not _gone").drop("v", "_last", "_gone")

    def latest(self, schema: str) -> DataFrame:
        found = self.before(None)
        return self.spark.createDataFrame([], schema) if found is None else found

    def write(self, changed: DataFrame, batch_id: int, touched: DataFrame | None = None) -> None:
        """Replace the rows of all keys in ``changed``, and remove those of other keys in ``touched``."""
        rows = changed.withColumn("_gone", F.lit(False))
        if touched is not None:
            emptied = touched.select(*self.keys).distinct().join(changed.select(*self.keys), self.keys, "left_anti")
            rows = rows.unionByName(emptied.withColumn("_gone", F.lit(True)), allowMissingColumns=True)
        rows.write.mode("overwrite").parquet(f"{self.root}/changes/v={batch_id}")
        whole, changes = self._paths(batch_id + 1)
        if len(changes) >= FEWEST_CHANGES and self._bytes(changes) > self._bytes(whole):
            self.before(batch_id + 1).withColumn("_gone", F.lit(False)).write.mode("overwrite").parquet(
                f"{self.root}/whole/v={batch_id}")


class Landing:
    """Rows landed by earlier batches, one folder per batch id.

    A batch's own folder is overwritten on replay, and earlier ones are complete by the
    time it runs.  Rows that arrive again land again; readers drop the copies among the
    few rows they need, instead of comparing each batch with all that has landed.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def landed(self, upto: int, among: DataFrame, on: str) -> DataFrame:
        """The distinct rows of batches below ``upto`` whose ``on`` is listed in ``among``."""
        rows = self.spark.read.parquet(self.root).filter(F.col("batch") < upto).drop("batch")
        return rows.join(among, on, "left_semi").dropDuplicates(self.keys)

    def append(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch under its folder and return it."""
        batch.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
        return self.spark.read.parquet(f"{self.root}/batch={batch_id}")


def work_folder(spark: SparkSession, label: str, folder: str | None) -> str:
    return (folder or fresh_folder(spark, label)).rstrip("/")


def run_update_mode(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                    checkpoint: str) -> None:
    """Run a streaming aggregation in update mode until caught up.

    Each micro-batch hands the handler the aggregate rows that changed; the
    state store (restored from the checkpoint on restart) keeps the running
    aggregates and the keys already seen.
    """
    query = (stream.writeStream.outputMode("update").foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
