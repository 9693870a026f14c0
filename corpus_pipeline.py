"""A corpus from raw documents to training shards.

Five stages, each over all that the one before has kept: documents in no
recognisable language go, one document of each group of near duplicates stays,
documents that hold benchmark passages go, the sources are mixed, and the rest is
dealt into shards.

Every stage takes nulls in any column, repeated rows and an empty table, and hands on
all columns of a document, whatever their names.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.decontamination import benchmark_hits
from chairside.llm.language_id import UNKNOWN, predict, train
from chairside.llm.near_duplicates import near_duplicate_groups
from chairside.llm.ring_shards import shard_rows
from chairside.llm.source_mixing import mix_sources
from chairside.session import checkpoint_dir

LEAST_CERTAINTY = 0.5
BUDGET = 0.9


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id, which may be null, is not listed."""
    listed = ids.select(F.col("doc_id").alias("listed"))
    return docs.join(listed, F.col("doc_id").eqNullSafe(F.col("listed")), "left_anti")


def _whole(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, and the whole document as ``row``, so that no column of it is lost."""
    return docs.select(*used, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, and those whose words fit no language well; a text may mix languages.

    If no document names its language, all texts with letters stay.  Null texts go; repeated rows are
    judged alike.
    """
    field = train(docs)
    if not field.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = predict(rows, field, "row")
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("certainty") >= LEAST_CERTAINTY)).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles.

    Texts without words (or null) are no copies of each other.  Rows that repeat id and text leave one.
    """
    groups = near_duplicate_groups(docs)
    kept = _without(docs, groups.where("not kept"))
    repeated = docs.groupBy("doc_id", F.xxhash64("text").alias("sum")).count().where("count > 1").select("doc_id").distinct()
    again = kept.join(repeated.select(F.col("doc_id").alias("listed")), F.col("doc_id").eqNullSafe(F.col("listed")), "left_semi")
    return _without(kept, repeated).union(again.dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which ten words in a row stem from a benchmark item; those without words stay."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, hits.where(F.size("spans") > 0))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out the largest sources to nine tenths of all tokens; no document is drawn twice, and no source is lost.

    A null source is a source; repeated rows are drawn one by one.
    """
    rows = _whole(docs, "doc_id", "text", "source")
    return mix_sources(rows, budget=BUDGET, most_repeats=1.0, on_average=True, keep_sources=True).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into forty shards of equal size, with ``shard`` and ``slot`` of each.

    If documents have a column of that name, an underscore tells the new one apart.
    """
    free = lambda name: free(f"{name}_") if name in docs.columns else name
    dealt = shard_rows(_whole(docs, "doc_id", "text"))
    return dealt.select("row.*", F.col("shard").alias(free("shard")), F.col("slot").alias(free("slot")))


STAGES = [
    ("language", known_languages), ("near duplicates", one_of_each), ("decontamination", without_benchmarks),
    ("mixing", mixed), ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage is written to the checkpoint folder and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
