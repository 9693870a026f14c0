"""The corpus pipeline: every stage keeps the table's columns, and its decisions take effect."""

import os
import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, known_languages, mixed, one_of_each, run, sharded, without_benchmarks
from tests.llm.rows import documents, syllables


def test_stages_narrow_the_corpus(spark, sf_dir):
    table = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    final = run(spark, sf_dir)
    assert final.columns == [*table.columns, "shard", "slot"] and len(STAGES) == 5
    ids = [r.doc_id for r in final.select("doc_id").collect()]
    assert len(set(ids)) == len(ids) and 0.4 * table.count() < len(ids) < table.count()


def test_repeated_rows_keep_one(spark):
    text = " ".join(syllables(random.Random(1), 40))
    rows = [(1, text), (1, text), (2, text), (3, "other"), (None, "lone"), (None, "lone"), (4, None)]
    kept = one_of_each(spark, documents(spark, rows), "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "3", "4", "None"]


def test_mixed_and_unnamed_languages_stay(spark):
    rng = random.Random(2)
    words = {"a": ["bada", "gaba", "daga"], "e": ["leme", "nele", "mene"], "o": ["toso", "poto", "sopo"]}
    rows = [(i, " ".join(rng.choices(words["aeo"[i % 3]], k=30)), "aeo"[i % 3]) for i in range(90)]
    rows += [(100, " ".join(w for k in "aeo" for w in rng.choices(words[k], k=30)), None), (101, "12 34", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for docs in (table, table.withColumn("lang", F.lit(None).cast("string"))):
        assert sorted(r.doc_id for r in known_languages(spark, docs, "").collect()) == [*range(90), 100]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, epoch string, turn string, shard string, slot string"


def test_stages_take_odd_tables_and_keep_all_columns(spark, scratch):
    rng = random.Random(3)
    text = " ".join(syllables(rng, 30))
    spark.createDataFrame([("q1", text), (None, None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    own = ("mine",) * 4
    rows = [(i, " ".join(syllables(rng, 30)), "xx", "web", i, *own) for i in range(30)]
    rows += [(40, None, None, None, None, *own), (40, None, None, None, None, *own), (41, "", "", "", 0, None, None, None, None),
             (None, "word " * 40, "xx", "web", 1, *own), (42, "before " + text, "xx", "web", 1, *own), rows[3], rows[3]]
    table = spark.createDataFrame(rows, SCHEMA)
    for _, stage in STAGES:
        docs = stage(spark, table, scratch)
        assert docs.columns[:9] == table.columns
        assert {r.epoch for r in docs.where("doc_id < 40").collect()} == {r.slot for r in docs.where("doc_id < 40").collect()} == {"mine"}
        assert stage(spark, table.limit(0), scratch).count() == 0
    assert [r.doc_id for r in table.exceptAll(without_benchmarks(spark, table, scratch)).collect()] == [42]
    assert mixed(spark, table, scratch).exceptAll(table).count() == 0
    dealt = sharded(spark, table, scratch)
    assert dealt.columns[9:] == ["shard_", "slot_"] and dealt.drop("shard_", "slot_").exceptAll(table).count() == 0
    assert dealt.count() == table.count() == dealt.select("shard_", "slot_").distinct().count()
    for name, docs in (("some", table), ("none", table.limit(0))):
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.read.parquet(f"{scratch}/benchmark.parquet").write.parquet(f"{scratch}/{name}/benchmark.parquet")
        assert (run(spark, f"{scratch}/{name}").count() > 0) == (name == "some")
