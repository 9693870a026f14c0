"""Small document tables for the tests; every text in them is made up."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, anchor string"


def documents(spark: SparkSession, texts: list, parts: int = 3) -> DataFrame:
    """A table of ``(doc_id, text)`` pairs, with further columns whose names an operator may use itself."""
    rows = [(i, t, "en", "web", None if t is None else len(t), "clash", None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def syllables(rng: random.Random, n: int, kinds: int = 40) -> list[str]:
    return [f"{'bdfgk'[k % 5]}{'aeiou'[k // 5 % 5]}{k}" for k in (rng.randrange(kinds) for _ in range(n))]


ODD_TEXTS = [
    None, "", " ", "\n\t ", "a", "É", "one two", "one  two", "!?", "a" * 3000, " ", "the " * 500,
    "Ünïcode wörds hère", "emoji \U0001f600 text",
]
