"""Mixing sources by temperature within a token budget.

A source's share of all tokens is raised to an exponent and normalised: 0 gives equal
weights, 1 natural ones, and more than 1 favours large sources.  The exponent is
bisected to meet a target entropy or, without one, to give the flattest mixture that
keeps a limit on how often any source repeats.

The weights are realised as permutations.  Hashes place the documents of a
source in a fixed number of blocks; a source that is due 2.3 times is drawn twice
whole, and a third time up to the block, and in it the document, at which its
budget ends.  That document is left out, which keeps a strict budget, or drawn with a
probability equal to the part of it that is due, which keeps the weights of sources
of few documents on average.  Everything is a DataFrame expression, no step needs the documents
of a source in one place, and the only window over documents sees one block of
each source.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BITS = 12
STEPS = 15
ROUNDS = 7
MOST_EXPONENT = 1e5
BROADCAST_SOURCES = 10_000


def _measures(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float, float]]:
    """For each exponent the entropy, the sum that normalises its weights, and the most that a source repeats at budget 1."""
    power = F.pow("relative", "exponent")
    # The exponents are data, not part of the expressions, so all rounds run the same compiled code.
    tested = shares.withColumn("exponent", F.explode(F.lit(exponents))).groupBy("exponent").agg(
        F.sum(power).alias("total"), F.sum(power * F.log("relative")).alias("logs"), F.max(power / F.col("share")).alias("most"),
    )
    found = {r.exponent: (log(r.total) - r.exponent * r.logs / r.total, r.total, r.most / r.total) for r in tested.collect()}
    return [found[a] for a in exponents]


def _exponent(shares: DataFrame, budget: float, most_repeats: float | None, entropy: float | None) -> tuple[float, float]:
    """The exponent that meets the target, and the sum that normalises its weights.

    Each round tests fifteen exponents in one aggregate, which is four halvings.
    """
    sources, least = shares.agg(F.count("*"), F.min("relative")).first()
    if not sources:
        return 1.0, 1.0
    within = lambda m: most_repeats is None or budget * m[2] <= most_repeats * (1 + 1e-9)
    # No exponent changes the weights of equal sources.
    meets = within if entropy is None or least == 1 else lambda m: m[0] <= entropy * log(sources) + 1e-9
    low, high = 0.0, 1.0
    while not meets(_measures(shares, [high])[0]):
        if high > MOST_EXPONENT:
            raise ValueError(f"no exponent gives these sources {entropy} of the entropy of equal weights")
        low, high = high, high * 4
    for _ in range(ROUNDS):
        tested = [low + (high - low) * k / (STEPS + 1) for k in range(STEPS + 1)]
        met = next((k for k, m in enumerate(_measures(shares, tested)) if meets(m)), STEPS + 1)
        low, high = tested[max(met - 1, 0)], [*tested, high][met]
        if high == low:
            break
    found = _measures(shares, [high])[0]
    if not within(found):
        raise ValueError(f"this target repeats a source {budget * found[2]:.1f} times, more than {most_repeats}")
    return high, found[1]


def mix_sources(
    documents: DataFrame, budget: float = 1.0, most_repeats: float | None = 4.0, entropy: float | None = None, seed: int = 0,
    on_average: bool = False, keep_sources: bool = False,
) -> DataFrame:
    """One row for each time a document is drawn: its columns, ``epoch`` (from 0) and ``turn``.

    ``budget`` is the number of tokens to draw as a multiple of all tokens and
    must not exceed ``most_repeats``, which may be None for no limit; ``entropy`` is the
    target as a share of the entropy of equal weights.  A target that no exponent meets, or only one that
    repeats a source too often, is an error; equal sources keep equal weights.  The budget is not exceeded, for which each source gives up part of
    a document; with ``on_average`` that is rounded up or down by chance, so no source
    loses weight on average.  With ``keep_sources`` each source is drawn from at least once, however
    little of it is due.  Tokens are words between white space.  ``turn``, from 0 to 1,
    orders the draws so that every stretch of them holds the sources at their
    weights.  A null source is a source.  Texts without words (or null) cost
    nothing and are drawn with the block they are in; a source of such texts
    alone is drawn once.  Rows that repeat id and text are drawn one by one.
    Columns already named ``epoch`` or ``turn`` are replaced.
    """
    if most_repeats is not None and budget > most_repeats:
        raise ValueError("a budget beyond most_repeats times all tokens cannot be drawn")
    columns = [c for c in documents.columns if c not in ("epoch", "turn")]
    placed = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col("source").alias("from"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("place"),
    ).withColumn("block", F.shiftrightunsigned("place", 64 - BLOCK_BITS).cast("int"))

    blocks = placed.groupBy("from", "block").agg(F.sum("tokens").alias("tokens")).checkpoint()
    totals = blocks.groupBy("from").agg(F.sum("tokens").alias("total"))
    everything = totals.agg(F.sum("total")).first()[0] or 0
    largest = totals.agg(F.max("total")).first()[0] or 1
    shares = totals.where("total > 0").select(
        (F.col("total") / F.lit(float(everything or 1))).alias("share"), (F.col("total") / F.lit(float(largest))).alias("relative"),
    )
    exponent, norm = _exponent(shares, budget, most_repeats, entropy)

    due = budget * F.pow(F.col("total") / F.lit(float(largest)), F.lit(exponent)) / norm / (F.col("total") / F.lit(float(everything or 1)))
    if most_repeats is not None:
        due = F.least(due, F.lit(float(most_repeats)))
    due = F.when(F.col("total") > 0, due).otherwise(1.0)
    # Rounding may leave a source a hair below a whole number of draws.
    due = F.when(F.abs(due - F.round(due)) < 1e-6, F.round(due)).otherwise(due)
    goals = totals.withColumn("repeats", due).withColumn("whole", F.floor("repeats").cast("int")).withColumn(
        "rest", (F.col("repeats") - F.col("whole")) * F.col("total"),
    )
    before = F.coalesce(
        F.sum("tokens").over(Window.partitionBy("from").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    ends = (
        blocks.withColumn("before", before).join(goals.select(F.col("from").alias("of"), "rest"), F.expr("from <=> of"))
        .where("before <= rest").groupBy("of")
        .agg(F.max("block").alias("last"), F.max_by(F.col("rest") - F.col("before"), "block").alias("left"))
    )
    plan = goals.join(ends, F.expr("from <=> of")).select("of", "repeats", "whole", "rest", "last", "left").checkpoint()
    sized = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    drawn = placed.join(sized, F.expr("from <=> of"))

    turn = lambda epoch: F.least(
        (epoch + F.pmod(F.xxhash64("place", epoch), F.lit(1 << 52)) / F.lit(float(1 << 52))) / F.greatest("repeats", epoch + 1), F.lit(1.0)
    )
    whole = drawn.where("whole > 0").withColumn("epoch", F.explode(F.expr("sequence(0, whole - 1)")))
    part = drawn.where("rest > 0 and block < last").withColumn("epoch", F.col("whole"))
    running = F.sum("tokens").over(Window.partitionBy("from").orderBy("place", "row.doc_id").rowsBetween(Window.unboundedPreceding, 0))
    chance = F.pmod(F.xxhash64("place", F.lit(-1)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    due_part = F.col("left") - (F.col("running") - F.col("tokens"))
    # The end of the budget falls into the first document with words, so nothing else of the source is drawn.
    only = F.expr("whole = 0 and left = rest and tokens > 0 and running = tokens")
    edge = drawn.where("rest > 0 and block = last").withColumn("running", running).where(
        (F.col("running") <= F.col("left")) | (F.lit(on_average) & (due_part > chance * F.col("tokens"))) | (F.lit(keep_sources) & only)
    )
    edge = edge.withColumn("epoch", F.col("whole"))
    draws = whole.select("row", "place", "repeats", "epoch")
    for more in (part, edge):
        draws = draws.union(more.select("row", "place", "repeats", "epoch"))
    return draws.select("row.*", "epoch", turn(F.col("epoch")).alias("turn"))


def mixed_sources(spark: SparkSession, source: str) -> DataFrame:
    """The draws of a training run as long as the corpus, its sources mixed to 0.95 of the largest entropy."""
    listed = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(listed, most_repeats=None, entropy=0.95, on_average=True).select("doc_id", "source", "epoch", "turn")
