"""Mixing sources to target weights, by Pareto order sampling.

A source whose target is r times its size gives every document floor(r) whole
copies. What is left of the target is sampled: every document draws random
odds, which are divided by the odds of its inclusion probability, and documents
are taken in that order until the words fit. Longer documents have a greater
probability. All of it is DataFrame operations; the only window over documents
covers the few that share the bin in which a source's target is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import lookup
from ledgerline.operators.sequence import materialise

#: Bins of the sampling order at each of two levels.
BINS = 256


def word_count(text: str):
    """Number of words of a text column; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]++")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """One row per source: words, and the words that the mix should take from it.

    Sources in order (NULL last) have the weights in turn and share the sum of
    all sizes. A target stops at ``most_copies`` times the source's size; the
    excess is shared by the others. With sources sorted by the level at which
    they fill up, each row's level is that at which the rest would share what
    the fuller ones leave; the greatest is where the sharing ends.
    """
    tilt = F.sum(F.sqrt("size") * F.col("size")) / F.sum("size")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), tilt.alias("mean_root"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    most = F.col("source_size") * float(most_copies)
    by_level = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(most).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy(F.lit(0))
    sources = sources.withColumn("level", (F.sum("source_size").over(whole) - before) / rest)
    target = F.least(most, F.max("level").over(whole) * F.col("weight"))
    return sources.select("source", "source_size", "mean_root", target.alias("target"))


def _reached(sums: DataFrame, table: DataFrame, bin_name: str) -> DataFrame:
    """The bin in which each source's running sum passes what is left, and what is left before it."""
    run = Window.partitionBy("source").orderBy(bin_name)
    sums = lookup(sums, table, ["source"], spread=bin_name).withColumn("_sum", F.sum("words").over(run))
    passed = sums.where(F.col("_sum") > F.col("left")).groupBy("source")
    first = passed.agg(F.min(F.struct(bin_name, (F.col("left") - F.col("_sum") + F.col("words")).alias("left"))).alias("_b"))
    return first.select("source", f"_b.{bin_name}", "_b.left")


def plan_mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``key``, ``size`` in words, the
    source's ``source_size`` and ``target`` in words, and ``copies`` and
    ``taken``, the words that the copies hold. The same input gives the same
    mix. A source's words miss its target by less than its documents' sizes let
    them fit. A NULL or empty text has no words and gets whole copies only; a
    NULL source is a source of its own; rows that repeat a key are taken
    together. An empty table gives an empty result.
    """
    sizes = materialise(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(text).alias("size")), "mix-sizes")
    sources = materialise(source_targets(sizes, weights, most_copies), "mix-sources")

    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = lookup(sizes, sources, ["source"], spread="id").withColumn("whole", F.floor(copies).cast("int"))
    part = copies - F.col("whole")
    chance = F.least(part * F.sqrt("size") / F.col("mean_root"), F.lit(1 - 1e-9))
    draw = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)
    # Random odds over inclusion odds, x, as x / (1 + x), which lies between 0 and 1.
    mine, theirs = draw * (1 - chance), (1 - draw) * chance
    rows = rows.withColumns({"place": F.when(chance > 0, mine / (mine + theirs)).otherwise(1.0), "left": part * F.col("source_size")})
    rows = rows.withColumn("fine", F.least(F.floor(F.col("place") * BINS * BINS), F.lit(BINS * BINS - 1)).cast("int"))
    rows = rows.withColumn("coarse", F.shiftright("fine", 8))
    sampled = materialise(rows.select("id", "source", "size", "source_size", "target", "whole", "left", "place", "fine", "coarse"), "mix-order")

    # Narrow down to the bin where a source's words are reached, twice; only that bin's documents are sorted.
    budget = materialise(sampled.groupBy("source").agg(F.max("left").alias("left")), "mix-budgets")
    sums = sampled.where("size > 0").groupBy("source", "coarse").agg(F.sum("size").alias("words"))
    coarse = materialise(_reached(sums, budget, "coarse"), "mix-bins").withColumnRenamed("coarse", "at_coarse")
    within = lookup(sampled.drop("left").where("size > 0"), coarse, ["source"], spread="id").where("coarse = at_coarse")
    fine = materialise(_reached(within.groupBy("source", "fine").agg(F.sum("size").alias("words")), coarse.drop("at_coarse"), "fine"), "mix-bins")
    fine = fine.withColumnRenamed("fine", "at_fine")
    last = lookup(sampled.drop("left").where("size > 0"), fine, ["source"], spread="id").where("fine = at_fine")
    run = Window.partitionBy("source").orderBy("place", "id")
    over = last.withColumn("_sum", F.sum("size").over(run)).where(F.col("_sum") > F.col("left"))
    cut = over.groupBy("source").agg(F.min(F.struct("place", "id", (F.col("left") - F.col("_sum") + F.col("size")).alias("left"))).alias("cut"))
    cut = materialise(cut.select("source", "cut"), "mix-cuts")

    # One more document, that which fits best, fills what is left.
    chosen = lookup(sampled.drop("left"), cut, ["source"], spread="id")
    before = F.coalesce(F.struct("place", "id") < F.struct("cut.place", "cut.id"), F.lit(True))
    chosen = chosen.withColumn("in_order", (F.col("size") > 0) & (F.col("place") < 1) & before)
    misfit = F.abs(F.col("cut.left") - F.col("size"))
    spare = chosen.where(~F.col("in_order") & (F.col("size") > 0) & (misfit < F.col("cut.left")))
    filler = materialise(spare.groupBy("source").agg(F.min(F.struct(misfit, F.col("id").alias("id"))).alias("_f")).select("source", F.col("_f.id").alias("filler")), "mix-fillers")
    chosen = lookup(chosen, filler, ["source"], spread="id")
    extra = (F.col("in_order") | F.coalesce(F.col("id") == F.col("filler"), F.lit(False))).cast("int")
    chosen = chosen.withColumn("copies", F.least(F.col("whole") + extra, F.lit(most_copies)))
    return chosen.select(F.col("id").alias(key), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
