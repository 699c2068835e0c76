"""Mixing sources to target weights by systematic sampling.

A source's documents stand in line from short to long.  Each adds its expected
number of copies to a running sum that starts at a random offset, and is taken
once for each whole number that the sum passes.  So every document gets its
expected number of copies rounded up or down, and lengths are drawn evenly.
Line and running sum are cut into blocks by length and a hash of the id; the
blocks' totals are summed first, so no source is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksense.llm.common import stored

#: Blocks for each class of lengths within a source.
BLOCKS = 256


def count_words(text: str = "text") -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``size``.

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes by weight.  None gets more than ``most`` times its
    size; what is left over goes to the others by weight.  This works on one
    row per source, not on documents.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((turn - 1) % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("cap", F.col("size") * F.lit(float(most)))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / F.sum("weight").over(after))
    # Once a source can hold its share, so can all after it: the first such share is the greatest.
    held = F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))).over(everything)
    return level.withColumn("target", F.least("cap", held * F.col("weight"))).drop("weight", "cap", "level")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 7, keep: Sequence[str] | None = None) -> DataFrame:
    """How often each document of ``docs`` is taken.

    Returns ``doc`` (a struct of the columns in ``keep``, all by default),
    ``size`` (its words), ``source_size``, ``target`` (the words that its
    source should give) and ``copies``.  Reruns agree.  A null source is one
    of its own and null texts have no words; sources without any words are not
    taken.  Repeated rows are sampled one by one.
    """
    size = count_words()
    order = F.xxhash64("doc_id")
    rows = docs.select(
        F.struct(*(keep or docs.columns)).alias("doc"),
        F.col("source"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("origin"),
        size.alias("size"),
        order.alias("draw"),
    ).withColumns({"class": F.floor(8 * F.log2(F.col("size") + 1)).cast("int"), "part": F.pmod("draw", F.lit(BLOCKS)).cast("int")})
    block = ["origin", "class", "part"]
    blocks = stored(rows.groupBy("source", *block).agg(F.count("*").alias("n"), F.sum("size").alias("size")))
    targets = source_targets(blocks.groupBy("source", "origin").agg(F.sum("size").alias("size")), weights, most)
    line = Window.partitionBy("origin").orderBy("class", "part")
    ahead = blocks.select(*block, (F.sum("n").over(line) - F.col("n")).alias("ahead"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    shares = targets.select(
        "origin", F.col("size").alias("source_size"), "target", offset.alias("offset"),
        F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0).alias("expected"),
    )
    ahead = ahead.join(shares, "origin")
    placed = rows.drop("source").withColumn("place", F.row_number().over(Window.partitionBy(*block).orderBy("size", "draw")))
    passed = lambda k: F.floor(F.col("offset") + F.col("expected") * k)
    last = F.col("ahead") + F.col("place")
    return placed.join(ahead, block).select("doc", "size", "source_size", "target", (passed(last) - passed(last - 1)).alias("copies"))
