"""Run log: the cut-off of an incremental run and joins that report orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def incremental_cutoff(run_log: DataFrame, process: str, overlapping: list[str], margin_seconds: int = 10) -> DataFrame:
    """One row: the instant from which changed rows must be reprocessed.

    With L the process's own last start: the least of L and the write start
    of any listed process that was writing at L (write start <= L < write
    end), minus a safety margin.  Null when the process never ran.
    """
    own = run_log.filter(F.col("id_process") == F.lit(process)).agg(F.max("last_execution_date").alias("L"))
    others = run_log.filter(F.col("id_process").isin(*overlapping)).select("init_write_date", "finish_write_date")
    j = own.join(F.broadcast(others), (F.col("init_write_date") <= F.col("L")) & (F.col("L") < F.col("finish_write_date")),
                 "left")
    cut = j.groupBy("L").agg(F.min("init_write_date").alias("_w"))
    least = F.least(F.col("L"), F.coalesce(F.col("_w"), F.col("L")))
    return cut.select((least - F.make_interval(secs=F.lit(margin_seconds))).alias("cutoff"))


def with_match(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Every left row with what ``right`` knows of its keys, and ``matched``: whether it knows them.

    One join, so matches and misses need no second pass over ``left``.  On
    shared non-key columns the left copy wins.
    """
    keys = list(keys)
    shared = [c for c in right.columns if c in left.columns and c not in keys]
    known = right.drop(*shared).withColumn("matched", F.lit(True))
    return left.join(known, keys, "left").withColumn("matched", F.coalesce("matched", F.lit(False)))


def join_with_orphans(left: DataFrame, right: DataFrame, keys) -> tuple[DataFrame, DataFrame]:
    """Inner join plus the left rows without a match (reported, not dropped silently)."""
    marked = with_match(left, right, keys)
    return marked.filter("matched").drop("matched"), marked.filter("not matched").select(*left.columns)
