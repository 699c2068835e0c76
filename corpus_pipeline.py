"""The corpus pipeline: from raw documents to a training mix, in stages that are stored one by one.

Each stage takes a session, the documents that the stage before has kept, and
the folder of tables that the documents come from.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksense.llm import contamination, mixing, pseudonyms, quality, simhash
from stocksense.llm.common import documents, stored
from stocksense.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    weights = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    rows = docs.select("text", F.struct(*docs.columns).alias("doc"))
    return quality.score_quality(rows, weights).where("score >= 0.3").select("doc.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def hide_persons(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; the key comes from PSEUDONYM_KEY, or is a new one for each run."""
    return pseudonyms.pseudonymise(docs, os.environ.get("PSEUDONYM_KEY") or secrets.token_hex())


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources come near their target weights."""
    taken = mixing.mix_sources(docs).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("doc.*")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near duplicates", keep_one_copy),
    ("decontamination", keep_clean),
    ("personal data", hide_persons),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables, storing what each one keeps."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
