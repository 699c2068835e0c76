"""Shared steps of the text operators: reading documents, shared scratch space and hash-based splits."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksense.session import shared_folder
from stocksense.sources.tables import read_table

WHITE_SPACE = re.compile(rb"[ \t-\r]")


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table of a folder, cut to ``columns`` if any are given."""
    return read_table(spark, data_dir, "documents", columns or None)


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder in the shared one that doesn't exist yet."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared folder, without its lineage."""
    spark = df.sparkSession
    path = new_folder(spark, "table")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def crc_remainder(doc_id: Column, parts: int) -> Column:
    """Remainder of the id's CRC-32 (of its decimal text), which splits documents into ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def word_lists(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words between ASCII white space in order, in lists that cover about ``size`` bytes each."""
    at = 0
    while at < len(text):
        gap = WHITE_SPACE.search(text, at + size)
        end = gap.start() if gap else len(text)
        yield text[at:end].split()
        at = end
