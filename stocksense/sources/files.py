"""Fixed-width text deliveries: charset decoding and choice of the latest file.

Spark's text reader keeps each line's raw bytes, so casting the line back to
binary and decoding it in the delivery's charset is lossless.  Choosing the
latest file lists names through the Hadoop file-system API (metadata only)
and reads just the chosen file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CHARSET = "ISO-8859-1"


def read_text_charset(spark: SparkSession, path: str, charset: str = DEFAULT_CHARSET) -> DataFrame:
    """Lines of text files decoded in ``charset``, with their file name.

    Returns ``file_name``, ``value`` (raw bytes) and ``text``.
    """
    raw = spark.read.text(path)
    return raw.select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
        F.col("value").cast("binary").alias("value"),
    ).withColumn("text", F.decode("value", charset))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isFile()] if fs.exists(p) else []


def latest_file(spark: SparkSession, folder: str, pattern: str) -> str:
    """The greatest file name that fully matches ``pattern``; none is an error."""
    names = sorted(n for n in list_names(spark, folder) if re.fullmatch(pattern, n))
    if not names:
        raise FileNotFoundError(f"no file matching {pattern} in {folder}")
    return names[-1]


def read_latest_file(spark: SparkSession, folder: str, pattern: str, charset: str = DEFAULT_CHARSET) -> DataFrame:
    """Lines of the latest file matching ``pattern``, decoded in ``charset``."""
    return read_text_charset(spark, f"{folder.rstrip('/')}/{latest_file(spark, folder, pattern)}", charset)


def read_paired_files(spark: SparkSession, folder: str, pattern_a: str, pattern_b: str,
                      date_pattern: str = r"F([0-9]{6})$", charset: str = DEFAULT_CHARSET) -> tuple[DataFrame, DataFrame]:
    """Latest files of two feeds, only if the dates in their names agree."""
    a, b = latest_file(spark, folder, pattern_a), latest_file(spark, folder, pattern_b)
    da, db = re.search(date_pattern, a), re.search(date_pattern, b)
    if not da or not db or da.group(1) != db.group(1):
        raise ValueError(f"files {a} and {b} are not from the same date")
    base = folder.rstrip("/")
    return read_text_charset(spark, f"{base}/{a}", charset), read_text_charset(spark, f"{base}/{b}", charset)
