"""Reading keyed and snapshot tables.

Tables are Parquet folders or files named after the entity.  Readers select
only the needed columns, so Catalyst prunes the scan to them, and filters
applied downstream are pushed into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    p = os.path.join(data_dir, f"{name}.parquet")
    return p if os.path.exists(p) or "://" in data_dir else os.path.join(data_dir, name)


#: Rows that a task takes from a shuffle of a large table, and most partitions of such a shuffle.  Up to this many, Spark
#: writes rows straight to files; beyond, each task would sort its rows in memory first.
ROWS_A_TASK, MOST_PARTITIONS = 500_000, 200


def partitions_for(table: DataFrame) -> int:
    """Partitions to shuffle a stored table into, so that the memory of a task doesn't grow with the table.

    Left alone, Spark joins partitions by their compressed size, and rows of
    keys and days compress so well that millions end up in one task.  The
    rows are counted in the footers of the files.
    """
    return min(MOST_PARTITIONS, max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_A_TASK)))


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; keep ``columns`` if given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
