"""Shared settings of the registered queries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from stocksense.config import AtpParams
from stocksense.session import use_utc
from stocksense.sources.tables import read_table

# Business run day N of the registered queries and the default horizon D.
RUN_DAY = dt.date(2026, 3, 16)
HORIZON = 14
LONG_HORIZON = 100

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def params(days: int = HORIZON, run_day: dt.date = RUN_DAY) -> AtpParams:
    return AtpParams(run_day=run_day, days_to_project=days)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables of ``data_dir`` with a UTC session zone."""
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def sql_text(name: str) -> str:
    """Reference SQL of a query, written for DuckDB over the same tables."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
