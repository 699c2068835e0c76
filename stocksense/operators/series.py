"""Daily series per article and store, held as arrays.

A series is aggregated in long form (key, day offset, value), where Spark
combines rows map-side, and is then folded into one bounded array per key:
at most one entry per offset of the horizon, whatever the input volume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ["matnr", "werks"]


def long_to_array(df: DataFrame, keys, offset_col: str, value_col: str, first: int, last: int,
                  fill: float | None = 0.0, out: str = "series") -> DataFrame:
    """One row per key with ``out`` = values for offsets ``first..last``.

    ``df`` must hold at most one row per (key, offset).  Missing offsets take
    ``fill`` (null when ``fill`` is None).
    """
    entries = F.map_from_entries(F.collect_list(F.struct(F.col(offset_col).cast("int"), F.col(value_col).cast("double"))))
    idx = F.sequence(F.lit(first), F.lit(last))
    value = F.try_element_at if fill is None else lambda m, i: F.coalesce(F.try_element_at(m, i), F.lit(float(fill)))
    series = evaluated_once(entries, lambda m: F.transform(idx, lambda i: value(m, i)))
    return df.groupBy(*keys).agg(series.alias(out))


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row.

    Spark moves the expression behind a column to where it is used; inside a
    lambda it would be computed again for each element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def array_to_long(df: DataFrame, keys, array_col: str, first: int, value_name: str,
                  offset_name: str = "day_offset", extra=()) -> DataFrame:
    """Explode an array series back to (key, offset, value) rows.

    The plain ``posexplode`` would make Spark filter out empty arrays first,
    and compute the whole series a second time for that.
    """
    rows = df.select(*keys, *extra, F.posexplode_outer(array_col).alias("_pos", value_name)).filter(F.col("_pos").isNotNull())
    return rows.select(
        *keys, (F.col("_pos") + F.lit(first)).cast("int").alias(offset_name), *extra, value_name
    )


def elem(arr: Column, k) -> Column:
    """0-based element ``k`` of an array (null past its end)."""
    kk = F.lit(k) if isinstance(k, int) else k
    return F.try_element_at(arr, kk + F.lit(1))
