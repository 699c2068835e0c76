"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Hand the rows through a one-element generator.

    Filters applied later (``reason IS NULL``, ``NOT malformed``) then stay
    above this point instead of being pushed down and re-inlined into the
    expressions that parse a document, which would parse it once per use.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
