"""A replicated table kept as the changes that decide its rows.

Each batch appends its own changes, so it writes in proportion to its size.
The table is worked out from them on reading.  Which row a key ends with
depends on the positions of its changes alone, not on the order in which
batches brought them.  Now and then the changes are put together, and those
that can't matter any more are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksense.operators import changes as C
from stocksense.sources.sinks import complete_versions, remove_folder

EVENT_FIELDS = [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
                T.StructField("operation", T.StringType()), T.StructField("reason", T.StringType()),
                T.StructField("applied_at", T.TimestampType()), T.StructField("applied_by", T.StringType())]


class ChangeLog:
    """The changes of one table: folders ``batch=<n>``, and ``until=<n>`` with all up to that batch."""

    def __init__(self, path: str, table: C.TargetTable, columns: list[T.StructField]):
        self.path, self.table = path.rstrip("/"), table
        self.schema = T.StructType([*EVENT_FIELDS, *columns])
        self._own: set[tuple[str, int]] = set()

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/{kind}={version:012d}")
        self._own.add((kind, version))

    def append(self, typed: DataFrame, version: int, clock, user: str) -> None:
        """Add the valid changes of a batch; a retry of the batch replaces them."""
        stamped = typed.filter(F.col("reason").isNull()).withColumns(
            {"applied_at": F.lit(clock).cast("timestamp"), "applied_by": F.lit(user)})
        self._write(stamped, "batch", version)

    def _start(self, spark: SparkSession, before: int | None = None) -> int:
        """The last batch whose changes are put together (in a folder below ``before`` if given), -1 if there is none."""
        return max((v for v in complete_versions(spark, self.path, "until") if before is None or v < before), default=-1)

    def changes(self, spark: SparkSession, start: int | None = None) -> DataFrame:
        """All changes that may still matter."""
        start = self._start(spark) if start is None else start
        paths = [f"{self.path}/batch={v:012d}" for v in complete_versions(spark, self.path, "batch") if v > start]
        paths += [f"{self.path}/until={start:012d}"] if start >= 0 else []
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as its changes leave it."""
        return C.apply_changes(self.changes(spark), self.table, audit=(F.col("applied_at"), F.col("applied_by")))

    def compact(self, spark: SparkSession, version: int) -> None:
        """Put all changes up to the batch ``version`` together.

        What an earlier call has put together is removed, as far as this
        object has written it, so readers that have just begun keep their files.
        """
        done = self._start(spark, before=version)  # a retry replaces the folder of this version and must not read it
        self._write(C.deciding_changes(self.changes(spark, done), self.table), "until", version)
        for kind, number in sorted(self._own):
            if number < done or kind == "batch" and number == done:
                remove_folder(spark, f"{self.path}/{kind}={number:012d}")
                self._own.remove((kind, number))
