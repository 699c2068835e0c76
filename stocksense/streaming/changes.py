"""Change stream to replicated keyed tables, their histories and rejects.

Per micro-batch: parse, route and strictly type the messages, append the
valid ones to the change log of their table (see ``change_log``), append
history rows for the tables that keep one, write the rejects with their first
reason, and last record the offsets applied (see ``progress``).  Messages
applied before are left out, so retries, restarts and replays change nothing,
and neither does the way in which messages are cut into batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksense.functions.dates import utc_now
from stocksense.operators import changes as C
from stocksense.sources.sinks import write_batch
from stocksense.streaming.change_log import ChangeLog
from stocksense.streaming.progress import Progress

_SPARK_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType(),
                "tinyint": T.ByteType(), "smallint": T.ShortType(),
                "bigint": T.LongType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
                "array<string>": T.ArrayType(T.StringType())}


def event_columns(table: C.TargetTable) -> list[T.StructField]:
    """The columns of a table's changes."""
    return [T.StructField(c, _SPARK_TYPES[t]) for c, t in C.applied_form(table).columns]


@dataclass
class ChangeStreamJob:
    """Output folder and settings of the change replication stream.

    ``schemas`` and ``targets`` say which tables are replicated (see
    ``operators.changes.defined_tables`` for tables defined in settings).
    """

    root: str
    user: str = "cdc_stream"
    clock: Callable[[], dt.datetime] = utc_now
    schemas: Mapping[str, str] = field(default_factory=lambda: C.TOPIC_SCHEMAS)
    targets: Mapping[str, C.TargetTable] = field(default_factory=lambda: C.TARGETS)
    #: Batches after which the changes of each table are put together.
    compact_every: int = 50
    _tables: dict[str, ChangeLog] = field(default_factory=dict, repr=False)

    def table(self, t: C.TargetTable) -> ChangeLog:
        if t.name not in self._tables:
            self._tables[t.name] = ChangeLog(f"{self.root}/tables/{t.name}", t, event_columns(t))
        return self._tables[t.name]

    def offsets(self) -> Progress:
        return Progress(f"{self.root}/offsets")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = self.offsets().next_version(spark)
        batch = self.offsets().unseen(batch).persist()
        try:
            if batch.isEmpty():
                return
            parsed = C.parse(batch)
            routed = C.route(parsed, self.schemas, self.targets).persist()
            clock = self.clock()
            for table, typed in C.typed_targets(routed, self.targets):
                self.table(table).append(typed, version, clock, self.user)
                if version % self.compact_every == 0:
                    self.table(table).compact(spark, version)
            for table in (t for t in self.targets.values() if t.history):
                write_batch(C.change_history(routed, table), f"{self.root}/history/{table.name}_h", version)
            write_batch(C.change_rejects(C.judge_changes(parsed, self.schemas, self.targets)), f"{self.root}/rejects", version)
            self.offsets().advance(batch, version)
            routed.unpersist()
        finally:
            batch.unpersist()

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
        w = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "5 seconds")
        return w.start()
