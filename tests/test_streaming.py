"""Streams give the same tables as the batch queries, across batches and a restart."""

import datetime as dt
import json
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from stocksense.operators import changes as C
from stocksense.streaming.changes import ChangeStreamJob
from tests.oracle import norm


def split_messages(src: str, dest: str, parts: int):
    """Write the message table as ``parts`` files, each an offset range of every partition."""
    t = pq.read_table(src).to_pandas()
    t["_rank"] = t.groupby(["topic", "partition"])["offset"].rank(method="first", pct=True)
    files = []
    for k in range(parts):
        lo, hi = k / parts, (k + 1) / parts
        chunk = t[(t["_rank"] > lo) & (t["_rank"] <= hi)].drop(columns="_rank")
        path = os.path.join(dest, f"part-{k:03d}.parquet")
        files.append((path, chunk))
    return files


def land(files, upto, landed):
    import pyarrow as pa

    for path, chunk in files[landed:upto]:
        pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), path)
    return upto


def rows(df, cols):
    return sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def reversed_batches(spark, path, parts=3):
    """Message batches of which each has lower offsets than the one before."""
    messages = spark.read.parquet(path)
    cuts = messages.approxQuantile("offset", [k / parts for k in range(1, parts)], 0.0)
    for low, high in reversed(list(zip([-1, *cuts], [*cuts, float("inf")]))):
        yield messages.filter((F.col("offset") > low) & (F.col("offset") <= high))


def test_any_cut_into_batches_gives_the_same_tables(spark, scratch):
    """Keys whose messages are spread over partitions, cut at random, read in any order and now and then put together."""
    draw = random.Random(8)
    columns = dict(MEINS="EA", MTART="A", BRGEW=1, NTGEW=1, STK_UNITS=1, XCHPF=True, LAEDA=None)
    messages = []
    for k in range(240):
        data = {"MATNR": f"m{draw.randint(0, 12)}", **columns, "STK_UNITS": k, "/BIC/ZSEASON": None}
        value = json.dumps({"table": "MARA", "event": draw.choice("iuxd"), "data": data})
        messages.append(("erp.masterdata", k % 3, k, dt.datetime(2026, 3, 1) + dt.timedelta(minutes=draw.randint(0, 99)), None, value))
    schema = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
    want = C.apply_changes(C.type_payload(C.route(C.parse(spark.createDataFrame(messages, schema))), C.MARA), C.MARA)
    expected = rows(want, want.columns)
    assert 3 < len(expected) < 13
    for turn in range(2):
        job = ChangeStreamJob(os.path.join(scratch, f"cdc{turn}"), targets={C.MARA.name: C.MARA}, compact_every=2)
        draw.shuffle(messages)
        cuts = [0, *sorted(draw.sample(range(1, 240), 4)), 240]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            job.process_batch(spark.createDataFrame(messages[max(0, a - 5) : b], schema), k)  # some are delivered again
        assert rows(job.table(C.MARA).read(spark), want.columns) == expected
    kept = sorted(os.listdir(job.table(C.MARA).path))
    assert kept == ["batch=000000000003", "batch=000000000004", "batch=000000000005", "until=000000000002", "until=000000000004"]
    # The changes put together are few, and a batch's folder holds that batch alone.
    assert spark.read.parquet(f"{job.table(C.MARA).path}/batch=000000000005").count() <= cuts[-1] - cuts[-2]


def test_updates_keep_the_insert_audit(spark, scratch):
    data = dict(MATNR="1", WERKS="P001", MMSTA="Z2", MAABC=None, EISBE=1.0, PLIFZ=1, XCHAR=False)
    clock = iter(dt.datetime(2026, 3, day) for day in (1, 2, 3))
    job = ChangeStreamJob(os.path.join(scratch, "cdc"), targets={C.MARC.name: C.MARC}, clock=lambda: next(clock))
    schema = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
    for k, event in enumerate("ixu"):
        value = json.dumps({"table": "MARC", "event": event, "data": {**data, "PLIFZ": k}})
        job.process_batch(spark.createDataFrame([("erp.assortment", 0, k, dt.datetime(2026, 1, 1), None, value)], schema), k)
        row = job.table(C.MARC).read(spark).first()
        first = 1 if event != "u" else 3
        assert (row.plifz, row.ts_insert_dlk.day, row.ts_update_dlk.day) == (k, first, k + 1)
