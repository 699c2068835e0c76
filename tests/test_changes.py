"""Change replication: parsing, strict typing and ordered application.

The fold over each key's events is checked against a plain sequential
model on random event sequences.  Messages here are made up for the test.
"""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from stocksense.operators import changes as C

MSG_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
T0 = dt.datetime(2026, 3, 1)


def messages(spark, values, topic="erp.assortment", partition=0):
    rows = [(topic, partition, i, T0 + dt.timedelta(minutes=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MSG_SCHEMA)


def marc(event, matnr="M1", werks="W1", **over):
    data = {"MATNR": matnr, "WERKS": werks, "MMSTA": "Z2", "MAABC": "A", "EISBE": 1.5, "PLIFZ": 3, "XCHAR": True}
    data.update(over)
    return json.dumps({"table": "MARC", "event": event, "data": data})


def test_parse_reasons(spark):
    vals = ['{"table":"MARC"', '{}', '{"table":"MARC","data":{}}', '{"table":"MARC","event":"q","data":{}}',
            '{"table":"MARC","event":"U","data":[1]}', '{"table":5,"event":"u","data":{}}',
            '{"table":"MARC","event":null,"data":{}}', '{"a":1,"a":2}', '{"table":"MARC","event":"X","data":{"A":1}}']
    out = [r.reason for r in C.parse(messages(spark, vals)).orderBy("offset").collect()]
    assert out == ["not_json", "no_table", "no_event", "bad_event", "no_data", "no_table", "no_event", "not_json", None]


def test_routing_and_key_normalisation(spark):
    vals = [json.dumps({"table": "mara", "event": "u", "data": {"MATNR": "1", "MEINS": "EA", "MTART": "Z", "BRGEW": 1,
                                                              "NTGEW": 2.5, "STK_UNITS": 7, "XCHPF": False,
                                                              "LAEDA": "2026-03-02", "/BIC/ZSEASON": "AW"}}),
            json.dumps({"table": "T001W", "event": "u", "data": {"WERKS": "T1"}})]
    routed = C.route(C.parse(messages(spark, vals, topic="erp.masterdata")))
    got = {r.offset: (r.target, r.reason) for r in routed.collect()}
    assert got == {0: ("mdata.mara", None), 1: (None, "unknown_table")}
    typed = C.type_payload(routed.filter(F.col("target") == "mdata.mara"), C.MARA).first()
    assert typed.reason is None and typed.bic_zseason == "AW" and typed.brgew == 1.0
    assert typed.laeda == dt.datetime(2026, 3, 1, 23, 0)


@pytest.mark.parametrize("over,op,reason", [
    ({"EISBE": "2.01"}, "u", "bad_type"),
    ({"MMSTA": 1001}, "u", "bad_type"),
    ({"PLIFZ": 3.5}, "u", "bad_type"),
    ({"PLIFZ": 30000000000}, "u", "bad_type"),
    ({"MATNR": None}, "u", "null_key"),
    ({"MMSTA": None}, "u", None),
    ({"EISBE": 2}, "u", None),
    ({"XCHAR": "true"}, "x", "bad_type"),
    ({"XCHAR": "true"}, "d", None),
])
def test_strict_typing(spark, over, op, reason):
    routed = C.route(C.parse(messages(spark, [marc(op, **over)])))
    assert C.type_payload(routed, C.MARC).first().reason == reason


def test_missing_columns(spark):
    full = json.loads(marc("u"))
    del full["data"]["MAABC"]
    key_only = {"table": "MARC", "event": "d", "data": {"MATNR": "M1", "WERKS": "W1"}}
    no_key = {"table": "MARC", "event": "d", "data": {"MATNR": "M1"}}
    routed = C.route(C.parse(messages(spark, [json.dumps(full), json.dumps(key_only), json.dumps(no_key)])))
    got = [r.reason for r in C.type_payload(routed, C.MARC).orderBy("offset").collect()]
    assert got == ["missing_column", None, "missing_column"]


def test_change_timestamps(spark):
    vals = ['{"table":"EKPO","event":"u","data":{"AEDAT":1772413597834}}',
            '{"table":"EKPO","event":"u","data":{"aedat":"2026-03-02 01:44:52"}}',
            '{"table":"EKPO","event":"u","data":{"AEDAT":"2026-02-30"}}',
            '{"table":"EKPO","event":"u","data":{"AEDAT":null}}',
            '{"table":"EKPO","event":"u","data":{"AEDAT":"02/03/2026"}}']
    out = [(r.ts, r.ok) for r in C.change_timestamps(C.parse(messages(spark, vals))).orderBy("offset").collect()]
    assert out[0] == (dt.datetime(2026, 3, 2, 1, 6, 37, 834000), True)
    assert out[1] == (dt.datetime(2026, 3, 2, 0, 44, 52), True)
    assert out[2:] == [(None, False), (None, True), (None, False)]


def sequential_model(events):
    """Plain replay of the events in order."""
    table = {}
    for op, key, vals, ts in events:
        if op == "i" and key not in table:
            table[key] = (vals, ts)
        elif op == "u":
            table[key] = (vals, ts)
        elif op == "x" and key in table:
            table[key] = (vals, ts)
        elif op == "d":
            table.pop(key, None)
    return table


@pytest.mark.parametrize("seed", range(4))
def test_apply_matches_sequential_replay(spark, seed):
    rnd = random.Random(seed)
    events, values = [], []
    for i in range(120):
        op = rnd.choice("iuxdiuxx")
        key = rnd.choice(["M1", "M2", "M3", "M4"])
        maabc = f"v{i}"
        events.append((op, key, maabc, T0 + dt.timedelta(minutes=i)))
        values.append(marc(op.upper() if rnd.random() < 0.3 else op, matnr=key, MAABC=maabc))
    # The same message delivered twice is applied twice.
    events.append(events[5])
    values.append(values[5])
    events[-1] = (events[5][0], events[5][1], events[5][2], T0 + dt.timedelta(minutes=120))
    routed = C.route(C.parse(messages(spark, values)))
    final = C.apply_changes(C.type_payload(routed, C.MARC), C.MARC)
    got = {r.matnr: (r.maabc, r.date_write_event) for r in final.collect()}
    want = {k: v for k, v in sequential_model(events).items()}
    assert got == want


def test_apply_on_stored_table(spark):
    current = spark.createDataFrame([("M1", "W1", "Z1", "B", 1.0, 1, False, T0)],
                                    "matnr string, werks string, mmsta string, maabc string, eisbe double, plifz int, "
                                    "xchar boolean, date_write_event timestamp")
    routed = C.route(C.parse(messages(spark, [marc("i", MAABC="ignored"), marc("x", MAABC="upd"), marc("i", matnr="M9")])))
    out = {r.matnr: r.maabc for r in C.apply_changes(C.type_payload(routed, C.MARC), C.MARC, current).collect()}
    assert out == {"M1": "upd", "M9": "A"}


def test_history_and_wide_split(spark):
    mara = {"MATNR": "1", "MEINS": "EA", "MTART": "Z", "BRGEW": 1, "NTGEW": 2.5, "STK_UNITS": 7, "XCHPF": False,
            "LAEDA": 1772413597834, "/BIC/ZSEASON": "AW"}
    wide = {"MATNR": "W"}
    wide.update({f"A{i:03d}": f"v{i}" for i in range(1, 311)})
    narrow = {"MATNR": "N"}
    narrow.update({f"A{i:03d}": f"n{i}" for i in range(1, 151)})
    vals = [json.dumps({"table": "MARA", "event": "x", "data": mara}),
            json.dumps({"table": "MARA", "event": "d", "data": {"MATNR": "1"}}),
            json.dumps({"table": "ZART_ATTR", "event": "u", "data": wide}),
            json.dumps({"table": "ZART_ATTR", "event": "u", "data": narrow})]
    routed = C.route(C.parse(messages(spark, vals, topic="erp.masterdata")))
    hist = C.change_history(routed, C.MARA).collect()
    assert [(h.event, h.uuid) for h in hist] == [("update", "erp.masterdata-0:0_1772323200000")]
    halves = {(r.half, r.matnr): r.attrs for r in C.wide_halves(routed).collect()}
    assert set(halves) == {(1, "W"), (2, "W"), (1, "N")}
    assert halves[(2, "W")][0] == "v151" and len(halves[(2, "W")]) == 160
    assert halves[(1, "N")][-1] == "n150"


def test_out_of_range_timestamp_is_not_ok_and_long_keys_stay_whole(spark):
    value = F.parse_json(F.col("v"))
    ts, ok = C.change_timestamp(value)
    rows = spark.createDataFrame([("9223372036854775807",), ("1000",)], "v string").select(ok.alias("ok"), ts.alias("ts")).collect()
    assert [r.ok for r in rows] == [False, True] and rows[0].ts is None
    long = "/B/" + "C" * (1 << 20)
    assert spark.createDataFrame([(long,)], "k string").select(F.length(C.normalize_key(F.col("k")))).first()[0] == len(long) - 1


@pytest.mark.parametrize("size", [7, 100_000])
def test_changes_without_effect_match_sequential_replay(spark, monkeypatch, size):
    monkeypatch.setattr(C, "OFFSET_RANGE", size)
    rnd = random.Random(11)
    events = [(rnd.choice("iuxdxx"), rnd.choice(["M1", "M2", "M3"])) for _ in range(150)]
    there, want = set(), {}
    for i, (op, key) in enumerate(events):
        if op == "i" and key in there:
            want[i] = "already_present"
        if op in "xd" and key not in there:
            want[i] = "not_found"
        if op in "iu":
            there.add(key)
        if op == "d":
            there.discard(key)
    routed = C.route(C.parse(messages(spark, [marc(op, matnr=key) for op, key in events])))
    found = C.without_effect(C.type_payload(routed, C.MARC), C.MARC).collect()
    assert {r.offset: r.reason for r in found} == want and len(found) == len(want)


def test_versions_equal_a_replay(spark, monkeypatch):
    monkeypatch.setattr(C, "OFFSET_RANGE", 7)  # each key's changes lie in many ranges
    draw, start = random.Random(4), dt.datetime(2026, 3, 1)
    columns = dict(MEINS="EA", MTART=None, NTGEW=1, XCHPF=True, LAEDA=None, STK_UNITS=1)
    messages = []
    for k in range(300):
        article = draw.randint(0, 9)
        data = {"MATNR": f"m{article}", **columns, "BRGEW": draw.choice([1, 2, None]), "/BIC/ZSEASON": None}
        value = json.dumps({"table": "MARA", "event": draw.choice("iuuxxd"), "data": data})
        messages.append(("erp.masterdata", article % 2, k, start + dt.timedelta(minutes=draw.randint(0, 500)), value))
    events = spark.createDataFrame(messages, "topic string, partition int, offset long, timestamp timestamp, value string")
    typed = C.type_payload(C.route(C.parse(events)), C.MARA)
    expected, live, count = [], {}, {}
    for r in sorted(typed.collect(), key=lambda r: r.offset):
        old, op = live.get(r.matnr), r.operation
        if op == "upsert" or (op == "insert") != (old is not None):
            if op != "delete" and old and old[3] == r.brgew:
                continue
            if old:
                expected.append((*old, r.timestamp))
                del live[r.matnr]
            if op != "delete":
                count[r.matnr] = count.get(r.matnr, 0) + 1
                live[r.matnr] = (r.matnr, count[r.matnr], r.timestamp, r.brgew)
    expected += [(*row, None) for row in live.values()]
    found = [(r.matnr, r.version, r.valid_from, r.brgew, r.valid_to) for r in C.versions(typed, C.MARA).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr) and len(expected) > 60
    last = {(r[0], r[3]) for r in found if r[4] is None}
    assert last == {(r.matnr, r.brgew) for r in C.apply_changes(typed, C.MARA).collect()}


@pytest.mark.parametrize("size", [7, 100_000])
def test_values_as_of_a_moment_equal_a_replay_of_what_was_sent_by_then(spark, monkeypatch, size):
    monkeypatch.setattr(C, "OFFSET_RANGE", size)
    draw = random.Random(size)
    columns = dict(MTART=None, NTGEW=1, XCHPF=True, LAEDA=None, STK_UNITS=1)
    messages = []
    for k in range(400):  # sent in an order of their own, over a year, often at the same time
        data = {"MATNR": f"m{draw.randint(0, 6)}", **columns, "MEINS": f"v{k}", "BRGEW": draw.choice([k, None]), "/BIC/ZSEASON": None}
        value = json.dumps({"table": "MARA", "event": draw.choice("iiiuxxdd"), "data": data})
        messages.append(("erp.masterdata", k % 2, k // 2, T0 + dt.timedelta(days=draw.randint(0, 365)), value))
    events = spark.createDataFrame(messages, "topic string, partition int, offset long, timestamp timestamp, value string")
    typed = C.type_payload(C.route(C.parse(events)), C.MARA).cache()
    asked = [(i, draw.choice([None, "m99", *[f"m{a}" for a in range(7)] * 3]), T0 + dt.timedelta(days=draw.randint(-5, 400))) for i in range(300)]
    names = {"insert": "i", "upsert": "u", "update": "x", "delete": "d"}
    log = sorted(typed.collect(), key=lambda r: (r.partition, r.offset))
    want = {}
    for i, article, moment in asked:
        sent = [(names[r.operation], r.matnr, (r.meins, r.brgew), None) for r in log if r.timestamp <= moment]
        want[i] = sequential_model(sent).get(article, ((None, None), None))[0]
    rows = spark.createDataFrame(asked, "id int, matnr string, at timestamp")
    found = C.values_as_of(rows, "at", typed, C.MARA, ["meins", "brgew"]).collect()
    assert {r.id: (r.meins, r.brgew) for r in found} == want and len(found) == len(asked)
    assert 50 < sum(v[0] is not None for v in want.values()) < 290
