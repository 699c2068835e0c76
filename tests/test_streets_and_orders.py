"""Fixed-width street files and order-message parsing on made-up lines."""

import os
import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocksense.plans import reservations as RQ
from stocksense.functions.dates import parse_order_timestamp
from stocksense.operators import orders as O
from stocksense.operators import streets as S


def types_line(street_code="12345", name="MAYOR", position="0"):
    line = "01" + "001" + "12345" + "A" + "  " + "20250701" + " " + street_code + "CALLE" + position + name.ljust(50)
    return (line + " " * 108)[:108]


def test_pattern_builder():
    assert S.FixedWidthLayout(5, ((1, 2),), (4,), ()).pattern() == "(?s)^[0-9]{2}. .$"


def test_street_types_parse_and_bad_line(spark):
    good = [("VIAS-NAL.F260101", i, types_line(name="ÑANDÚ").encode("latin-1")) for i in range(2)]
    df = spark.createDataFrame(good, "file_name string, line_no bigint, value binary")
    rows = S.parse_fixed_width(df, S.STREET_TYPES).collect()
    assert rows[0].street_name == "ÑANDÚ" and rows[0].street_code == 12345 and rows[0].street_type_position == 0
    assert rows[0].ine_modification_date == dt.datetime(2025, 6, 30, 22, 0)
    bad = good + [("VIAS-NAL.F260101", 9, b"0100112345A")]
    with pytest.raises(Exception):
        S.parse_fixed_width(spark.createDataFrame(bad, "file_name string, line_no bigint, value binary"),
                            S.STREET_TYPES).collect()


def test_latest_files_need_both_kinds(spark):
    rows = [("TRAM-NAL.F250701", 1, b"x"), ("TRAM-NAL.F260101", 2, b"x"), ("TRAM-NAL.F260101.tmp", 3, b"x")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value binary")
    with pytest.raises(Exception):
        S.latest_street_files(df).collect()
    df2 = df.unionByName(spark.createDataFrame([("VIAS-NAL.F250701", 4, b"x")], df.schema))
    got = {r.kind: (r.file_name, r.dates_agree) for r in S.latest_street_files(df2).collect()}
    assert got == {"stretches": ("TRAM-NAL.F260101", False), "types": ("VIAS-NAL.F250701", False)}


@pytest.mark.parametrize("text,expected", [
    ("2020-03-14T08:00:00.000+02:00", dt.datetime(2020, 3, 14, 7, 0)),
    ("2026-03-05 03:49:24.803+01:00", dt.datetime(2026, 3, 5, 2, 49, 24)),
    ("2026-07-05T10:00:00.000Z", dt.datetime(2026, 7, 5, 8, 0)),
    ("2026-03-05T03:49:24+01:00", None),
    ("2026-03-05T03:49:24.803", None),
    ("05/03/2026 03:49", None),
    ("2026-02-30T03:49:24.803+01:00", None),
    (None, None),
])
def test_order_timestamps(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_order_timestamp(F.col("t"), "Europe/Madrid").alias("x")).first().x == expected


def test_items_match_groups_of_their_own_message(spark):
    # Two versions of one order, made up for the test: groups never cross messages.
    v1 = ('{"omsOrderId":"1","siteId":"bazarSite","orderType":"Standard","state":"Submitted",'
          '"commerceItems":[{"smsSizeColor":"A","shippingGroupId":"G1"},{"smsSizeColor":"B","shippingGroupId":"G2"},'
          '{"smsSizeColor":"C","shippingGroupId":null}],'
          '"shippingGroups":[{"shippingGroupId":"G1","pickingDate":"p1"}]}')
    v2 = ('{"omsOrderId":"1","siteId":"bazarSite","orderType":"Standard","state":"Split",'
          '"commerceItems":[{"smsSizeColor":"B","shippingGroupId":"G2"}],'
          '"shippingGroups":[{"shippingGroupId":"G2","pickingDate":"p2","deliveryInformation":{"deliveryDate":"d2"}}]}')
    rows = [("t", 0, 0, dt.datetime(2026, 3, 1), "1", v1), ("t", 0, 1, dt.datetime(2026, 3, 1), "1", v2),
            ("t", 0, 2, dt.datetime(2026, 3, 1), "1", '{"omsOrderId":')]
    ev = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key string, value string")
    dec = O.decode(ev)
    assert [r.malformed for r in dec.orderBy("offset").collect()] == [False, False, True]
    flat = O.flatten_orders(dec).orderBy("offset", "item_pos").collect()
    assert [(r.offset, r.item_pos, r.sms_size_color, r.picking_text, r.delivery_text) for r in flat] == [
        (0, 0, "A", "p1", None), (1, 0, "B", "p2", "d2")]


def test_local_text_and_calendar(spark):
    from stocksense.functions.dates import local_day, local_midnight, parse_local_timestamp

    df = spark.createDataFrame([("2026-03-29 03:30:00",), ("2026-03-28 23:30:00",), ("bad",)], "t string")
    got = df.select(parse_local_timestamp(F.col("t"), "yyyy-MM-dd HH:mm:ss", "Europe/Paris",
                                          default=F.lit(dt.datetime(1970, 1, 1))).alias("ts")).collect()
    assert [r.ts for r in got] == [dt.datetime(2026, 3, 29, 1, 30), dt.datetime(2026, 3, 28, 22, 30),
                                   dt.datetime(1970, 1, 1)]
    # Across the clock change local days still step by one calendar day.
    days = spark.createDataFrame([(dt.date(2026, 3, 29),), (dt.date(2026, 3, 30),)], "d date")
    mids = [r.m for r in days.select(local_midnight(F.col("d"), "Europe/Paris").alias("m")).collect()]
    assert mids == [dt.datetime(2026, 3, 28, 23), dt.datetime(2026, 3, 29, 22)]
    back = spark.createDataFrame([(m,) for m in mids], "m timestamp").select(local_day(F.col("m"), "Europe/Paris").alias("d"))
    assert [r.d for r in back.collect()] == [dt.date(2026, 3, 29), dt.date(2026, 3, 30)]


def test_backfill_modes_write_one_history(spark, data_root, scratch):
    import os

    from stocksense.config import RunContext
    from stocksense.plans import jobs as J
    from stocksense.sources.tables import read_table

    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "street_lines")
    run = RunContext(clock=dt.datetime(2026, 3, 16), user="backfill")
    J.run_ingest_streets(spark, lines, scratch, run, mode="types")
    assert os.listdir(os.path.join(scratch, "history")) == ["street_types"]
    J.run_ingest_streets(spark, lines, scratch, run, mode="stretches")
    assert sorted(os.listdir(os.path.join(scratch, "history"))) == ["street_stretches", "street_types"]
    assert not os.path.exists(os.path.join(scratch, "zip_codes_street_map"))


def test_absent_street_file_fails_the_queries_that_need_it(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/street_lines.parquet").filter("file_name not like 'TRAM%'")
    files = S.pick_files(S.candidate_files(lines))
    with pytest.raises(Exception, match="no street file of kind stretches"):
        S.parse_fixed_width(S.lines_of(lines, files, "stretches"), S.STRETCHES).collect()


def test_reopened_reservations_equal_a_replay(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    events = spark.read.parquet(os.path.join(data, "order_events.parquet"))
    sent = {(r.topic, r.partition, r.offset): r.timestamp for r in events.select("topic", "partition", "offset", "timestamp").collect()}
    lines = {}
    for r in RQ.reservation_upserts(spark, data).collect():
        lines.setdefault((r.matnr, r.werks, r.order_id, r.site_id), []).append((r.partition, r.offset, r.item_pos, r.topic, (r.order_date, r.unit_measure, r.amount)))
    for r in RQ.order_line_actions(spark, data).filter("action = 'BAJA'").collect():
        lines.setdefault((r.matnr, r.werks, r.order_id, r.site_id), []).append((r.partition, r.offset, r.item_pos, r.topic, None))
    expected = set()
    for key, found in lines.items():
        found.sort(key=lambda r: r[:3])
        gone = max((k for k, r in enumerate(found) if r[4] is None), default=None)
        if gone is not None and gone + 1 < len(found):
            at = lambda r: sent[r[3], r[0], r[1]]
            expected.add((*key, at(found[gone]), at(found[gone + 1]), *found[-1][4]))
    got = [tuple(r) for r in RQ.reopened_reservations(spark, data).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 20
