"""Withdrawn promises, refreshes during the day and runs by stored settings against plain loops and full runs."""

import datetime as dt
import json
import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stocksense.config import RunContext
from stocksense.plans import atp as Q
from stocksense.plans import jobs as J
from stocksense.plans.common import LONG_HORIZON, params
from stocksense.operators import publishing as P

DAY = dt.date(2026, 3, 16)
SINCE = dt.datetime(2026, 3, 16, 5, 54, 50)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def plain(folder, name):
    """Rows with times as UTC wall clocks."""
    bare = lambda v: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v
    return [{k: bare(v) for k, v in row.items()} for row in pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()]


def test_withdrawn_promises_equal_a_loop(spark, folder):
    run = {(r.matnr, r.werks, r.day_offset): r.atp for r in Q.available_to_promise(spark, folder).collect()}
    pairs, expected = {k[:2] for k in run}, set()
    for row in plain(folder, "published_atp"):
        first = (row["n_date"] + dt.timedelta(hours=1)).date()  # local midnight in winter
        for k in range(102):
            promised, day = row["stock_atp_n" if k == 0 else f"stock_atp_n{k}"], first + dt.timedelta(days=k)
            offset, pair = (day - DAY).days, (row["matnr"], row["werks"])
            if promised and 0 <= offset <= 15 and not run.get((*pair, offset)):
                expected.add((*pair, day, promised, "no_stock" if pair in pairs else "not_in_run"))
    found = [tuple(r) for r in Q.withdrawn_promises(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len({r[4] for r in expected}) == 2


def last_changes(folder, since):
    """Latest update from ``since`` on of the rows behind each pair's promises."""
    last = {}

    def note(pair, at):
        if at is not None and at >= since:
            last[pair] = max(at, last.get(pair, at))

    articles = {a["matnr"]: a for a in plain(folder, "article_master")}
    stores = {s["werks"]: s["ts_update_dlk"] for s in plain(folder, "stores")}
    for r in plain(folder, "assortment"):
        note((r["matnr"], r["werks"]), r["ts_update_dlk"])
        note((r["matnr"], r["werks"]), stores.get(r["werks"]))
    for r in plain(folder, "stock_positions"):
        if r["stock_type"] == 1:
            note((r["matnr"], r["werks"]), r["ts_update_dlk"])
    midnight = dt.datetime(2026, 3, 15, 23)
    for r in plain(folder, "stock_movements"):
        if r["cod_mov"] == "600" and midnight <= r["movement_date"] < midnight + dt.timedelta(days=1):
            note((r["matnr"], r["werks"]), r["ts_update_dlk"])
    for r in plain(folder, "customer_reservations"):
        if r["order_date"] and midnight <= r["order_date"] < dt.datetime(2026, 3, 31, 22):  # summer time by then
            note((r["matnr"], r["werks"]), r["ts_update_dlk"])
    for r in plain(folder, "purchase_orders"):
        open_line = r["bsart"] in params().order_types and r["loekz"] not in ("X", "L") and r["retpo"] != "X" and r["elikz"] != "X"
        due = [e for e in r["schedule"] or () if e["eindt"] and "20260315" <= e["eindt"] < "20260401" and None not in (e["menge"], e["wemng"]) and e["menge"] != e["wemng"]]
        a = articles.get(r["matnr"])
        if not (open_line and due and a):
            continue
        sale, kind = a["zzlogistical_mat"] in (None, "", "S"), (a["mtart"], a["attyp"])
        credited = {a["matnr"]} if sale else set()
        if not sale and kind == ("ZVLG", "12") and a["zzsalesmaterial"]:
            credited.add(a["zzsalesmaterial"])
        if not sale and kind in (("ZTEX", "11"), ("ZBOX", "12")):
            credited |= {c["idnrk"] for c in a["components"] or ()}
        for matnr in credited:
            note((matnr, r["werks"]), r["ts_update_dlk"])
    return last


def test_a_refresh_computes_changed_pairs_alone(spark, folder):
    tables = {name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in Q.INPUTS}
    full = {(r.matnr, r.werks): r for r in J.promise_arrays(tables, params()).collect()}
    found = J.promise_arrays(tables, params(), SINCE)
    rows = {(r.matnr, r.werks): r for r in found.collect()}
    expected = {pair: at for pair, at in last_changes(folder, SINCE).items() if pair in full}
    assert {pair: r.last_change for pair, r in rows.items()} == expected and 0 < len(rows) < len(full)
    assert all(r.atp == full[pair].atp and r.is_pp == full[pair].is_pp for pair, r in rows.items())
    # Other pairs leave before their forecasts are put together, and old rows are left out by the scans.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("LeftSemi") >= 2 and plan.count("GreaterThanOrEqual(ts_update_dlk,2026-03-16") >= 4


def test_the_job_refreshes_only_after_a_first_run(spark, folder, scratch):
    run = RunContext(clock=dt.datetime(2026, 3, 16, 6), user="tester")
    first = J.run_available_to_promise(spark, folder, scratch, params(), run, refresh_after=[]).read(spark)
    assert first.count() == Q.planning_base(spark, folder).count()
    later = replace(run, clock=dt.datetime(2026, 3, 16, 9))
    second = J.run_available_to_promise(spark, folder, scratch, params(), later, refresh_after=[]).read(spark)
    # The first run was logged just now, after all updates in the tables.
    assert second.count() == first.count() and second.filter(F.col("ts_update_dlk") == F.lit(later.clock)).isEmpty()


def test_settings_give_the_results_of_runs_with_them(spark, folder):
    found = Q.promises_by_settings(spark, folder).cache()
    published = spark.read.parquet(os.path.join(folder, "published_atp.parquet"))
    tables = {name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in Q.INPUTS}
    settings = [r for r in plain(folder, "job_settings") if r["job"] == "atp"]
    for row in settings:
        v = json.loads(row["value"])
        p = replace(params(days=min(v["day_project"], LONG_HORIZON)), nsp_range=(v["min_nsp"], v["max_nsp"]), nst_range=(v["min_nst"], v["max_nst"]),
                    rotation_pct={"a+": v["rotation_art_aa"], "a": v["rotation_art_a"], "b": v["rotation_art_b"], "c": v["rotation_art_c"]})
        want = {(r.matnr, r.werks): r.atp for r in J.promise_arrays(tables, p).collect()}
        own = found.filter(F.col("id") == row["id"]).select("matnr", "werks", "user_update_dlk", P.published_series().alias("atp")).collect()
        for r in own:
            if (r.matnr, r.werks) in want:
                atp = want.pop((r.matnr, r.werks))
                assert r.atp == atp + [None] * (102 - len(atp))
        assert not want and len(own) == len({(r.matnr, r.werks) for r in own})
        assert published.select("matnr", "werks").exceptAll(found.filter(F.col("id") == row["id"]).select("matnr", "werks")).isEmpty()
    assert len(settings) == 3
