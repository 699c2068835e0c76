"""A hot pair holding a third of all rows gives exact results and no per-key gathering."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stocksense.config import AtpParams
from stocksense.operators import stock as ST

N = dt.date(2026, 3, 16)
SCHEMA = "matnr string, werks string, movement_date timestamp, cod_mov string, amount double, ts_update_dlk timestamp"


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up movements: one pair gets a third of the rows, with exact copies and null amounts.
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        matnr, werks = ("HOT", "P001") if hot else (f"M{rnd.randint(1, 200)}", f"T{rnd.randint(1, 30)}")
        when = dt.datetime(2026, 3, 15, 23) + dt.timedelta(minutes=rnd.randint(-600, 1500))
        amount = None if i % 17 == 0 else float(rnd.randint(-3, 9))
        loaded = None if i % 23 == 0 else when + dt.timedelta(hours=rnd.randint(0, 48))
        row = (matnr, werks, when, rnd.choice(["600", "600", "651", None]), amount, loaded)
        rows.append(row)
        if hot and i % 9 == 0:
            rows.append(row)
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_sales_of_day_exact(skewed):
    rows, df = skewed
    p = AtpParams(run_day=N)
    lo, hi = dt.datetime(2026, 3, 15, 23), dt.datetime(2026, 3, 16, 23)
    want = {}
    for m, w, t, c, a, u in rows:
        if c == "600" and lo <= t < hi:
            s, last = want.get((m, w), (0.0, None))
            want[(m, w)] = (s + (a or 0.0), max([x for x in (last, u) if x is not None], default=None))
    got = {(r.matnr, r.werks): (r.sold, r.last_update) for r in ST.sales_of_day(df, p).collect()}
    assert got == want


def test_latest_update_per_key_exact_without_window(skewed):
    rows, df = skewed
    out = ST.latest_update_per_key(df)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    last = {}
    for m, w, t, c, a, u in rows:
        if u is not None:
            last[(m, w)] = max(last.get((m, w), u), u)
    got = out.collect()
    assert len(got) == len(rows)
    assert all(r.pair_last_update == last.get((r.matnr, r.werks)) for r in got)
