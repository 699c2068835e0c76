"""ATP day-N value and projection on rows whose results are worked out beside them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocksense.config import AtpParams
from stocksense.operators.atp import atp_fold
from stocksense.operators.stock import rotation_pct

SCHEMA = ("fresh boolean, unidad_medida string, rotation string, is_open boolean, stock double, f0 double, "
          "sold double, inb_prev double, inb_now double, res0 double, ns double, expected double")

# fresh, unit, rotation, open, stock, forecast, sold, inbound N-1, inbound N, reserved, ns, atp
DAY_N = [
    (False, "EA", "a", True, 150.0, 12.0, 5.0, 20.0, 0.0, 3.0, 0.5, 60.0),  # 60 - 7 + 10 - 3
    (True, "KG", "A+", False, 80.5, 9.0, 1.0, 7.0, 4.0, 0.6, 1.0, 19.5),  # 16.1 + 4 - 0.6, closed: no demand
    (False, "EA", "b", True, 35.0, 30.0, 4.0, 0.0, 0.0, 0.0, 1.0, 0.0),  # 21 - 26, never below 0
    (False, "KG", "C", True, 12.25, 2.0, 3.0, 1.5, 0.0, 0.1, 0.2, 10.0),  # 9.8 + 0.3 - 0.1, more sold than forecast
    (True, "EA", None, True, 11.0, 0.0, -2.0, 0.0, 5.0, 0.0, 0.9, 9.0),  # 6.6 - 2 + 4.5, whole pieces
]


def test_day_n_values(spark):
    p = AtpParams(run_day=dt.date(2026, 3, 16), days_to_project=0)
    df = spark.createDataFrame(DAY_N, SCHEMA)
    arr0 = F.when(F.col("fresh"), F.col("inb_now")).otherwise(F.col("inb_prev")) * F.col("ns")
    inputs = df.select(
        "unidad_medida", "is_open", "stock", "sold", "expected",
        rotation_pct("rotation", p).alias("pct"),
        F.array(F.col("f0"), F.lit(0.0)).alias("f"),
        F.array(F.col("res0"), F.lit(0.0)).alias("res"),
        F.array(arr0, F.lit(0.0)).alias("arr"),
    )
    rows = atp_fold(inputs, p).select("expected", F.col("atp")[0].alias("atp")).collect()
    for r in rows:
        assert r.atp == pytest.approx(r.expected), r


# unit, ns, fresh, atp0, forecast 1-5, inbound 0-5, reserved 1-5, expected atp 1-5
PROJECTION = [
    ("EA", 0.5, False, 20.0, [3, 4, 5, 6, 7], [7, 0, 10, 1, 0, 2], [0, 2, 0, 0, 1], [20, 14, 14, 8, 0]),
    ("KG", 0.25, True, 2.0, [1.5, 1, 0, 0.2, 0], [9, 1, 2, 0, 4, 1], [0, 0, 0.1, 0, 0], [0.75, 0.25, 0.15, 0.95, 1.2]),
    ("EA", 1.0, True, 5.0, [9, 0, 1, 0, 0], [0, 0, 3, 0, 0, 0], [0, 0, 0, 0, 0], [0, 3, 2, 2, 2]),
]


def test_projection_restarts_from_rounded_value(spark):
    p = AtpParams(run_day=dt.date(2026, 3, 16), days_to_project=4)
    rows = []
    for unit, ns, fresh, atp0, fc, inb, res, expected in PROJECTION:
        arr = [(inb[k] if fresh else inb[k - 1]) * ns for k in range(1, 6)]
        # Day 0 is forced to the known atp0 through the stock term (pct 100, nothing else).
        rows.append((unit, atp0, [0.0] + [float(x) for x in fc], [0.0] + [float(x) for x in res],
                     [0.0] + [float(x) for x in arr], [float(x) for x in expected]))
    df = spark.createDataFrame(rows, "unidad_medida string, stock double, f array<double>, res array<double>, "
                                     "arr array<double>, expected array<double>")
    inputs = df.select("unidad_medida", F.lit(True).alias("is_open"), "stock", F.lit(0.0).alias("sold"),
                       F.lit(100.0).alias("pct"), "f", "res", "arr", "expected")
    for r in atp_fold(inputs, p).collect():
        assert r.atp[1:] == pytest.approx(r.expected), r


def test_horizon_is_capped():
    p = AtpParams(run_day=dt.date(2026, 3, 16), days_to_project=250)
    assert p.horizon == 100
    assert AtpParams(run_day=dt.date(2026, 3, 16), days_to_project=0).horizon == 0
