"""Rounding of promised quantities, service factor and rotation rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocksense.config import AtpParams
from stocksense.functions.rounding import round_by_unit
from stocksense.operators.stock import rotation_pct, service_factor_expr

P = AtpParams(run_day=dt.date(2026, 3, 16))


@pytest.mark.parametrize("unit,x,expected", [
    ("EA", 15.5, 15.0), ("EA", -15.6, 0.0), ("KG", 10.120005, 10.12), ("KG", 10.120905, 10.121),
    ("KG", 1.0015, 1.001), ("KG", 1.00151, 1.002), ("L", -0.0004, 0.0), ("KG", 2.9995, 2.999),
    ("KG", 0.0015000000000000002, 0.002), ("KG", 1e20, 1e20), ("EA", 1e20, 1e20),
])
def test_round_by_unit(spark, unit, x, expected):
    r = spark.range(1).select(round_by_unit(F.lit(x), F.lit(unit)).alias("r")).first().r
    assert r == expected


@pytest.mark.parametrize("nsp,nst,ns", [(50.0, 60.0, 0.3), (2.0, 98.0, 1.0), (None, None, 1.0),
                                       (50.5, 2.0, 0.505), (50.0, None, 0.5), (20.0, 90.0, 0.18), (80.0, 10.0, 0.08)])
def test_service_factor(spark, nsp, nst, ns):
    df = spark.createDataFrame([(nsp, nst)], "nsp double, nst double")
    _, _, e = service_factor_expr("nsp", "nst", P)
    assert df.select(e.alias("ns")).first().ns == pytest.approx(ns)


@pytest.mark.parametrize("rotation,pct", [("A+", 20.0), ("a", 40.0), ("B", 60.0), ("c", 80.0), (None, 60.0),
                                          ("D", 60.0), (" a", 60.0)])
def test_rotation(spark, rotation, pct):
    df = spark.createDataFrame([(rotation,)], "rotation string")
    assert df.select(rotation_pct("rotation", P).alias("p")).first().p == pct


def test_cluster_settings_scale_with_input():
    from stocksense.session import cluster_settings

    small = cluster_settings(1 << 20, executor_cores=8)
    big = cluster_settings(100 << 40, executor_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
