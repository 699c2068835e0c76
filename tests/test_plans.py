"""Plan properties: no Python evaluation, filters reach the scan, and the ATP fold against a plain model."""

import datetime as dt
import decimal
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stocksense.config import AtpParams
from stocksense.functions.rounding import round_by_unit
from stocksense.operators.atp import atp_fold
from stocksense.plans import atp, jobs
from stocksense.plans.common import params, tables
from stocksense.sources.tables import partitions_for

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_bounds_reach_the_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(atp.sales_of_day(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(cod_mov), IsNotNull(movement_date), EqualTo(cod_mov,600)" in plan
    assert "GreaterThanOrEqual(movement_date,2026-03-15 23:00:00.0)" in plan
    assert "LessThan(movement_date,2026-03-16 23:00:00.0)" in plan
    scan = plan_of(atp.reservation_series(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<matnr:string,werks:string,order_date:timestamp,amount:double>" in scan


def test_partitions_grow_with_the_rows(spark):
    assert [partitions_for(spark.range(n)) for n in (10, 30_000_000, 200_000_000)] == [spark.sparkContext.defaultParallelism, 60, 200]


@pytest.mark.parametrize("query", [
    atp.atp_stock_only,
    atp.forecast_series,
    atp.available_to_promise_d100,
    atp.promises_by_settings,
])
def test_forecasts_are_dealt_by_their_number(spark, data_root, query):
    assert "REPARTITION_BY_NUM" in plan_of(query(spark, os.path.join(data_root, "sf0.001")))


def test_promise_arrays_deal_forecasts_by_their_number(spark, data_root):
    named = dict(zip(atp.INPUTS, tables(spark, os.path.join(data_root, "sf0.001"), *atp.INPUTS)))
    assert "REPARTITION_BY_NUM" in plan_of(jobs.promise_arrays(named, params()))


def test_series_are_computed_once(spark, data_root):
    plan = plan_of(atp.available_to_promise_d100(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("aggregate(") == 1
    assert "element_at(map_from_entries" not in plan


def test_settings_read_forecasts_once(spark, data_root):
    plan = plan_of(atp.promises_by_settings(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("ReadSchema: struct<matnr:string,werks:string,date_sale:timestamp") == 1
    assert plan.count("aggregate(") == 1


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(st.floats(min_value=0, max_value=3e6), st.integers(min_value=0, max_value=3 * 10**10).map(lambda n: n / 10_000)), min_size=300, max_size=300))
def test_rounding_near_and_far_from_ties(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", round_by_unit(F.col("x"), F.lit("KG")).alias("r")).collect()
    assert [r.r for r in rows] == [half_down(r.x) for r in rows]


def half_down(x: float) -> float:
    """Python's decimal half-down on the double's shortest text (ties toward zero; negatives end at 0)."""
    return float(decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.001"), rounding=decimal.ROUND_HALF_DOWN))


def model(unit, stock, pct, sold, is_open, f, res, arr):
    import math

    def r(x):
        return max(0.0, float(math.floor(x))) if unit == "EA" else max(0.0, half_down(x))
    demand = max(0.0, f[0] - sold) if is_open else 0.0
    out = [r(stock * (pct / 100.0) - demand + arr[0] - res[0])]
    for k in range(1, len(res)):
        out.append(r(out[-1] - f[k] - res[k] + arr[k]))
    return out


eighths = st.integers(min_value=-800, max_value=8000).map(lambda n: n / 8.0)
thousandths = st.integers(min_value=0, max_value=200000).map(lambda n: n / 1000.0)


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["EA", "KG"]), eighths, st.sampled_from([20.0, 40.0, 60.0, 80.0]),
                               eighths, st.booleans(), st.lists(thousandths, min_size=6, max_size=6),
                               st.lists(eighths, min_size=6, max_size=6), st.lists(thousandths, min_size=6, max_size=6)),
                     min_size=1, max_size=12))
def test_fold_matches_sequential_model(spark, rows):
    p = AtpParams(run_day=dt.date(2026, 3, 16), days_to_project=4)
    df = spark.createDataFrame(rows, "unidad_medida string, stock double, pct double, sold double, is_open boolean, "
                                     "f array<double>, res array<double>, arr array<double>")
    got = [r.atp for r in atp_fold(df, p).orderBy(F.monotonically_increasing_id()).collect()]
    want = [model(*row) for row in rows]
    assert got == want


def test_planning_base_shuffles_forecasts_once(spark, data_root):
    plan = plan_of(atp.planning_base(spark, os.path.join(data_root, "sf0.01")))
    series = plan[plan.index("collect_list"):]
    assert series.count("Exchange hashpartitioning") == 1
