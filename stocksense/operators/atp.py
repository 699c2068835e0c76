"""Available-to-promise (ATP) projection per article, store and day.

    R(x)    = max(0, floor(x))                  for pieces (EA)
              max(0, round_half_down(x, 3))     otherwise
    atp[0]  = R(stock * (pct / 100) - demand0 + arr[0] - res[0])
    atp[k]  = R(atp[k-1] - f[k] - res[k] + arr[k])        k = 1 .. D+1

Each day restarts from the previous rounded, floored value, so this is a
fold and not a running sum.  It runs per row as a higher-order ``aggregate``
over a bounded array (at most 102 values), entirely inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksense.config import AtpParams
from stocksense.functions.dates import day_offset, local_day, local_midnight
from stocksense.functions.rounding import round_by_unit
from stocksense.operators.series import PAIR, array_to_long, elem, long_to_array
from stocksense.operators.stock import rotation_pct, sales_of_day, stock_per_pair, store_profile

import datetime as dt


def reservations_in_horizon(reservations: DataFrame, p: AtpParams) -> DataFrame:
    """Reservations whose picking time lies on a local day of the horizon."""
    lo = local_midnight(p.run_day, p.zone)
    hi = local_midnight(p.run_day + dt.timedelta(days=p.horizon + 2), p.zone)
    return reservations.filter(F.col("order_date").isNotNull() & (F.col("order_date") >= lo) & (F.col("order_date") < hi))


def reservation_series_array(reservations: DataFrame, p: AtpParams) -> DataFrame:
    """Reserved quantity per pair as an array over offsets 0..D+1.

    A reservation counts on the local day of its picking time (``order_date``);
    rows without one drop and a null amount counts 0.  Only pairs with at
    least one reservation in the window get a row.
    """
    d = p.horizon
    daily = reservations_in_horizon(reservations, p).groupBy(*PAIR, day_offset(local_day("order_date", p.zone), p.run_day).alias("day_offset")).agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("amount"))
    return long_to_array(daily, PAIR, "day_offset", "amount", 0, d + 1, fill=0.0, out="reserved")


def reservation_series(reservations: DataFrame, p: AtpParams) -> DataFrame:
    """Long form of :func:`reservation_series_array` (zero-filled offsets)."""
    return array_to_long(reservation_series_array(reservations, p), PAIR, "reserved", 0, "amount")


def _zeros(n: int) -> Column:
    return F.array_repeat(F.lit(0.0), n)


def atp_inputs(base: DataFrame, stock: DataFrame, movements: DataFrame, stores: DataFrame, p: AtpParams,
               reserved: DataFrame | None = None, arrivals: DataFrame | None = None) -> DataFrame:
    """Join everything the recurrence needs onto the planning-base pairs.

    The planning base alone decides which pairs appear.  Every other input is
    first reduced to one row per pair, so all joins are on (matnr, werks) and
    reuse one hash partitioning; the store profile is a bounded lookup.
    """
    n = p.horizon + 2
    b = base.select(*PAIR, "sector", F.col("unidad_medida").alias("base_unit"), "rotation", "sales_forecast")
    s = stock_per_pair(stock, p).select(*PAIR, F.col("unit_measure").alias("stock_unit"), F.col("amount").alias("stock"))
    sold = sales_of_day(movements, p).select(*PAIR, "sold")
    j = b.join(s, PAIR, "left").join(sold, PAIR, "left")
    if reserved is not None:
        j = j.join(reserved, PAIR, "left")
    else:
        j = j.withColumn("reserved", F.lit(None).cast("array<double>"))
    if arrivals is not None:
        j = j.join(arrivals, PAIR, "left")
    else:
        j = j.withColumn("arrivals", F.lit(None).cast("array<double>"))
    prof = store_profile(stores, p)
    j = j.join(prof, "werks", "left")
    return j.select(
        *PAIR,
        "sector",
        F.coalesce("stock_unit", "base_unit", F.lit(p.default_unit)).alias("unidad_medida"),
        F.coalesce("is_open", F.lit(True)).alias("is_open"),
        F.coalesce("is_pp", F.lit(False)).alias("is_pp"),
        "rotation",
        rotation_pct("rotation", p).alias("pct"),
        F.coalesce("stock", F.lit(0.0)).alias("stock"),
        F.coalesce("sold", F.lit(0.0)).alias("sold"),
        F.transform(F.coalesce("sales_forecast", _zeros(p.forecast_days)),
                    lambda x: F.coalesce(x, F.lit(0.0))).alias("f"),
        F.coalesce("reserved", _zeros(n)).alias("res"),
        F.coalesce("arrivals", _zeros(n)).alias("arr"),
    )


def atp_fold(df: DataFrame, p: AtpParams) -> DataFrame:
    """Run the ATP recurrence; adds ``atp``, an array over offsets 0..D+1."""
    unit = F.col("unidad_medida")
    f, res, arr = F.col("f"), F.col("res"), F.col("arr")
    demand0 = F.when(F.col("is_open"), F.greatest(F.lit(0.0), elem(f, 0) - F.col("sold"))).otherwise(F.lit(0.0))
    atp0 = round_by_unit(F.col("stock") * (F.col("pct") / F.lit(100.0)) - demand0 + elem(arr, 0) - elem(res, 0), unit)
    steps = F.sequence(F.lit(1), F.lit(p.horizon + 1))
    fold = F.aggregate(
        steps,
        F.array(atp0),
        lambda acc, k: F.concat(
            acc,
            F.transform(F.array(F.element_at(acc, k) - elem(f, k) - elem(res, k) + elem(arr, k)), lambda x: round_by_unit(x, unit)),
        ),
    )
    return df.withColumn("atp", fold)


def available_to_promise_arrays(base, stock, movements, stores, p: AtpParams, reserved=None, arrivals=None) -> DataFrame:
    """Per pair: unit, sector, PP flag and the ATP array over offsets 0..D+1."""
    inputs = atp_inputs(base, stock, movements, stores, p, reserved, arrivals)
    return atp_fold(inputs, p).select(*PAIR, "unidad_medida", "sector", "is_pp", "atp")


def atp_long(arrays: DataFrame, extra=("unidad_medida", "sector", "is_pp")) -> DataFrame:
    """One row per pair and day offset."""
    return array_to_long(arrays, PAIR, "atp", 0, "atp", extra=list(extra))
