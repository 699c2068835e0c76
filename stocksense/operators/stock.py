"""Stock on hand, sales of the day and per-pair business factors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksense.config import AtpParams
from stocksense.functions.dates import local_midnight

PAIR = ["matnr", "werks"]


def sales_of_day(movements: DataFrame, p: AtpParams, day: dt.date | None = None) -> DataFrame:
    """Signed sales of one local day per article and store, with latest load time.

    The day bounds are constant instants, so the range filter is pushed into
    the Parquet scan; the sum is combined map-side before the shuffle.
    """
    day = day or p.run_day
    lo = local_midnight(day, p.zone)
    hi = local_midnight(day + dt.timedelta(days=1), p.zone)
    sales = movements.filter(
        (F.col("cod_mov") == F.lit(p.sales_code)) & (F.col("movement_date") >= lo) & (F.col("movement_date") < hi)
    )
    return sales.groupBy(*PAIR).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("sold"),
        F.max("ts_update_dlk").alias("last_update"),
    )


def sellable_stock(stock: DataFrame, p: AtpParams) -> DataFrame:
    """Stock rows of the sellable type; a missing amount is zero."""
    return stock.filter(F.col("stock_type") == F.lit(p.stock_type)).select(
        "matnr", "werks", "unit_measure", F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount")
    )


def stock_per_pair(stock: DataFrame, p: AtpParams) -> DataFrame:
    """One sellable-stock row per pair.

    The table holds one row per pair; should a pair repeat, the row with the
    greatest (amount, unit) is kept so joins never multiply base rows.
    """
    s = sellable_stock(stock, p)
    best = F.max(F.struct("amount", "unit_measure"))
    return s.groupBy(*PAIR).agg(best.alias("_b")).select(*PAIR, "_b.unit_measure", "_b.amount")


def stock_with_sales(stock: DataFrame, movements: DataFrame, p: AtpParams) -> DataFrame:
    """Sellable stock paired with day-N sales; a missing side counts as zero."""
    s = stock_per_pair(stock, p)
    d = sales_of_day(movements, p).select(*PAIR, "sold")
    j = s.join(d, PAIR, "full")
    return j.select(
        *PAIR,
        "unit_measure",
        F.coalesce("amount", F.lit(0.0)).alias("stock"),
        F.coalesce("sold", F.lit(0.0)).alias("sold"),
    )


def rotation_pct(rotation, p: AtpParams):
    """Percentage of stock that may be promised for a sales-velocity class."""
    r = F.lower(F.col(rotation) if isinstance(rotation, str) else rotation)
    default = float(p.rotation_pct[p.default_rotation])
    expr = None
    for cls, pct in p.rotation_pct.items():
        expr = (F.when(r == F.lit(cls), F.lit(float(pct))) if expr is None
                else expr.when(r == F.lit(cls), F.lit(float(pct))))
    return expr.otherwise(F.lit(default))


def rotation_factor(assortment: DataFrame, p: AtpParams) -> DataFrame:
    """Rotation percentage per assortment row."""
    return assortment.select(*PAIR, "rotation", rotation_pct("rotation", p).alias("rotation_pct"))


def latest_assortment_row(assortment: DataFrame) -> DataFrame:
    """One assortment row per pair: greatest update time, then nsp, then nst."""
    cols = [c for c in assortment.columns if c not in PAIR]
    order = ["ts_update_dlk", "nsp", "nst"] + [c for c in cols if c not in ("ts_update_dlk", "nsp", "nst")]
    best = F.max(F.struct(*order)).alias("_b")
    return assortment.groupBy(*PAIR).agg(best).select(*PAIR, *[F.col("_b." + c).alias(c) for c in cols])


def service_levels_in_force(df: DataFrame, p: AtpParams) -> DataFrame:
    """Null out service levels that are not yet valid on the run day."""
    n0 = local_midnight(p.run_day, p.zone)
    return df.withColumns({
        "nsp": F.when(F.col("ts_nsp") < n0, F.col("nsp")),
        "nst": F.when(F.col("ts_nst") < n0, F.col("nst")),
    })


def service_factor_expr(nsp, nst, p: AtpParams):
    """(nsp_used, nst_used, ns): out-of-range or null levels take the default."""
    lo_p, hi_p = p.nsp_range
    lo_t, hi_t = p.nst_range
    nsp_used = F.when(F.col(nsp).between(lo_p, hi_p), F.col(nsp)).otherwise(F.lit(p.default_nsp))
    nst_used = F.when(F.col(nst).between(lo_t, hi_t), F.col(nst)).otherwise(F.lit(p.default_nst))
    ns = (nsp_used / F.lit(100.0)) * (nst_used / F.lit(100.0))
    return nsp_used, nst_used, ns


def service_factor(assortment: DataFrame, p: AtpParams) -> DataFrame:
    """Service factor ns per assortment pair."""
    a = service_levels_in_force(latest_assortment_row(assortment.select(
        *PAIR, "nsp", "ts_nsp", "nst", "ts_nst", "ts_update_dlk")), p)
    nsp_used, nst_used, ns = service_factor_expr("nsp", "nst", p)
    return a.select(*PAIR, nsp_used.alias("nsp_used"), nst_used.alias("nst_used"), ns.alias("ns"))


def store_profile(stores: DataFrame, p: AtpParams) -> DataFrame:
    """Per store: open flag (null means open) and order-preparation flag."""
    caps = [F.lit(c) for c in p.pp_capacities]
    holds = F.coalesce(F.exists("capacity_ids", lambda c: c.isin(*caps)), F.lit(False))
    return stores.groupBy("werks").agg(
        F.bool_and(F.coalesce("type_store", F.lit(True))).alias("is_open"),
        F.bool_or(holds).alias("is_pp"),
    )


def latest_update_per_key(movements: DataFrame) -> DataFrame:
    """Every movement with its article-store's latest load time.

    The maximum is aggregated map-side and joined back on the pair instead of
    a window, so a hot pair is never gathered into one task (AQE splits a
    skewed join partition).
    """
    last = movements.groupBy(*PAIR).agg(F.max("ts_update_dlk").alias("pair_last_update"))
    return movements.select(*PAIR, "movement_date", "ts_update_dlk").join(last, PAIR, "left")
