"""Queries of the planning-base and available-to-promise jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocksense.config import AtpParams
from stocksense.operators import atp as A
from stocksense.operators import forecasts as FC
from stocksense.operators import inbound as IN
from stocksense.operators import publishing as P
from stocksense.operators import stock as ST
from stocksense.operators.runs import incremental_cutoff
from stocksense.operators.series import PAIR, array_to_long
from stocksense.plans import jobs
from stocksense.plans.common import LONG_HORIZON, params, tables
from stocksense.sources.tables import partitions_for


def _base(spark, data_dir, p: AtpParams) -> DataFrame:
    assortment, articles, forecasts = tables(spark, data_dir, "assortment", "article_master", "forecasts")
    return FC.planning_base(assortment, articles, forecasts, p, partitions_for(forecasts))


def planning_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily planning base with 103 forecasts per active sale article and store."""
    return _base(spark, data_dir, params())


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen forecast per article, store and day offset 0..102."""
    (forecasts,) = tables(spark, data_dir, "forecasts")
    return FC.forecast_series(forecasts, params(), partitions_for(forecasts))


def align_planning_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of yesterday's planning base shifted so element 0 is today."""
    p = params()
    base = _base(spark, data_dir, FC.previous_day(p))
    return FC.align_planning_base_long(base, p)


def sales_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed sales of the run day per article and store."""
    (mov,) = tables(spark, data_dir, "stock_movements")
    return ST.sales_of_day(mov, params())


def sellable_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellable stock rows with missing amounts as zero."""
    (stock,) = tables(spark, data_dir, "stock_positions")
    return ST.sellable_stock(stock, params())


def stock_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellable stock fully paired with the run day's sales."""
    stock, mov = tables(spark, data_dir, "stock_positions", "stock_movements")
    return ST.stock_with_sales(stock, mov, params())


def rotation_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotation percentage per assortment row."""
    (a,) = tables(spark, data_dir, "assortment")
    return ST.rotation_factor(a, params())


def service_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service factor per assortment pair."""
    (a,) = tables(spark, data_dir, "assortment")
    return ST.service_factor(a, params())


def store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and order-preparation flags per store."""
    (s,) = tables(spark, data_dir, "stores")
    return ST.store_profile(s, params())


def round_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock amounts rounded the way promised quantities are."""
    from pyspark.sql import functions as F

    from stocksense.functions.rounding import round_by_unit as rbu

    (stock,) = tables(spark, data_dir, "stock_positions")
    unit = F.coalesce(F.col("unit_measure"), F.lit("EA"))
    return stock.filter(F.col("amount").isNotNull()).select(
        "matnr", "werks", "stock_type", rbu(F.col("amount"), unit).alias("rounded"))


def latest_update_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock movement with its pair's latest load time."""
    (mov,) = tables(spark, data_dir, "stock_movements")
    return ST.latest_update_per_key(mov)


def open_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase-order lines that still count as open supply."""
    (po,) = tables(spark, data_dir, "purchase_orders")
    return IN.open_order_lines(po, params()).select("ebeln", "ebelp", "matnr", "werks", "bsart")


def pending_schedule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule entries still expected in the projection window."""
    (po,) = tables(spark, data_dir, "purchase_orders")
    return IN.pending_schedule_lines(po, params())


def inbound_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outstanding quantity per ordered article, store and arrival day."""
    (po,) = tables(spark, data_dir, "purchase_orders")
    return IN.inbound_by_day(po, params())


def box_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-level bill of materials of boxes and prepacks."""
    (art,) = tables(spark, data_dir, "article_master")
    return IN.box_contents(art, params())


def article_credit_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale article each article's supply counts for."""
    (art,) = tables(spark, data_dir, "article_master")
    return IN.article_credit_map(art, params())


def inbound_supply_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outstanding supply per sale article, store and arrival offset."""
    po, art = tables(spark, data_dir, "purchase_orders", "article_master")
    return IN.inbound_supply_series(po, art, params())


def _arrivals(spark, data_dir, p: AtpParams) -> DataFrame:
    po, art, assortment = tables(spark, data_dir, "purchase_orders", "article_master", "assortment")
    series = IN.inbound_supply_series(po, art, p)
    return IN.effective_inbound_array(series, art, ST.service_factor(assortment, p), p)


def effective_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable supply per pair as an array over the days of the horizon."""
    return _arrivals(spark, data_dir, params())


def effective_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable supply per pair and day after the fresh shift and service factor."""
    return array_to_long(_arrivals(spark, data_dir, params()), PAIR, "arrivals", 0, "arrival_amount")


def reservation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserved quantity per pair and local day of the horizon."""
    (res,) = tables(spark, data_dir, "customer_reservations")
    return A.reservation_series(res, params())


def _atp(spark, data_dir, p: AtpParams, with_reservations: bool, with_inbound: bool) -> DataFrame:
    base = _base(spark, data_dir, p)
    stock, mov, stores = tables(spark, data_dir, "stock_positions", "stock_movements", "stores")
    reserved = None
    if with_reservations:
        (res,) = tables(spark, data_dir, "customer_reservations")
        reserved = A.reservation_series_array(res, p)
    arrivals = _arrivals(spark, data_dir, p) if with_inbound else None
    return A.available_to_promise_arrays(base, stock, mov, stores, p, reserved, arrivals)


def atp_stock_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each pair can promise today from stock, sales and today's forecast."""
    from pyspark.sql import functions as F

    arrays = _atp(spark, data_dir, params(days=0), False, False)
    return arrays.select(*PAIR, "unidad_medida", F.col("atp")[0].alias("atp"))


def atp_projection_no_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATP recurrence N..N+D+1 without inbound supply."""
    return A.atp_long(_atp(spark, data_dir, params(), True, False), extra=("unidad_medida",))


def available_to_promise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: ATP per active sale article, store and day N..N+D+1."""
    return A.atp_long(_atp(spark, data_dir, params(), True, True))


def available_to_promise_d100(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship ATP at the longest horizon (D = 100)."""
    return A.atp_long(_atp(spark, data_dir, params(days=LONG_HORIZON), True, True))


def forecast_local_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast timestamps checked against the business calendar."""
    (forecasts,) = tables(spark, data_dir, "forecasts")
    return FC.forecast_local_days(forecasts, params())


INPUTS = ("assortment", "article_master", "forecasts", "stock_positions", "stock_movements", "purchase_orders",
          "customer_reservations", "stores")


def refreshed_promises(spark: SparkSession, data_dir: str, run_log: DataFrame, job: str, others: list[str]) -> DataFrame:
    """Promises of the pairs whose inputs changed since ``job`` last ran, with the time of the last change."""
    p, named = params(), dict(zip(INPUTS, tables(spark, data_dir, *INPUTS)))
    arrays = jobs.promise_arrays(named, p, incremental_cutoff(run_log, job, others).first()["cutoff"])
    return A.atp_long(arrays, extra=("unidad_medida", "sector", "is_pp", "last_change"))


def withdrawn_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock that was promised for a coming day and no longer is, so that shops can withdraw offers."""
    (published,) = tables(spark, data_dir, "published_atp")
    return P.withdrawn_promises(published, _atp(spark, data_dir, params(), True, True), params())


def promises_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published table as it would be after a run under each row of stored settings, to compare them before one is used."""
    p = params(days=LONG_HORIZON)
    settings, published = tables(spark, data_dir, "job_settings", "published_atp")
    named = dict(zip(INPUTS, tables(spark, data_dir, *INPUTS)))
    return jobs.published_by_settings(named, settings, published, p)
