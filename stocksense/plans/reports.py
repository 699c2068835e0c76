"""Report queries over the stock tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stocksense.operators import analytics as AN
from stocksense.operators import atp as A
from stocksense.operators import inbound as IN
from stocksense.operators import stock as ST
from stocksense.plans import atp as ATPQ
from stocksense.plans.common import params, tables
from stocksense.sources.tables import partitions_for

# Cut-off of the incremental assortment extract (UTC).
ASSORTMENT_CUTOFF = dt.datetime(2026, 3, 10, 0, 0, 0)


def daily_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed sales and distinct articles per store and local day."""
    (mov,) = tables(spark, data_dir, "stock_movements")
    return AN.daily_sales_by_store(mov, params())


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per store over the three days before the run day."""
    fc, mov = tables(spark, data_dir, "forecasts", "stock_movements")
    return AN.forecast_accuracy(fc, mov, params())


def learned_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected sales learnt from past movements, since a missing forecast counts as no demand."""
    (mov,) = tables(spark, data_dir, "stock_movements")
    return AN.learned_sales_forecast(mov, ATPQ.planning_base(spark, data_dir), params())


def stock_coverage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day cumulative forecast exceeds sellable stock, per planning-base pair."""
    (stock,) = tables(spark, data_dir, "stock_positions")
    return AN.stock_coverage_days(ATPQ.planning_base(spark, data_dir), stock, params())


def atp_stockout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that can promise nothing, per store and projected day."""
    return AN.atp_stockout_summary(ATPQ.available_to_promise(spark, data_dir))


def overbooked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs reserved beyond their sellable stock over the horizon."""
    res, stock = tables(spark, data_dir, "customer_reservations", "stock_positions")
    p = params()
    return AN.overbooked_pairs(A.reservation_series_array(res, p), stock, p)


def inbound_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outstanding purchase-order quantity per store and arrival week."""
    (po,) = tables(spark, data_dir, "purchase_orders")
    return AN.inbound_by_week(IN.pending_schedule_lines(po, params()))


def approx_articles_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct articles sold per store."""
    (mov,) = tables(spark, data_dir, "stock_movements")
    return AN.approx_articles_sold(mov, params())


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of sale amounts per store."""
    (mov,) = tables(spark, data_dir, "stock_movements")
    return AN.approx_sale_quantiles(mov, params())


def repeated_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock movements that arrived more than once."""
    (mov,) = tables(spark, data_dir, "stock_movements")
    return AN.repeated_movements(mov, partitions_for(mov))


def changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assortment rows updated since the incremental cut-off."""
    (a,) = tables(spark, data_dir, "assortment")
    return AN.changed_since(a, ASSORTMENT_CUTOFF).select("matnr", "werks", "mmsta", "ts_update_dlk")


def reservations_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign reservations that stock and deliveries won't cover, so that customers can be told."""
    reservations, stock = tables(spark, data_dir, "campaign_reservations", "stock_positions")
    return AN.reservations_at_risk(reservations, ST.sellable_stock(stock, params()), ATPQ.effective_arrivals(spark, data_dir), params())
