"""The published table of promises: what has to be computed again, what is withdrawn, and runs by stored settings."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksense.config import AtpParams
from stocksense.functions.dates import local_day
from stocksense.operators import atp as A
from stocksense.operators import inbound as IN
from stocksense.operators import stock as ST
from stocksense.operators.series import PAIR

#: Days that the published table holds, the run day included.
WIDTH = 102


def published_series(first: str = "stock_atp_n") -> Column:
    """The promises of a published row as an array that begins with the row's own day."""
    return F.array(F.col(first), *[F.col(f"{first}{k}") for k in range(1, WIDTH)])


def changed_pairs(tables: dict[str, DataFrame], p: AtpParams, since: dt.datetime | None) -> DataFrame:
    """Pairs with a row behind their promises that was updated from ``since`` on, and the time of the latest such row.

    These are the pair's assortment row, sellable stock, sales of the day,
    reservations within the horizon, the order lines that are credited to it
    and its store.  Forecasts and article data don't count.  The bound reaches
    the scans, so little else is read where little has changed.
    """

    def recent(name: str) -> DataFrame:
        return tables[name].filter(F.col("ts_update_dlk") >= F.lit(since)) if since else tables[name]

    lines = IN.pending_schedule_lines(recent("purchase_orders"), p).select("ebeln", "ebelp", "matnr", "werks").distinct()
    lines = lines.join(recent("purchase_orders").select("ebeln", "ebelp", "ts_update_dlk"), ["ebeln", "ebelp"])
    stores = recent("stores").select("werks", "ts_update_dlk")
    sources = [
        recent("assortment"),
        recent("stock_positions").filter(F.col("stock_type") == F.lit(p.stock_type)),
        ST.sales_of_day(recent("stock_movements"), p).withColumnRenamed("last_update", "ts_update_dlk"),
        A.reservations_in_horizon(recent("customer_reservations"), p),
        IN.credit_to_sale_articles(lines.select(*PAIR, "ts_update_dlk"), tables["article_master"], p),
        tables["assortment"].select(*PAIR).distinct().join(stores, "werks"),
    ]
    rows = None
    for source in sources:
        part = source.select(*PAIR, "ts_update_dlk")
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy(*PAIR).agg(F.max("ts_update_dlk").alias("last_change"))


def withdrawn_promises(published: DataFrame, run: DataFrame, p: AtpParams) -> DataFrame:
    """Stock that the published table promises for a day of the horizon and the run (``atp`` arrays per pair) doesn't.

    A published row counts from its own ``n_date``, so rows of older runs are
    taken for the calendar days they meant.
    """
    age = F.datediff(F.lit(p.run_day), local_day("n_date", p.zone))
    days = F.sequence(F.lit(0), F.lit(p.horizon + 1))
    old = published.select(*PAIR, published_series().alias("_all"), age.alias("_age")).select(
        *PAIR, F.transform(days, lambda k: F.get("_all", k + F.col("_age"))).alias("_old"))
    both = old.join(run.select(*PAIR, "atp"), PAIR, "left").select(*PAIR, "atp", F.posexplode("_old").alias("k", "promised"))
    lost = both.filter((F.col("promised") > 0) & (F.col("atp").isNull() | (F.get("atp", F.col("k")) == 0)))
    return lost.select(*PAIR, F.date_add(F.lit(p.run_day), F.col("k")).alias("day"), "promised",
                       F.when(F.col("atp").isNull(), "not_in_run").otherwise("no_stock").alias("reason"))


SETTINGS = ("id long, max_nsp double, min_nsp double, max_nst double, min_nst double, "
            "rotation_pct map<string, double>, horizon int")


def stored_settings(settings: DataFrame, p: AtpParams) -> DataFrame:
    """The rows of job ``atp`` as columns; days beyond the longest horizon are cut."""
    rows = []
    for row in settings.filter("job = 'atp' and value is not null").select("id", "value").collect():  # a few rows of a settings table
        v = json.loads(row["value"])
        pct = {name: float(v[f"rotation_art_{key}"]) for name, key in (("a+", "aa"), ("a", "a"), ("b", "b"), ("c", "c"))}
        bounds = [float(v[c]) for c in ("max_nsp", "min_nsp", "max_nst", "min_nst")]
        rows.append((row["id"], *bounds, pct, p.with_horizon(int(v["day_project"])).horizon))
    return settings.sparkSession.createDataFrame(rows, SETTINGS)


def promises_by_settings(inputs: DataFrame, levels: DataFrame, settings: DataFrame, p: AtpParams) -> DataFrame:
    """Promises of every pair under every row of settings, in one plan: ``id``, pair, unit, sector, ``is_pp`` and ``atp``.

    ``inputs`` are those of the projection at the longest horizon, with
    arrivals that no service level has scaled yet; ``levels`` holds the levels
    in force.  Settings are data, so new rows need no new plan.
    """
    job = F.lit("atp").alias("job")
    rows = inputs.join(levels.select(*PAIR, "nsp", "nst"), PAIR, "left").withColumn("job", job)
    s = rows.join(F.broadcast(settings.withColumn("job", job)), "job")
    level = lambda name, default: F.when(F.col(name).between(F.col(f"min_{name}"), F.col(f"max_{name}")), F.col(name)).otherwise(F.lit(default))
    share = (level("nsp", p.default_nsp) / F.lit(100.0)) * (level("nst", p.default_nst) / F.lit(100.0))
    pct = F.coalesce(F.try_element_at("rotation_pct", F.lower("rotation")), F.try_element_at("rotation_pct", F.lit(p.default_rotation)))
    s = s.withColumn("_share", share).withColumns({"pct": pct, "arr": F.transform("arr", lambda x: x * F.col("_share"))})
    return A.atp_fold(s, p).select("id", *PAIR, "unidad_medida", "sector", "is_pp", F.slice("atp", F.lit(1), F.col("horizon") + 2).alias("atp"))
