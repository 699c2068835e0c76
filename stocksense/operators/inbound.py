"""Inbound supply from purchase orders, credited to sale articles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksense.config import AtpParams
from stocksense.functions.dates import yyyymmdd
from stocksense.operators.forecasts import sale_article_filter
from stocksense.operators.series import PAIR, long_to_array


def _not_flag(col: str, *flags: str):
    c = F.col(col)
    return c.isNull() | ~c.isin(*flags)


def open_order_lines(orders: DataFrame, p: AtpParams) -> DataFrame:
    """Order lines of allowed types that are not cancelled, returned or finally delivered."""
    keep = (
        F.col("bsart").isin(*p.order_types)
        & _not_flag("loekz", "X", "L")
        & _not_flag("retpo", "X")
        & _not_flag("elikz", "X")
    )
    return orders.filter(keep)


def schedule_window(p: AtpParams) -> tuple[str, str]:
    """[N-1, N+D+2) as yyyyMMdd texts: the days inbound supply can matter."""
    first = p.run_day - dt.timedelta(days=1)
    end = p.run_day + dt.timedelta(days=p.horizon + 2)
    return yyyymmdd(first), yyyymmdd(end)


def pending_schedule_lines(orders: DataFrame, p: AtpParams) -> DataFrame:
    """Schedule entries of open lines still expected in the projection window.

    The window is compared on the raw text and the inequality of ordered and
    delivered quantities is tested before any null is filled, so an entry
    with a null quantity drops.  Unparseable dates arrive on 1970-01-01.
    """
    lo, hi = schedule_window(p)
    lines = open_order_lines(orders, p).select("ebeln", "ebelp", "matnr", "werks", F.explode("schedule").alias("s"))
    s = F.col("s")
    kept = lines.filter((s.eindt >= F.lit(lo)) & (s.eindt < F.lit(hi)) & (s.wemng != s.menge))
    arrival = F.coalesce(F.try_to_date(s.eindt, "yyyyMMdd"), F.lit(dt.date(1970, 1, 1)))
    return kept.select(
        "ebeln", "ebelp", s.etenr.alias("etenr"), "matnr", "werks",
        arrival.alias("arrival"),
        F.greatest(F.lit(0.0), s.menge - s.wemng).alias("outstanding"),
    )


def inbound_by_day(orders: DataFrame, p: AtpParams) -> DataFrame:
    """Outstanding quantity per ordered article, store and arrival day.

    Each entry is floored at zero before summing, so an over-delivery never
    offsets another entry.
    """
    return pending_schedule_lines(orders, p).groupBy("matnr", "werks", "arrival").agg(
        F.sum("outstanding").alias("amount"))


def is_box(p: AtpParams):
    cond = None
    for mtart, attyp in p.box_types:
        c = F.col("mtart").eqNullSafe(F.lit(mtart)) & F.col("attyp").eqNullSafe(F.lit(attyp))
        cond = c if cond is None else cond | c
    return cond


def box_contents(articles: DataFrame, p: AtpParams) -> DataFrame:
    """One-level bill of materials: box article, list id, component and units per box."""
    boxes = articles.filter(is_box(p)).select("matnr", "stlnr", F.explode("components").alias("c"))
    return boxes.select("matnr", "stlnr", F.col("c.idnrk").alias("component"),
                        F.coalesce(F.col("c.menge"), F.lit(0.0)).alias("units"))


def article_credit_map(articles: DataFrame, p: AtpParams) -> DataFrame:
    """Article to the sale article its supply counts for, with the route."""
    mtart, attyp = p.single_parent_type
    sale = sale_article_filter("zzlogistical_mat", p)
    parent = (F.col("mtart") == F.lit(mtart)) & (F.col("attyp") == F.lit(attyp)) & F.col("zzsalesmaterial").isNotNull()
    credited = F.when(sale, F.col("matnr")).when(parent, F.col("zzsalesmaterial"))
    route = F.when(sale, F.lit("self")).when(parent, F.lit("parent"))
    return articles.filter(sale | parent).select("matnr", credited.alias("credited_matnr"), route.alias("route"))


def credit_to_sale_articles(lines: DataFrame, articles: DataFrame, p: AtpParams) -> DataFrame:
    """``lines`` with the sale articles that they count for, and the ``units`` of these that each piece gives.

    Sale articles credit themselves, single-parent purchase articles their
    sales parent, and boxes each component.  A box that is itself a sale
    article keeps both its own quantity and its components', all credited to
    the box.  Articles missing from the master drop.
    """
    rest = [c for c in lines.columns if c != "matnr"]
    direct = lines.join(article_credit_map(articles, p), "matnr").select(
        F.col("credited_matnr").alias("matnr"), *rest, F.lit(1.0).alias("units"))
    box_art = articles.filter(is_box(p)).select(
        "matnr", sale_article_filter("zzlogistical_mat", p).alias("box_is_sale"), F.explode("components").alias("c"))
    boxes = lines.join(box_art, "matnr").select(
        F.when(F.col("box_is_sale"), F.col("matnr")).otherwise(F.col("c.idnrk")).alias("matnr"),
        *rest, F.coalesce(F.col("c.menge"), F.lit(0.0)).alias("units"))
    return direct.unionByName(boxes)


def inbound_supply_series(orders: DataFrame, articles: DataFrame, p: AtpParams) -> DataFrame:
    """Outstanding supply per sale article, store and arrival offset -1..D+1.

    Pending quantities are first summed per ordered article, store and day
    (map-side), and only then credited to sale articles.
    """
    by_day = inbound_by_day(orders, p).select(
        "matnr", "werks", F.datediff("arrival", F.lit(p.run_day)).alias("day_offset"), "amount")
    return credit_to_sale_articles(by_day, articles, p).groupBy("matnr", "werks", "day_offset").agg(
        F.sum(F.col("amount") * F.col("units")).alias("amount"))


def effective_inbound_array(series: DataFrame, articles: DataFrame, factors: DataFrame, p: AtpParams) -> DataFrame:
    """Usable supply per pair as an array over offsets 0..D+1.

    Fresh goods (sector of the credited article equal to the fresh sector)
    count on their arrival day, all others one day later; both are scaled
    by the pair's service factor (1 when the pair has none).
    """
    d = p.horizon
    inb = long_to_array(series, PAIR, "day_offset", "amount", -1, d + 1, fill=0.0, out="inb")
    fresh = articles.select("matnr", (F.col("sector") == F.lit(p.fresh_sector)).alias("fresh"))
    j = inb.join(fresh, "matnr", "left").join(factors.select(*PAIR, "ns"), PAIR, "left")
    ns = F.coalesce(F.col("ns"), F.lit(1.0))
    is_fresh = F.coalesce(F.col("fresh"), F.lit(False))
    # inb[0] is offset -1, so offset k sits at index k+1 and the previous day at k.
    arr = F.transform(
        F.sequence(F.lit(0), F.lit(d + 1)),
        lambda k: F.when(is_fresh, F.element_at(F.col("inb"), k + 2)).otherwise(F.element_at(F.col("inb"), k + 1)) * ns,
    )
    return j.select(*PAIR, arr.alias("arrivals"))
