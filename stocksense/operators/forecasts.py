"""Sales forecasts: choice per day and the daily planning base."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksense.config import AtpParams
from stocksense.functions.dates import day_offset, local_day, local_midnight
from stocksense.operators.series import array_to_long, elem, long_to_array
from stocksense.operators.stock import PAIR, latest_assortment_row, service_levels_in_force

STORE_KIND = "store"
PLATFORM_KIND = "platform"


def forecast_choice(forecasts: DataFrame, p: AtpParams, first: int, last: int, partitions: int | None = None,
                    pairs: DataFrame | None = None) -> DataFrame:
    """One chosen forecast per (matnr, werks, day_offset) for offsets first..last.

    A store row is worth its promotion forecast when non-zero, else its
    regular one; a platform row its regular one; nulls count 0.  Store rows
    win over platform rows and the least value wins among equals, which
    also settles repeated keys.  The local-day window becomes constant
    instant bounds on ``date_sale`` that reach the Parquet scan.

    Few rows share a key, so combining them before the shuffle would hold
    nearly all rows of a task in memory.  With ``partitions``, they are
    shuffled by pair first, into that many.

    With ``pairs``, only their forecasts are chosen.  The others are left out
    after that shuffle, which serves the match too.  A task looks rows up in a
    hash table of its pairs, so it needn't sort them.
    """
    lo = local_midnight(p.run_day + dt.timedelta(days=first), p.zone)
    hi = local_midnight(p.run_day + dt.timedelta(days=last + 1), p.zone)
    kind = F.col("forecast_kind")
    f = forecasts.filter((F.col("date_sale") >= lo) & (F.col("date_sale") < hi) & kind.isin(STORE_KIND, PLATFORM_KIND))
    value = F.when(
        kind == F.lit(STORE_KIND),
        F.coalesce(F.nullif(F.col("promo_sales_forecast"), F.lit(0.0)), F.col("regular_sales_forecast"), F.lit(0.0)),
    ).otherwise(F.coalesce(F.col("regular_sales_forecast"), F.lit(0.0)))
    is_store = kind == F.lit(STORE_KIND)
    f = f.select(*PAIR, day_offset(local_day("date_sale", p.zone), p.run_day).alias("day_offset"),
                 F.when(is_store, value).alias("_store"), F.when(~is_store, value).alias("_platform"))
    if partitions and pairs is not None:
        # Below its own number of partitions for joins, Spark would shuffle the forecasts once more.
        partitions = max(partitions, int(forecasts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        pairs = pairs.select(*PAIR).repartition(partitions, *PAIR)
    if partitions:
        f = f.repartition(partitions, *PAIR)
    if pairs is not None:
        # Spark would move a semi join before the shuffle.  A pair that comes twice changes no minimum.
        f = f.join(pairs.select(*PAIR).hint("shuffle_hash"), PAIR)
    # Two plain minimums keep the aggregate hash-based: any store row gives a
    # non-null store minimum, which wins.
    g = f.groupBy(*PAIR, "day_offset").agg(F.min("_store").alias("_s"), F.min("_platform").alias("_p"))
    return g.select(*PAIR, "day_offset", F.coalesce("_s", "_p").alias("forecast"))


def forecast_series(forecasts: DataFrame, p: AtpParams, partitions: int | None = None,
                    pairs: DataFrame | None = None) -> DataFrame:
    """Chosen forecast per pair and day offset 0..102 (missing days absent)."""
    return forecast_choice(forecasts, p, 0, p.forecast_days - 1, partitions, pairs)


def sale_article_filter(indicator, p: AtpParams):
    """Sale articles: indicator null or one of the sale indicators."""
    c = F.col(indicator)
    return c.isNull() | c.isin(*p.sale_indicators)


def planned_pairs(assortment: DataFrame, articles: DataFrame, p: AtpParams) -> DataFrame:
    """The rows of :func:`planning_base` before their forecasts are added."""
    active = latest_assortment_row(
        assortment.filter(F.col("mmsta") == F.lit("Z2")).select(
            *PAIR, "rotation", "nsp", "ts_nsp", "nst", "ts_nst", "ts_update_dlk"))
    arts = articles.select("matnr", "sector", F.col("meins").alias("unidad_medida"), "zzlogistical_mat")
    base = active.join(arts, "matnr", "left").filter(sale_article_filter("zzlogistical_mat", p))
    return service_levels_in_force(base, p)


def planning_base(assortment: DataFrame, articles: DataFrame, forecasts: DataFrame, p: AtpParams,
                  partitions: int | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """Daily planning base: one row per active sale article and store.

    Active assortment pairs (status exactly Z2) keep sale articles and those
    missing from the article master.  Service levels count only when valid
    from before local midnight of the run day.  ``sales_forecast`` holds 103
    daily forecasts (element k is day N+k, null when the day has none) and
    is null when the pair has no forecast at all.  ``partitions`` is how many
    the forecasts are shuffled into.  With ``pairs``, the base has no others,
    and forecasts that it doesn't need leave early.
    """
    if pairs is not None:
        assortment = assortment.join(pairs, PAIR, "left_semi")
    base = planned_pairs(assortment, articles, p)
    needed = None if pairs is None else base
    # Shuffled by pair, forecasts need no other shuffle for their choice, their series or the join.
    series = long_to_array(forecast_series(forecasts, p, partitions, needed), PAIR, "day_offset", "forecast",
                           0, p.forecast_days - 1, fill=None, out="sales_forecast")
    return base.join(series, PAIR, "left").select(
        *PAIR,
        F.lit(p.run_day).alias("date_sale"),
        "sector",
        "unidad_medida",
        "nsp",
        "nst",
        "rotation",
        "sales_forecast",
    )


def align_planning_base(base: DataFrame, p: AtpParams) -> DataFrame:
    """Forecasts of a planning base aligned so element 0 is the run day.

    A base built on the run day is used as is; one built the day before is
    shifted one day left; bases of other days are dropped.  Nulls become 0
    and the result covers day offsets 0..D+1, as ``forecast`` per pair.
    """
    shift = F.datediff(F.lit(p.run_day), F.col("date_sale"))
    d = p.horizon
    b = base.filter(shift.isin(0, 1)).withColumn("_shift", shift)
    aligned = F.transform(
        F.sequence(F.lit(0), F.lit(d + 1)),
        lambda k: F.coalesce(elem(F.col("sales_forecast"), k + F.col("_shift")), F.lit(0.0)),
    )
    return b.select(*PAIR, aligned.alias("forecast"))


def align_planning_base_long(base: DataFrame, p: AtpParams) -> DataFrame:
    return array_to_long(align_planning_base(base, p), PAIR, "forecast", 0, "forecast")


def previous_day(p: AtpParams) -> AtpParams:
    return replace(p, run_day=p.run_day - dt.timedelta(days=1))


def forecast_local_days(forecasts: DataFrame, p: AtpParams) -> DataFrame:
    """Each forecast row with its local day, offset from N and midnight check."""
    day = local_day("date_sale", p.zone)
    return forecasts.select(
        *PAIR, "forecast_kind", "date_sale",
    ).withColumn("local_day", day).select(
        *PAIR, "forecast_kind", "date_sale", "local_day",
        day_offset("local_day", p.run_day).alias("day_offset"),
        (F.col("date_sale") == local_midnight("local_day", p.zone)).alias("at_midnight"),
    )
