"""End-to-end batch jobs that write their tables.

Each job reads its inputs from a folder of tables, computes with the
operators, writes through the sinks and records its run (start, write start,
write end).  Guards are single-row aggregates checked before any write, so
a failed guard writes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksense.config import AtpParams, RunContext
from stocksense.functions.audit import stamp_audit
from stocksense.functions.dates import local_midnight, utc_now
from stocksense.operators import atp as A
from stocksense.operators import forecasts as FC
from stocksense.operators import inbound as IN
from stocksense.operators import merge as M
from stocksense.operators import publishing as PB
from stocksense.operators import stock as ST
from stocksense.operators import streets as S
from stocksense.operators.runs import incremental_cutoff
from stocksense.operators.series import PAIR
from stocksense.sources.sinks import (RUN_LOG_SCHEMA, VersionedTable, publish_wide, record_run, write_history,
                                      write_snapshot)
from stocksense.sources.tables import partitions_for, read_table
from stocksense.session import use_utc

PLANNING_BASE_FILES = 70


def _run_log(out_root: str) -> VersionedTable:
    return VersionedTable(os.path.join(out_root, "run_log"), RUN_LOG_SCHEMA)


def run_planning_base(spark: SparkSession, data_dir: str, out_root: str, p: AtpParams, run: RunContext,
                      files: int = PLANNING_BASE_FILES) -> str:
    """Build the daily planning base and replace its snapshot table."""
    use_utc(spark)
    started = utc_now()
    base = FC.planning_base(read_table(spark, data_dir, "assortment"), read_table(spark, data_dir, "article_master"),
                            read_table(spark, data_dir, "forecasts"), p)
    keep = ["matnr", "werks", "date_sale", "sector", "unidad_medida", "nsp", "nst", "rotation"]
    wide = publish_wide(stamp_audit(base, run.clock, run.user), "sales_forecast", "sales_forecast_n",
                        p.forecast_days, keep=keep + ["ts_insert_dlk", "user_insert_dlk", "ts_update_dlk", "user_update_dlk"])
    path = os.path.join(out_root, "planning_base")
    write_start = utc_now()
    write_snapshot(wide, path, files=files)
    record_run(spark, _run_log(out_root), run.process_id or "planning_base", started, write_start, utc_now(), run.user)
    return path


def unpack_planning_base(wide: DataFrame, p: AtpParams) -> DataFrame:
    """Stored planning base to the array form, aligned so element 0 is the run day.

    Only bases built on the run day or the day before are used; the latter
    shifts one day left.
    """
    cols = [F.col("sales_forecast_n")] + [F.col(f"sales_forecast_n{i}") for i in range(1, p.forecast_days)]
    base = wide.withColumn("sales_forecast", F.array(*cols))
    shift = F.datediff(F.lit(p.run_day), F.col("date_sale"))
    base = base.filter(shift.isin(0, 1))
    aligned = F.slice(F.col("sales_forecast"), shift + F.lit(1), F.lit(p.forecast_days))
    return base.withColumn("sales_forecast", aligned)


ATP_WIDTH = PB.WIDTH
#: Clock and user of a comparison of settings.
SETTINGS_RUN = RunContext(clock=dt.datetime(2026, 3, 16, 6), user="atp_batch")


def atp_table_schema() -> T.StructType:
    fields = [T.StructField("matnr", T.StringType()), T.StructField("werks", T.StringType()),
              T.StructField("unidad_medida", T.StringType()), T.StructField("sector", T.StringType()),
              T.StructField("is_pp", T.BooleanType()), T.StructField("n_date", T.TimestampType())]
    fields += [T.StructField("ts_insert_dlk", T.TimestampType()), T.StructField("user_insert_dlk", T.StringType()),
               T.StructField("ts_update_dlk", T.TimestampType()), T.StructField("user_update_dlk", T.StringType())]
    fields += [T.StructField("stock_atp_n" if i == 0 else f"stock_atp_n{i}", T.DoubleType()) for i in range(ATP_WIDTH)]
    return T.StructType(fields)


def promise_arrays(tables: dict[str, DataFrame], p: AtpParams, since: dt.datetime | None = None,
                   base: DataFrame | None = None) -> DataFrame:
    """Promises per pair with ``last_change``, the time of the latest row behind them.

    With ``since``, only pairs with a row updated from then on are computed.
    ``base`` is a stored planning base, if there is one.
    """
    changed = PB.changed_pairs(tables, p, since)
    art, assortment = tables["article_master"], tables["assortment"]
    if base is None:
        forecasts = tables["forecasts"]
        base = FC.planning_base(assortment, art, forecasts, p, partitions_for(forecasts), changed if since else None)
    elif since:
        base = base.join(changed, PAIR, "left_semi")
    series = IN.inbound_supply_series(tables["purchase_orders"], art, p)
    arrivals = IN.effective_inbound_array(series, art, ST.service_factor(assortment, p), p)
    reserved = A.reservation_series_array(tables["customer_reservations"], p)
    arrays = A.available_to_promise_arrays(base, tables["stock_positions"], tables["stock_movements"], tables["stores"], p, reserved, arrivals)
    return arrays.join(changed, PAIR, "left")


def _publishable(arrays: DataFrame, p: AtpParams, run: RunContext, *more: str) -> DataFrame:
    """Promises laid out as rows of the ATP table; columns in ``more`` come first."""
    ts, user = F.lit(run.clock).cast("timestamp"), F.lit(run.user)
    rows = arrays.withColumns({"n_date": local_midnight(p.run_day, p.zone), "ts_update_dlk": ts, "user_update_dlk": user,
                               "ts_insert_dlk": ts, "user_insert_dlk": user})
    keep = [f.name for f in atp_table_schema().fields if not f.name.startswith("stock_atp_n")]
    return publish_wide(rows, "atp", "stock_atp_n", ATP_WIDTH, keep=[*more, *keep])


def published_by_settings(tables: dict[str, DataFrame], settings: DataFrame, published: DataFrame, p: AtpParams,
                          run: RunContext = SETTINGS_RUN) -> DataFrame:
    """For each row of settings (``id``), the published table after a run under it; pairs not in the run keep old values."""
    art, assortment = tables["article_master"], tables["assortment"]
    base = FC.planning_base(assortment, art, tables["forecasts"], p, partitions_for(tables["forecasts"]))
    levels = ST.service_levels_in_force(ST.latest_assortment_row(
        assortment.select(*PAIR, "nsp", "ts_nsp", "nst", "ts_nst", "ts_update_dlk")), p)
    series = IN.inbound_supply_series(tables["purchase_orders"], art, p)
    arrivals = IN.effective_inbound_array(series, art, levels.select(*PAIR, F.lit(1.0).alias("ns")), p)
    reserved = A.reservation_series_array(tables["customer_reservations"], p)
    inputs = A.atp_inputs(base, tables["stock_positions"], tables["stock_movements"], tables["stores"], p, reserved, arrivals)
    stored = PB.stored_settings(settings, p)
    wide = _publishable(PB.promises_by_settings(inputs, levels, stored, p), p, run, "id")
    # The same pairs are in every run, so what a run leaves alone is the same for all settings.
    left = M.vanished_keys(published, FC.planned_pairs(assortment, art, p), PAIR).withColumn("job", F.lit("atp"))
    left = left.join(F.broadcast(stored.select("id", F.lit("atp").alias("job"))), "job")
    return wide.unionByName(left.select(*wide.columns))


def run_available_to_promise(spark: SparkSession, data_dir: str, out_root: str, p: AtpParams, run: RunContext,
                             planning_base_path: str | None = None, refresh_after: list[str] | None = None) -> VersionedTable:
    """Compute ATP and upsert it into the ATP table; pairs not in this run keep old values.

    With ``refresh_after``, only pairs whose inputs changed since this job
    last ran are computed: all of them if it never did.  The list names the
    jobs whose writes may have been under way then.
    """
    use_utc(spark)
    started = utc_now()
    process, log = run.process_id or "stock_atp", _run_log(out_root)
    since = None
    if refresh_after is not None:
        since = incremental_cutoff(log.read(spark), process, refresh_after).first()["cutoff"]
    base = unpack_planning_base(spark.read.parquet(planning_base_path), p) if planning_base_path else None
    tables = {name: read_table(spark, data_dir, name) for name in (
        "assortment", "article_master", "stock_positions", "stock_movements", "purchase_orders", "customer_reservations", "stores",
        *(() if planning_base_path else ("forecasts",)))}
    wide = _publishable(promise_arrays(tables, p, since, base), p, run)
    table = VersionedTable(os.path.join(out_root, "stock_atp"), atp_table_schema())
    current = table.read(spark)
    nxt = (table.latest_version(spark) or 0) + 1
    write_start = utc_now()
    table.write(M.keyed_upsert(current, wide.select(*current.columns), PAIR), nxt)
    record_run(spark, log, process, started, write_start, utc_now(), run.user)
    return table


STREET_MAP_SCHEMA = T.StructType([
    T.StructField(c, t) for c, t in (
        ("spras", T.StringType()), ("land1", T.StringType()), ("bland", T.StringType()),
        ("local_council_code", T.StringType()), ("cun", T.StringType()), ("street_code", T.IntegerType()),
        ("zip_code", T.StringType()), ("numbering", T.StringType()), ("initial_number", T.IntegerType()),
        ("end_number", T.IntegerType()), ("initial_letter", T.StringType()), ("end_letter", T.StringType()),
        ("town_code", T.StringType()), ("street_name", T.StringType()), ("town_name", T.StringType()),
        ("ine_modification_date", T.TimestampType()), ("street_type", T.StringType()),
        ("is_prefix_else_suffix", T.BooleanType()), ("ts_insert_dlk", T.TimestampType()),
        ("user_insert_dlk", T.StringType()), ("ts_update_dlk", T.TimestampType()), ("user_update_dlk", T.StringType()))
])


class GuardFailed(RuntimeError):
    """A load guard failed; nothing was written."""


def run_ingest_streets(spark: SparkSession, lines: DataFrame, out_root: str, run: RunContext,
                       mode: str = "normal", zone: str = "Europe/Paris") -> dict:
    """Load the latest street files.

    ``normal``: both files' dates must agree and the stretches must not be
    older than the stored street map; then write the history and latest
    tables of both files and sync the street map (rows without a numbering
    are rejected before the merge).  ``stretches`` / ``types``: backfill that
    file's history only, without the date guards.
    """
    use_utc(spark)
    files = S.latest_street_files(lines)
    stretches = S.parse_fixed_width(S.lines_of(lines, files, "stretches"), S.STRETCHES)
    types = S.parse_fixed_width(S.lines_of(lines, files, "types"), S.STREET_TYPES)
    hist = os.path.join(out_root, "history")
    if mode == "stretches":
        write_history(stamp_audit(stretches, run.clock, run.user), os.path.join(hist, "street_stretches"),
                      "ine_modification_date", zone)
        return {"mode": mode}
    if mode == "types":
        write_history(stamp_audit(types, run.clock, run.user), os.path.join(hist, "street_types"),
                      "ine_modification_date", zone)
        return {"mode": mode}
    smap = VersionedTable(os.path.join(out_root, "zip_codes_street_map"), STREET_MAP_SCHEMA)
    stored = smap.read(spark)
    agree = files.agg(F.bool_and("dates_agree")).first()[0]
    if not agree:
        raise GuardFailed("stretches and street-types files carry different dates")
    stale = S.stale_load(stored, stretches).first()
    if stale.stale:
        raise GuardFailed(f"stretches older than the stored street map ({stale.new_min} < {stale.target_max})")
    stretches, types = stretches.persist(), types.persist()
    try:
        write_history(stamp_audit(stretches, run.clock, run.user), os.path.join(hist, "street_stretches"),
                      "ine_modification_date", zone)
        write_history(stamp_audit(types, run.clock, run.user), os.path.join(hist, "street_types"),
                      "ine_modification_date", zone)
        write_snapshot(stamp_audit(stretches, run.clock, run.user), os.path.join(out_root, "latest", "street_stretches"))
        write_snapshot(stamp_audit(types, run.clock, run.user), os.path.join(out_root, "latest", "street_types"))
        rows = S.street_map_rows(stretches, types)
        write_snapshot(rows.filter(F.col("numbering").isNull()), os.path.join(out_root, "rejects", "street_map"))
        new = rows.filter(F.col("numbering").isNotNull())
        synced = M.sync_snapshot(stored, new, S.STREET_MAP_KEY, run.clock, run.user)
        smap.write(synced, (smap.latest_version(spark) or 0) + 1)
    finally:
        stretches.unpersist()
        types.unpersist()
    return {"mode": mode, "street_map_version": smap.latest_version(spark)}


POSTCODE_KEY = ["zip_code", "town_code", "land1"]
TOWN_KEY = ["town_code", "land1", "spras"]


def run_address_masters(spark: SparkSession, street_map: DataFrame, regions: DataFrame, out_root: str,
                        run: RunContext) -> dict:
    """Build and sync the postcode and town masters; report unknown provinces.

    Streets are matched to regions once, for both masters and the report.
    """
    use_utc(spark)
    marked = S.with_known_region(street_map, regions).persist()
    matched, out = marked.filter("matched"), {}
    try:
        for name, frame, key in (("zip_codes", S.postcode_master(matched), POSTCODE_KEY),
                                 ("towns", S.town_master(matched), TOWN_KEY)):
            schema = T.StructType(frame.schema.fields + [
                T.StructField("ts_insert_dlk", T.TimestampType()), T.StructField("user_insert_dlk", T.StringType()),
                T.StructField("ts_update_dlk", T.TimestampType()), T.StructField("user_update_dlk", T.StringType())])
            table = VersionedTable(os.path.join(out_root, name), schema)
            synced = M.sync_snapshot(table.read(spark), frame, key, run.clock, run.user)
            v = (table.latest_version(spark) or 0) + 1
            table.write(synced, v)
            out[name] = v
        write_snapshot(S.unknown_provinces(marked), os.path.join(out_root, "unknown_provinces"))
    finally:
        marked.unpersist()
    return out
