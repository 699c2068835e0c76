"""Batch jobs write their tables, respect their guards and record their runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stocksense.config import AtpParams, RunContext
from stocksense.plans import addresses as AD
from stocksense.plans import atp as ATPQ
from stocksense.plans import jobs as J
from stocksense.sources.tables import read_table

N = dt.date(2026, 3, 16)


def test_atp_job_from_yesterdays_base(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    run = RunContext(clock=dt.datetime(2026, 3, 16, 5), user="atp_batch")
    base_path = J.run_planning_base(spark, data, scratch, AtpParams(run_day=N - dt.timedelta(days=1)), run, files=2)
    wide = spark.read.parquet(base_path)
    assert "sales_forecast_n102" in wide.columns and wide.select("date_sale").distinct().count() == 1
    table = J.run_available_to_promise(spark, data, scratch, AtpParams(run_day=N), run, planning_base_path=base_path)
    out = table.read(spark)
    assert out.count() == wide.count()
    # Past N+D+1 the published series is null; insert audit copies the update audit.
    assert out.filter(F.col("stock_atp_n16").isNotNull()).count() == 0
    assert out.filter(F.col("stock_atp_n15").isNull()).count() == 0
    assert out.filter(F.col("ts_insert_dlk") != F.col("ts_update_dlk")).count() == 0
    assert {r.n_date for r in out.select("n_date").distinct().collect()} == {dt.datetime(2026, 3, 15, 23)}
    # Rerunning upserts: same keys, one more version.
    J.run_available_to_promise(spark, data, scratch, AtpParams(run_day=N), run, planning_base_path=base_path)
    assert table.read(spark).count() == out.count() and table.latest_version(spark) == 2
    log = J._run_log(scratch).read(spark).collect()
    assert sorted(r.id_process for r in log) == ["planning_base", "stock_atp"]
    assert all(r.last_execution_date <= r.init_write_date <= r.finish_write_date for r in log)


def test_atp_job_matches_query(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    run = RunContext(clock=dt.datetime(2026, 3, 16, 5), user="atp_batch")
    table = J.run_available_to_promise(spark, data, scratch, AtpParams(run_day=N), run)
    wide = {(r.matnr, r.werks): r for r in table.read(spark).collect()}
    for r in ATPQ.available_to_promise(spark, data).collect():
        name = "stock_atp_n" if r.day_offset == 0 else f"stock_atp_n{r.day_offset}"
        assert wide[(r.matnr, r.werks)][name] == pytest.approx(r.atp)


def test_street_ingestion_and_masters(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.01")
    lines = read_table(spark, data, "street_lines")
    run = RunContext(clock=dt.datetime(2026, 3, 16, 5), user="streets")
    res = J.run_ingest_streets(spark, lines, scratch, run)
    assert res["street_map_version"] == 1
    smap = J.VersionedTable(os.path.join(scratch, "zip_codes_street_map"), J.STREET_MAP_SCHEMA).read(spark)
    assert smap.filter(F.col("numbering").isNull()).count() == 0
    hist = spark.read.parquet(os.path.join(scratch, "history", "street_stretches"))
    assert {"year", "month"} <= set(hist.columns)
    # Loading the same delivery again is stale (its oldest rows predate the map): nothing changes.
    run2 = RunContext(clock=dt.datetime(2026, 3, 17, 5), user="streets")
    with pytest.raises(J.GuardFailed):
        J.run_ingest_streets(spark, lines, scratch, run2)
    table = J.VersionedTable(os.path.join(scratch, "zip_codes_street_map"), J.STREET_MAP_SCHEMA)
    assert table.latest_version(spark) == 1
    masters = J.run_address_masters(spark, smap, read_table(spark, data, "region_provinces"), scratch, run2)
    assert masters == {"zip_codes": 1, "towns": 1}
    towns = J.VersionedTable(os.path.join(scratch, "towns"), J.T.StructType([])).path
    assert spark.read.parquet(towns + "/version=000000000001").filter(F.col("ts_insert_dlk") != F.lit(run2.clock)).count() == 0


def test_stale_or_mismatched_files_write_nothing(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.01")
    lines = read_table(spark, data, "street_lines")
    # The delivery of 2025-07 alone, then its street types dropped: dates can no longer agree.
    old_types = lines.filter(~F.col("file_name").startswith("VIAS-NAL.F26"))
    with pytest.raises(J.GuardFailed):
        J.run_ingest_streets(spark, old_types, scratch, RunContext(clock=dt.datetime(2026, 3, 16), user="s"))
    assert not os.path.exists(os.path.join(scratch, "history"))


def test_masters_report_streets_of_unknown_provinces(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    streets = AD.street_map_rows(spark, data).cache()
    lost = streets.filter("numbering is not null").groupBy("bland").count().orderBy(F.desc("count"), "bland").first()["bland"]
    regions = read_table(spark, data, "region_provinces").filter(F.col("regio") != lost)
    J.run_address_masters(spark, streets, regions, scratch, RunContext(clock=dt.datetime(2026, 3, 17), user="streets"))
    known = {(r.regio, r.spras, r.land1) for r in regions.collect()}
    towns, missed = set(), {}
    for r in streets.filter("numbering is not null").collect():
        if (r.bland, r.spras, r.land1) in known:
            towns.add((r.town_code, r.land1, r.spras))
        else:
            missed[r.bland, r.local_council_code] = missed.get((r.bland, r.local_council_code), 0) + 1
    report = spark.read.parquet(os.path.join(scratch, "unknown_provinces")).collect()
    assert {(r.bland, r.local_council_code): r.rows for r in report} == missed and any(k[0] == lost for k in missed)
    written = spark.read.parquet(os.path.join(scratch, "towns", "version=000000000001")).select("town_code", "land1", "spras").collect()
    assert {tuple(r) for r in written} == towns and len(written) == len(towns)


def test_address_masters_tells_the_size_of_each_table(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    missed = AD.unknown_province_streets(spark, data).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    want = {"zip_codes": AD.postcode_master(spark, data).count(), "towns": AD.town_master(spark, data).count(), "unknown_province_rows": missed}
    assert {r.master: r.rows for r in AD.address_masters(spark, data).collect()} == want
