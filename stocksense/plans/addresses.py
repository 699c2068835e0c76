"""Queries of the street-ingestion and address-master jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocksense.operators import streets as S
from stocksense.plans.common import tables


def _lines(spark, data_dir) -> DataFrame:
    (lines,) = tables(spark, data_dir, "street_lines")
    return lines


def _parsed(spark, data_dir, before_latest: bool = False) -> tuple[DataFrame, DataFrame]:
    lines = _lines(spark, data_dir)
    files = S.pick_files(S.candidate_files(lines), before_latest)
    stretches = S.parse_fixed_width(S.lines_of(lines, files, "stretches"), S.STRETCHES)
    types = S.parse_fixed_width(S.lines_of(lines, files, "types"), S.STREET_TYPES)
    return stretches, types


def _street_map(spark, data_dir, before_latest: bool = False) -> DataFrame:
    return S.street_map_rows(*_parsed(spark, data_dir, before_latest))


def latest_street_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stretches and street-types files and whether their dates agree."""
    return S.latest_street_files(_lines(spark, data_dir))


def parse_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed street-stretch fields of the latest stretches file."""
    return _parsed(spark, data_dir)[0]


def parse_street_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of the latest street-types file."""
    return _parsed(spark, data_dir)[1]


def street_map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street-map rows of the latest delivery."""
    return _street_map(spark, data_dir)


def street_history_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year-month partition of the stretches history."""
    return S.street_history_partitions(_parsed(spark, data_dir)[0])


def stale_street_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the latest stretches are older than the map built from the previous delivery."""
    return S.stale_load(_street_map(spark, data_dir, before_latest=True), _parsed(spark, data_dir)[0])


def _matched(spark, data_dir) -> DataFrame:
    (regions,) = tables(spark, data_dir, "region_provinces")
    return S.with_region(_street_map(spark, data_dir), regions)


def postcode_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per postcode and town."""
    return S.postcode_master(_matched(spark, data_dir))


def town_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per town."""
    return S.town_master(_matched(spark, data_dir))


def unknown_province_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street-map rows left out of the masters for lack of a region."""
    (regions,) = tables(spark, data_dir, "region_provinces")
    return S.unknown_province_streets(_street_map(spark, data_dir), regions)


def street_type_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named stretches of the latest file without a street type."""
    return S.street_type_misses(_street_map(spark, data_dir))


def previous_street_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street map built from the delivery before the latest one."""
    return _street_map(spark, data_dir, before_latest=True)


def ingest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street map after syncing the latest delivery onto the map of the previous one.

    Rows without a numbering are rejected before the merge; kept keys keep
    their insert audit, new keys get this run's, vanished keys are removed.
    """
    from pyspark.sql import functions as F

    from stocksense.functions.audit import stamp_audit
    from stocksense.operators.merge import sync_snapshot
    from stocksense.plans.reservations import AUDIT_CLOCK

    prev_clock = AUDIT_CLOCK.replace(month=1)
    stored = stamp_audit(previous_street_map(spark, data_dir).filter(F.col("numbering").isNotNull()),
                         prev_clock, "streets_batch")
    new = _street_map(spark, data_dir).filter(F.col("numbering").isNotNull())
    return sync_snapshot(stored, new, S.STREET_MAP_KEY, AUDIT_CLOCK, "streets_batch")


def address_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each address master and of the unknown-province report."""
    from pyspark.sql import functions as F

    matched = _matched(spark, data_dir)
    (regions,) = tables(spark, data_dir, "region_provinces")
    parts = [
        S.postcode_master(matched).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("zip_codes").alias("master"), "rows"),
        S.town_master(matched).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("towns").alias("master"), "rows"),
        S.unknown_province_streets(_street_map(spark, data_dir), regions).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows")).select(
            F.lit("unknown_province_rows").alias("master"), "rows"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
