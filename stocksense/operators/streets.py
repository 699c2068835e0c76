"""National street files turned into a street map and address masters.

Deliveries are fixed-width ISO-8859-1 text files: street stretches
(``TRAM-NAL.Fyymmdd``) and street types (``VIAS-NAL.Fyymmdd``).  Lines are
decoded and cut with ``substring``; a regular expression built from each
layout's digit and blank positions guards every line, and a single bad line
fails the load through ``raise_error`` in a filter, so nothing is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksense.config import BUSINESS_ZONE
from stocksense.functions.dates import local_day, parse_yyyymmdd_midnight
from stocksense.operators.runs import with_match

CHARSET = "ISO-8859-1"


@dataclass(frozen=True)
class FixedWidthLayout:
    """Line length, (start, end) runs that must be digits, blank positions and fields."""

    length: int
    digits: tuple[tuple[int, int], ...]
    blanks: tuple[int, ...]
    # (name, start, width, type); type "date" is yyyyMMdd at local midnight.
    fields: tuple[tuple[str, int, int, str], ...]

    def pattern(self) -> str:
        kinds = ["."] * self.length
        for a, b in self.digits:
            for i in range(a, b + 1):
                kinds[i - 1] = "[0-9]"
        for i in self.blanks:
            kinds[i - 1] = " "
        parts, prev, run = [], None, 0
        for k in kinds + [None]:
            if k == prev:
                run += 1
                continue
            if prev is not None:
                parts.append(prev if run == 1 else f"{prev}{{{run}}}")
            prev, run = k, 1
        return "(?s)^" + "".join(parts) + "$"


# Street stretches: 273 characters; positions are 1-based.
STRETCHES = FixedWidthLayout(
    length=273,
    digits=((1, 5), (14, 30), (48, 52), (54, 57), (62, 69), (79, 85), (161, 165), (191, 195), (258, 267), (269, 272)),
    blanks=(70,),
    fields=(
        ("bland", 1, 2, "string"),
        ("local_council_code", 3, 3, "string"),
        ("ine_modification_date", 62, 8, "date"),
        ("cun", 79, 7, "string"),
        ("town_name", 111, 25, "string"),
        ("street_code", 161, 5, "int"),
        ("street_name", 166, 25, "string"),
        ("zip_code", 258, 5, "string"),
        ("numbering_type", 263, 1, "string"),
        ("initial_number", 264, 4, "int"),
        ("initial_letter", 268, 1, "string"),
        ("end_number", 269, 4, "int"),
        ("end_letter", 273, 1, "string"),
    ),
)

# Street types: 108 characters.
STREET_TYPES = FixedWidthLayout(
    length=108,
    digits=((1, 10), (14, 21), (23, 27), (33, 33)),
    blanks=(22,),
    fields=(
        ("bland", 1, 2, "string"),
        ("local_council_code", 3, 3, "string"),
        ("ine_modification_date", 14, 8, "date"),
        ("street_code", 23, 5, "int"),
        ("street_type", 28, 5, "string"),
        ("street_type_position", 33, 1, "int"),
        ("street_name", 34, 50, "string"),
    ),
)

# File-name patterns of each kind of delivery.
FILE_KINDS = (("stretches", r"^TRAM-NAL\.F([0-9]{6})$"), ("types", r"^VIAS-NAL\.F([0-9]{6})$"))

# Numbering type codes of the street map.
NUMBERING = (("0", "SIN NÚMERO"), ("1", "IMPAR"), ("2", "PAR"))

STREET_MAP_KEY = ["spras", "land1", "bland", "local_council_code", "cun", "street_code", "zip_code", "numbering",
                  "initial_number", "end_number", "initial_letter", "end_letter"]


def decode_lines(lines: DataFrame, charset: str = CHARSET) -> DataFrame:
    """Binary lines to text in ``charset`` (the reader's own option does not transcode)."""
    return lines.withColumn("text", F.decode(F.col("value"), charset))


def _kind(name: Column) -> Column:
    expr = None
    for kind, pat in FILE_KINDS:
        expr = F.when(name.rlike(pat), F.lit(kind)) if expr is None else expr.when(name.rlike(pat), F.lit(kind))
    return expr


def _file_digits(name: Column) -> Column:
    return F.regexp_extract(name, r"\.F([0-9]{6})$", 1)


def candidate_files(lines: DataFrame) -> DataFrame:
    """Distinct file names of each kind with their line counts."""
    names = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    return names.withColumn("kind", _kind(F.col("file_name"))).filter(F.col("kind").isNotNull())


def pick_files(cands: DataFrame, before_latest: bool = False) -> DataFrame:
    """The greatest name of each kind (or the greatest dated before it).

    Returns exactly two rows (stretches, types) with the file date and
    whether both kinds carry the same date; a kind without a candidate
    fails the query, unless an earlier delivery is asked for.
    """
    c = cands.withColumn("digits", _file_digits(F.col("file_name")))
    if before_latest:
        latest = c.groupBy("kind").agg(F.max("digits").alias("_latest"))
        c = c.join(F.broadcast(latest), "kind").filter(F.col("digits") < F.col("_latest")).drop("_latest")
    best = c.groupBy().agg(*[
        F.max(F.when(F.col("kind") == F.lit(k), F.struct("file_name", "lines", "digits"))).alias(k)
        for k, _ in FILE_KINDS
    ])
    agree = F.col("stretches.digits") == F.col("types.digits")
    rows = best.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(k).alias("f"), agree.alias("dates_agree")) for k, _ in FILE_KINDS
    ])))
    # Part of the name itself, so that it fails even where only matching names are looked for.
    missing = F.raise_error(F.concat(F.lit("no street file of kind "), F.col("kind"))).cast("string")
    name = F.col("f.file_name") if before_latest else F.coalesce(F.col("f.file_name"), missing)
    digits = F.col("f.digits")
    file_date = F.make_date(F.lit(2000) + F.substring(digits, 1, 2).cast("int"),
                            F.substring(digits, 3, 2).cast("int"), F.substring(digits, 5, 2).cast("int"))
    return rows.select("kind", name.alias("file_name"), file_date.alias("file_date"),
                       F.col("f.lines").alias("lines"), "dates_agree")


def latest_street_files(lines: DataFrame) -> DataFrame:
    return pick_files(candidate_files(lines))


def parse_fixed_width(lines: DataFrame, layout: FixedWidthLayout, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Cut decoded lines into trimmed, typed fields; one bad line fails the load.

    When the lines come from :func:`lines_of`, the guard also reads the
    chosen file's line count, which keeps it above the file-selection join:
    only lines of the chosen file are checked.
    """
    t = decode_lines(lines)
    ok = (F.length("text") == F.lit(layout.length)) & F.col("text").rlike(layout.pattern())
    if "file_lines" in lines.columns:
        ok = ok | (F.col("file_lines") < F.lit(0))
    bad = F.raise_error(F.concat(F.lit("malformed fixed-width line "), F.col("line_no").cast("string"),
                                 F.lit(" of "), F.col("file_name")))
    t = t.filter(F.when(ok, F.lit(True)).otherwise(bad.cast("boolean")))
    cols = []
    for name, start, width, typ in layout.fields:
        raw = F.nullif(F.trim(F.substring("text", start, width)), F.lit(""))
        if typ == "int":
            raw = raw.cast("int")
        elif typ == "date":
            raw = parse_yyyymmdd_midnight(raw, zone)
        cols.append(raw.alias(name))
    return t.select(*cols)


def lines_of(lines: DataFrame, files: DataFrame, kind: str) -> DataFrame:
    """Lines of the chosen file of one kind (a one-row broadcast lookup)."""
    chosen = files.filter(F.col("kind") == F.lit(kind)).select("file_name", F.col("lines").alias("file_lines"))
    return lines.join(F.broadcast(chosen), "file_name")


def numbering(code: Column) -> Column:
    expr = None
    for k, v in NUMBERING:
        expr = F.when(code == F.lit(k), F.lit(v)) if expr is None else expr.when(code == F.lit(k), F.lit(v))
    return expr


def street_map_rows(stretches: DataFrame, types: DataFrame) -> DataFrame:
    """Named stretches with numbering, town code and street type (distinct rows)."""
    named = stretches.filter(F.col("street_name").isNotNull())
    ty = types.select("bland", "local_council_code", "street_code", "street_type", "street_type_position")
    j = named.join(ty, ["bland", "local_council_code", "street_code"], "left")
    return j.select(
        F.lit("S").alias("spras"), F.lit("ES").alias("land1"), "bland", "local_council_code", "cun", "street_code",
        "zip_code", numbering(F.col("numbering_type")).alias("numbering"), "initial_number", "end_number",
        F.coalesce("initial_letter", F.lit("")).alias("initial_letter"),
        F.coalesce("end_letter", F.lit("")).alias("end_letter"),
        F.concat("bland", "local_council_code", F.substring("cun", 1, 5)).alias("town_code"),
        "street_name", "town_name", "ine_modification_date", "street_type",
        (F.col("street_type_position") == F.lit(0)).alias("is_prefix_else_suffix"),
    ).distinct()


def history_partitions(df: DataFrame, date_col: str = "ine_modification_date", zone: str = BUSINESS_ZONE) -> DataFrame:
    """Add the year and month partition columns of a date, in the business zone."""
    d = local_day(date_col, zone)
    return df.withColumns({"year": F.year(d), "month": F.month(d)})


def street_history_partitions(stretches: DataFrame) -> DataFrame:
    return history_partitions(stretches).groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def stale_load(target_map: DataFrame, new_stretches: DataFrame, col: str = "ine_modification_date") -> DataFrame:
    """One row: the target's latest date, the load's earliest and whether the load is stale."""
    both = target_map.select(F.col(col).alias("_t"), F.lit(None).cast("timestamp").alias("_n")).unionByName(
        new_stretches.select(F.lit(None).cast("timestamp").alias("_t"), F.col(col).alias("_n")))
    agg = both.groupBy().agg(F.max("_t").alias("target_max"), F.min("_n").alias("new_min"))
    return agg.select("target_max", "new_min",
                      F.coalesce(F.col("new_min") < F.col("target_max"), F.lit(False)).alias("stale"))


def _regions(regions: DataFrame) -> DataFrame:
    return regions.select(F.col("regio").alias("bland"), "spras", "land1", "codauto")


def with_known_region(street_map: DataFrame, regions: DataFrame) -> DataFrame:
    """Numbered street-map rows with their province's region, and ``matched``: whether it has one."""
    return with_match(street_map.filter(F.col("numbering").isNotNull()), _regions(regions), ["bland", "spras", "land1"])


def with_region(street_map: DataFrame, regions: DataFrame) -> DataFrame:
    """Numbered street-map rows matched to their province's region."""
    return with_known_region(street_map, regions).filter("matched").drop("matched")


def postcode_master(matched: DataFrame) -> DataFrame:
    best = F.min(F.struct("bland", "codauto", "ine_modification_date")).alias("_b")
    return matched.groupBy("zip_code", "town_code", "land1").agg(best).select(
        "zip_code", "town_code", "land1", "_b.bland", "_b.codauto", "_b.ine_modification_date")


def town_master(matched: DataFrame) -> DataFrame:
    best = F.min(F.struct("bland", "codauto", "town_name", "ine_modification_date")).alias("_b")
    return matched.groupBy("town_code", "land1", "spras").agg(best).select(
        "town_code", "land1", "spras", "_b.bland", "_b.codauto", "_b.town_name", "_b.ine_modification_date")


def unknown_provinces(marked: DataFrame) -> DataFrame:
    """Rows per council that no master can take, of streets marked by ``with_known_region``."""
    return marked.filter("not matched").groupBy("bland", "local_council_code").agg(F.count(F.lit(1)).alias("rows"))


def unknown_province_streets(street_map: DataFrame, regions: DataFrame) -> DataFrame:
    """Numbered street-map rows per council whose province has no region."""
    return unknown_provinces(with_known_region(street_map, regions))


def street_type_misses(street_map: DataFrame) -> DataFrame:
    return street_map.filter(F.col("street_type").isNull()).groupBy(
        "bland", "local_council_code", "street_code").agg(F.count(F.lit(1)).alias("stretches"))
