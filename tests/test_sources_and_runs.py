"""Text deliveries in a legacy charset, latest-file choice and the incremental cut-off."""

import datetime as dt
import os

import pytest

from stocksense.operators.runs import join_with_orphans
from stocksense.sources import files as FL


def test_latin1_lines_survive(spark, scratch):
    for name, text in (("TRAM-NAL.F250701", "old"), ("TRAM-NAL.F260101", "PEÑÍSCOLA ÁVILA"),
                       ("TRAM-NAL.F260101.tmp", "x"), ("VIAS-NAL.F260101", "types")):
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write((text + "\n").encode("latin-1"))
    df = FL.read_latest_file(spark, scratch, r"TRAM-NAL\.F[0-9]{6}")
    assert [(r.file_name, r.text) for r in df.collect()] == [("TRAM-NAL.F260101", "PEÑÍSCOLA ÁVILA")]
    a, b = FL.read_paired_files(spark, scratch, r"TRAM-NAL\.F[0-9]{6}", r"VIAS-NAL\.F[0-9]{6}")
    assert b.first().text == "types"
    with pytest.raises(FileNotFoundError):
        FL.latest_file(spark, scratch, r"NOPE")


def test_join_with_orphans(spark):
    left = spark.createDataFrame([("01", "a"), ("51", "b")], "bland string, v string")
    right = spark.createDataFrame([("01", "x", "r")], "bland string, v string, codauto string")
    matched, orphans = join_with_orphans(left, right, ["bland"])
    assert [tuple(r) for r in matched.collect()] == [("01", "a", "r")]
    assert [tuple(r) for r in orphans.collect()] == [("51", "b")]
