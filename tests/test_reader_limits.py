"""Rows that readers and operators once lost or mixed up: each is loaded, reported or kept apart."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.functions.digest import row_digest
from parcela.operators.union import widen
from parcela.plans import formatting, geography
from parcela.sources.csv_lines import field_count, parse_csv_lines


def test_lines_without_a_header_are_reported(spark):
    rows = [("a.csv", 0, "x,y"), ("a.csv", 1, "1,2"), ("b.csv", 1, "3,4")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    good, rejected = parse_csv_lines(lines, [("x", "string")], {"X": "x"})
    assert [r.x for r in good.collect()] == ["1"]
    assert [(r.file_name, r.fields, r.expected) for r in rejected.collect()] == [("b.csv", 2, None)]


def test_long_quoted_fields_are_counted(spark):
    line = 'a,"' + "x," * 50_000 + '""q""",b'
    assert spark.createDataFrame([(line,)], "line string").select(field_count(F.col("line"))).first()[0] == 3


def test_digests_do_not_depend_on_the_time_zone(spark):
    times = [(datetime.datetime(2021, 3, 28, hour, 30),) for hour in (2, 3)]
    frame = spark.createDataFrame(times, "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        assert frame.select(row_digest(frame)).distinct().count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_widening_keeps_digits():
    assert widen(T.LongType(), T.FloatType()) == T.DoubleType()
    assert widen(T.DecimalType(10, 2), T.DecimalType(8, 4)) == T.DecimalType(12, 4)


def test_formatted_lookups_keep_their_key(spark, small):
    found = formatting.format_lookups(spark, small)
    assert "_id" in found.columns
    assert found.select("_id").distinct().count() == found.count() == 90


def test_site_names_are_compared_in_normal_form(spark):
    lookups = spark.createDataFrame(
        [("1", "el raco", "El Racó"), ("2", "la font", "La Font")],
        "_id string, neighborhood_name string, neighborhood_reconciled string")
    rows = [("a", "EL RACO", "el Racó"), ("b", "la  font", "el Racó"), ("c", "nowhere", "el Racó"), ("d", None, "x"), ("e", "la font", None)]
    placed = spark.createDataFrame([(code, "s", site, polygon) for code, site, polygon in rows],
                                   "propertyCode string, snapshot string, site_neighborhood string, polygon_neighborhood string")
    found = {r.propertyCode: (r.canonical, r.site_wrong) for r in geography.mismatches(placed, lookups).collect()}
    assert found == {"a": ("El Racó", False), "b": ("La Font", True), "c": (None, None), "d": (None, None), "e": ("La Font", None)}
