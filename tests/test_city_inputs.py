"""Boundary files, monthly incident rates and the rules for names, types and coordinate systems, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.operators.spatial import nearest_polygon_join
from parcela.operators.union import union_by_name, widen
from parcela.plans import boundary_import as BI
from parcela.plans import formatting as FMT
from parcela.plans import geography as GEO
from parcela.plans import incident_rates as IR
from parcela.plans import landing as L
from parcela.plans import presets as P
from parcela.sources.landing_files import read_json_documents


def ring(x: float, y: float, side: float) -> list[list[float]]:
    x, y = 430_000 + x, 4_580_000 + y
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def feature(number: int, kind: str, shape: str, coordinates: list) -> dict:
    properties = {"TIPUS_UA": kind, "NOM": f"n{number}", "feature_id": number, "district_code": 3, "other": [1]}
    return {"geometry": {"coordinates": coordinates, "type": shape}, "type": "Feature", "properties": properties}


FEATURES = [
    feature(1, "BARRI", "Polygon", [ring(0, 0, 1000), ring(100, 100, 200)[::-1]]),
    feature(1, "BARRI", "Polygon", [ring(0, 0, 1000), ring(100, 100, 200)[::-1]]),
    feature(2, "BARRI", "MultiPolygon", [[ring(2000, 0, 100)[::-1]], [ring(3000, 0, 10)]]),
    feature(3, "PARC", "Polygon", [ring(0, 0, 5)]),
]


def boundary_file(folder, crs: str) -> str:
    text = {"features": FEATURES, "crs": {"type": "name", "properties": {"name": crs}}, "type": "FeatureCollection"}
    (folder / "layer.geojson").write_text(json.dumps(text, indent=2))
    return str(folder / "layer.geojson")


def test_boundary_file_gives_areas_and_a_layer(spark, tmp_path):
    path, root = boundary_file(tmp_path, P.BOUNDARY_CRS), str(tmp_path / "zones")
    for _ in range(2):  # a rerun replaces the layer
        found = {r.feature_id: r for r in BI.import_boundaries(spark, path, root).collect()}
    assert {i: (r.neighborhood, r.district_code, round(r.area_m2, 6)) for i, r in found.items()} == {
        1: ("n1", 3, 1000**2 - 200**2), 2: ("n2", 3, 100**2 + 10**2)}
    assert all(r.min_lon < r.max_lon and r.min_lat < r.max_lat and 41 < r.min_lat < 42 for r in found.values())
    table = BI.read_boundary_file(spark, path)
    points = spark.createDataFrame([(2.16 + i * 0.005, 41.36 + j * 0.002) for i in range(9) for j in range(9)], "x double, y double")
    placed = [sorted(nearest_polygon_join(points, layer, "x", "y").collect()) for layer in (BI.stored_layer(spark, root), FMT.neighbourhood_layer(table))]
    assert placed[0] == placed[1] and {r.feature_id for r in placed[0]} == {1, 2}


def test_other_coordinate_systems_are_rejected(spark, tmp_path):
    path = boundary_file(tmp_path, "urn:ogc:def:crs:EPSG::25830")
    with pytest.raises(Exception, match="25830"):
        BI.import_boundaries(spark, path, str(tmp_path / "zones")).collect()
    table = BI.read_boundary_file(spark, path)
    assert FMT.vertices_lonlat(table).count() > 0
    table.write.parquet(str(tmp_path / f"{P.BOUNDARIES}.parquet"))
    with pytest.raises(Exception, match="25830"):
        L.reproject_coordinates(spark, str(tmp_path)).collect()


def test_monthly_rates_over_the_whole_span(spark):
    columns = "Codi_Incident string, Nom_barri string, NK_Any int, Mes_any int, Numero_incidents_GUB int"
    rows = [("x", "el Raval", 2019, 11, 5), ("x", "el Raval", 2019, 11, 5), ("y", "EL  RAVAL", 2019, 11, 1), ("x", "Sants", 2020, 12, 2),
            ("x", "Sants", 2020, 12, None), ("z", "el Raval", 2020, 10, 4), ("x", "Nowhere", 2020, 1, 9), ("x", "Sants", 2020, 13, 9), ("x", None, 2020, 1, 9)]
    lookups = spark.createDataFrame([("1", "el raval", "El Raval"), ("2", "sants", "Sants")], "_id string, neighborhood_name string, neighborhood_reconciled string")
    dated = IR.dated_incidents(spark.createDataFrame(rows, columns), lookups).cache()
    assert {r.reason: r["count"] for r in dated.groupBy("reason").count().collect()} == {None: 5, "unknown_neighborhood": 2, "no_month": 1}
    income = spark.createDataFrame([("el raval", 2018, 2000, 1.0), ("el raval", 2020, 1000, 1.0), ("sants", 2021, 10, 1.0)], "neigh_name string, year long, pop long, RFD double")
    found = {(r.neighborhood, r.month): tuple(r)[2:] for r in IR.monthly_rates(dated.where("reason IS NULL"), income).collect()}
    assert len(found) == 2 * 14
    assert found["El Raval", dt.date(2019, 11, 1)] == (6, None, None)
    assert found["El Raval", dt.date(2020, 9, 1)] == (0, None, None)
    assert found["El Raval", dt.date(2020, 10, 1)] == (4, 10, 10.0)
    assert found["El Raval", dt.date(2020, 11, 1)] == (0, 4, 4.0)
    assert found["Sants", dt.date(2020, 12, 1)] == (2, 2, None)


def test_share_of_wrong_names(spark):
    rows = spark.createDataFrame([(True,), (False,), (False,), (None,)], "site_wrong boolean")
    assert tuple(GEO.wrong_share(rows).first()) == (3, 1, pytest.approx(1 / 3))
    assert tuple(GEO.wrong_share(rows.limit(0)).first()) == (0, 0, None)


def test_decimals_and_integers_keep_all_digits(spark):
    assert widen(T.DecimalType(10, 2), T.LongType()) == widen(T.LongType(), T.DecimalType(10, 2)) == T.DecimalType(21, 2)
    frames = [spark.sql("SELECT 9007199254740993L AS x"), spark.sql("SELECT 0.25BD AS x")]
    assert sorted(str(r.x) for r in union_by_name(frames).collect()) == ["0.25", "9007199254740993.00"]


def test_a_plus_in_a_file_name_stays(spark, tmp_path):
    (tmp_path / "a+b c.json").write_text('[{"x": 1}]')
    assert read_json_documents(spark, str(tmp_path), "x int").first().file_name == "a+b c.json"


def test_frequent_values_of_a_sparse_column_appear(spark, tmp_path):
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 50 == 0, F.when(F.col("id") % 3000 == 0, 7).otherwise(F.col("id"))).alias("numPhotos"), F.lit("1").alias("distance"))
    rows.write.parquet(str(tmp_path / f"{P.LISTINGS}.parquet"))
    found = {(r.column, r.value): r["count"] for r in L.approx_top_values(spark, str(tmp_path)).collect()}
    assert found == {("numPhotos", "7"): 14, ("distance", "1"): 40_000}
