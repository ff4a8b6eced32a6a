"""The format and feature stages over a small landing folder with results worked out by hand."""

from __future__ import annotations

import json
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from parcela.plans import features as FE
from parcela.plans import formatting as FMT
from parcela.plans import landing as L
from parcela.plans import presets as P
from parcela.plans import training as TR
from parcela.streaming import incidents as IS

HEADER = "Codi_Incident,Descripcio_Incident,Codi_districte,Nom_districte,Codi_barri,Nom_barri,NK_Any,Mes_any,Nom_mes,Numero_incidents_GUB"
WEST, EAST = {"longitude": 2.13, "latitude": 41.4}, {"longitude": 2.20, "latitude": 41.4}


def square(west: int, east: int) -> str:
    return json.dumps([[[west, 4578000], [east, 4578000], [east, 4590000], [west, 4590000], [west, 4578000]]])


def listing(code: str, place: dict, folder: str = "2020_05_22_listings", **values) -> dict:
    usual = dict(
        propertyCode=code, snapshot=folder, loaded_at=datetime(2022, 1, 1), numPhotos=7, floor="2", price=300000.0,
        propertyType="flat", size=80.0, exterior=True, rooms=3, bathrooms=1, municipality="Barcelona",
        neighborhood="as the site has it", distance="500", hasVideo=False, status="good", hasLift=True, hasPlan=True,
    )
    return usual | place | values


LISTINGS = [
    listing("a", WEST),
    listing("a", WEST),  # an exact repeat
    listing("b", EAST, floor="5", status="renew", hasLift=False, price=200000.9),
    listing("c", WEST, floor="bj", status="newdevelopment"),  # no number: the mean of 2, 5, 9 and 2 is 4.5
    listing("d", EAST, floor="9", hasLift=None),
    listing("e", EAST, status="None"),
    listing("f", WEST, municipality="barcelona"),
    listing("g", WEST, folder="2019_05_22_listings"),
    listing("h", EAST, folder="2021_05_22_listings", floor=None),  # no income figures for the year
    listing("i", WEST, folder="undated"),
]
LINES = [
    ("one.csv", 0, HEADER),
    ("one.csv", 1, "01,Noise,1,D,1,West,2020,1,Gener,4"),
    ("one.csv", 2, "01,Noise,1,D,1,West,2020,2,Febrer,5"),
    ("one.csv", 3, "01,Noise,1,D,1,West,2020,2,Febrer,5"),  # an exact repeat
    ("one.csv", 4, "02,Fire,1,D,1,West,2020,2,Febrer,1"),
    ("one.csv", 5, "too,short"),
    ("two.csv", 0, HEADER.replace("NK_Any,Mes_any", "Mes de any,NK Any")),
    ("two.csv", 1, "01,Noise,1,D,2,East,3,2020,Febrer,7"),
    ("two.csv", 2, "01,Noise,1,D,2,East,3,2021,Febrer,8"),
]
TOTALS = {("West", 2020, 10), ("East", 2020, 7), ("East", 2021, 8)}


@pytest.fixture(scope="module")
def city(spark, small, tmp_path_factory) -> str:
    return land(spark, small, str(tmp_path_factory.mktemp("city")), LISTINGS)


def land(spark, small: str, folder: str, listings: list[dict]) -> str:
    """Writes the listings and the other landing tables to the folder."""
    crs = P.BOUNDARY_CRS
    tables = {
        P.LISTINGS: listings,
        P.INCOME: [
            dict(neigh_name="West", district_id=1, info=[dict(year=2015, pop=100, RFD=90.5), dict(year=2014, pop=99, RFD=80.0)]),
            dict(neigh_name="East", district_id=1, info=[dict(year=2015, pop=200, RFD=120.0)]),
        ],
        P.INCIDENT_LINES: [dict(file_name=name, line_no=n, line=line) for name, n, line in LINES],
        P.BOUNDARIES: [
            dict(feature_id=1, TIPUS_UA="BARRI", NOM="West", district_code=1, geometry_type="Polygon", coordinates=square(424000, 430000), crs=crs),
            dict(feature_id=2, TIPUS_UA="BARRI", NOM="East", district_code=1, geometry_type="MultiPolygon", coordinates=f"[{square(430000, 436000)}]", crs=crs),
            dict(feature_id=3, TIPUS_UA="DISTRICTE", NOM="All", district_code=1, geometry_type="Polygon", coordinates=square(424000, 436000), crs=crs),
        ],
        P.LOOKUPS: [dict(file_name="a.json", record='{"_id": "1", "district": "D"}'), dict(file_name="a.json", record='{"_id": "2", "district": "E"}')],
    }
    for name, rows in tables.items():
        schema = spark.read.parquet(f"{small}/{name}.parquet").schema
        full = [{field: row.get(field) for field in schema.names} for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def codes(frame) -> list[str]:
    return sorted(row.propertyCode for row in frame.select("propertyCode").collect())


def test_feature_table(spark, city):
    found = FE.feature_table(spark, city)
    assert found.columns == [
        "propertyCode", "bathrooms", "distance", "exterior", "floor", "hasLift", "hasPlan", "hasVideo", "neighborhood",
        "numPhotos", "price", "propertyType", "rooms", "size", "status", "year", "nof_incidents", "pop", "RFD",
    ]
    expected = [
        ("a", 1, 500, 1, 2, 1, 1, 0, "West", 7, 300000, "flat", 3, 80, 3, 2020, 10, 100, 90),
        ("b", 1, 500, 1, 5, 0, 1, 0, "East", 7, 200000, "flat", 3, 80, 2, 2020, 7, 200, 120),
        ("c", 1, 500, 1, 4, 1, 1, 0, "West", 7, 300000, "flat", 3, 80, 1, 2020, 10, 100, 90),
    ]
    assert sorted(map(tuple, found.collect())) == expected
    assert FE.feature_table(spark, city).count() == 3  # a second run replaces the first
    assert list(map(tuple, FE.preview_rows(spark, city).collect())) == expected
    assert list(map(tuple, FE.preview_rows(spark, city, 1).collect())) == expected[:1]


def test_format_zone(spark, city):
    assert {tuple(row) for row in FMT.format_zone(spark, city).collect()} == {("listings", 8), ("income", 3), ("incidents", 4), ("lookups", 2)}
    listings = {row.propertyCode: (row.neighborhood, row.year) for row in FMT.format_listings(spark, city).collect()}
    assert listings == {
        "a": ("West", 2020), "b": ("East", 2020), "c": ("West", 2020), "d": ("East", 2020), "e": ("East", 2020),
        "f": ("West", 2020), "g": ("West", 2019), "h": ("East", 2021),
    }
    reported = {tuple(row) for row in L.scan_skip_corrupt(spark, city).collect()}
    assert reported == {("listings", "undated", None, "undated_folder", 1), ("incidents", "one.csv", 5, "field_count", 1)}


def test_row_filters(spark, city):
    assert codes(L.filter_years(spark, city)) == list("abcdefh")
    assert codes(L.filter_equals(spark, city)) == list("abcdegh")
    assert codes(L.drop_missing_rows(spark, city)) == list("abcfgh")


def test_joins_with_yearly_figures(spark, city):
    incidents = FE.enrich_with_aggregate_query(spark, city)
    assert {row.propertyCode: row.nof_incidents for row in incidents.collect()} == dict(a=10, b=7, c=10, d=7, e=7, f=10, h=8)
    income = FE.enrich_with_dimension_query(spark, city)
    assert {row.propertyCode: (row.pop, row.RFD) for row in income.collect()} == {
        **dict.fromkeys("acf", (100, 90.5)), **dict.fromkeys("bde", (200, 120.0)), "g": (99, 80.0)
    }


def test_polygons_and_documents(spark, city):
    found = {row.feature_id: row.polygons for row in L.scan_polygons(spark, city).collect()}
    corners = [tuple(vertex) for vertex in found[2][0][0]]
    assert [len(parts) for parts in found.values()] == [1, 1, 1]
    assert corners == [(430000, 4578000), (436000, 4578000), (436000, 4590000), (430000, 4590000), (430000, 4578000)]
    documents = {row.neigh_name: row for row in L.rows_to_json(spark, city).collect()}
    assert json.loads(documents["East"].doc) == {"neigh_name": "East", "district_id": 1, "info": [{"year": 2015, "pop": 200, "RFD": 120.0}]}
    assert documents["East"].district_name is None and documents["West"].info[1].pop == 99


def test_fitted_models_can_be_used_again(spark, small, tmp_path):
    sizes = {str(i): 60.0 + 40 * (i % 2) for i in range(60)}
    listings = [listing(code, WEST, size=size, price=1000 * size) for code, size in sizes.items()]
    folder = land(spark, small, str(tmp_path), listings)
    fitted = TR.fit_decision_tree(spark, folder, max_depth=2).first()
    assert tuple(fitted) == (2, 1, 3, 0.0)  # the size alone sets the price
    scored = TR.score_new_listings(spark, folder, P.zones(spark, folder), 1, P.FEATURE_YEARS, TR.TREE).collect()
    assert {row.propertyCode: row.prediction for row in scored} == {code: 1000 * size for code, size in sizes.items()}


def test_incident_lines_may_arrive_apart_from_their_header(spark, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("rows", "totals", "quarantine", "checkpoint")]
    schema = "file_name string, line_no bigint, line string"
    # The header of the first file comes before most of its lines, that of the second after them.
    parts = [LINES[:2], LINES[7:8], LINES[2:6] + LINES[8:], LINES[6:7], [(None, 3, "a,b")]]
    for part in parts:
        frame = spark.createDataFrame(part, schema)
        frame.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        IS.maintain_totals(spark, f"{tmp_path}/landing", frame.schema, *paths)
    assert {tuple(row) for row in IS.current_totals(spark, paths[1]).collect()} == TOTALS
    rejected = spark.read.parquet(paths[2]).select("entry", F.col("line_no").cast("int"))
    assert {tuple(row) for row in rejected.collect()} == {("one.csv", 5), (None, 3)}


def test_lines_are_matched_to_files_by_distinct_names(spark, tmp_path):
    lines = spark.createDataFrame([("a.csv", 0, "x"), ("a.csv", 1, "1")], "file_name string, line_no bigint, line string")
    ready = IS.lines_with_headers(spark, lines, 0, f"{tmp_path}/headers", f"{tmp_path}/waiting")
    plan = ready._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[(file_name#\d+)\], \[\1\]", plan)  # else a name per line is sent for the join
    assert sorted(row.line_no for row in ready.collect()) == [0, 1]
