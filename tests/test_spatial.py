"""Point-in-polygon, nearest-polygon assignment and reprojection.

The Spark job is compared with a brute-force NumPy version that measures every
point against every polygon, on hand-made shapes and on the landing tables.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcela.functions.geo import GRS80, UTM_FALSE_EASTING, UTM_SCALE, kruger_coefficients
from parcela.operators.spatial import nearest_polygon_join, polygon_layer
from parcela.plans import formatting as FMT
from parcela.plans import presets as P


def brute_force(points, polygons):
    """(id, distance) per point: even-odd containment, else least edge distance; lowest id on ties."""
    out = []
    for px, py in points:
        if px is None or py is None:
            out.append((None, None))
            continue
        best = None
        for pid, rings in sorted(polygons.items()):
            crossings, dmin = 0, math.inf
            for ring in rings:
                for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
                    if (y1 > py) != (y2 > py) and px < x1 + (x2 - x1) * (py - y1) / (y2 - y1):
                        crossings += 1
                    dx, dy = x2 - x1, y2 - y1
                    l2 = dx * dx + dy * dy
                    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / l2))
                    dmin = min(dmin, math.hypot(px - (x1 + t * dx), py - (y1 + t * dy)))
            d = 0.0 if crossings % 2 == 1 or dmin < 1e-12 else dmin
            if best is None or d < best[1]:
                best = (pid, d)
        out.append(best)
    return out


def _layer(spark, shapes):
    rows = [(pid, f"p{pid}", [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]]) for pid, rings in shapes.items()]
    df = spark.createDataFrame(rows, "id long, name string, polygons array<array<array<struct<x:double,y:double>>>>")
    return polygon_layer(df, "id", "name", "polygons")


SHAPES = {
    # unit square with a square hole in the middle
    1: [[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (1, 3), (3, 3), (3, 1), (1, 1)]],
    # neighbour sharing the edge x = 4
    2: [[(4, 0), (8, 0), (8, 4), (4, 4), (4, 0)]],
    # concave U shape with a notch opening upwards
    3: [[(0, 5), (6, 5), (6, 9), (4, 9), (4, 6), (2, 6), (2, 9), (0, 9), (0, 5)]],
    # small island polygon inside the hole of polygon 1
    4: [[(1.5, 1.5), (2.5, 1.5), (2.5, 2.5), (1.5, 2.5), (1.5, 1.5)]],
}
POINTS = [
    (0.5, 0.5),      # inside 1
    (4.0, 2.0),      # on the shared edge: 1 and 2 tie at 0, lowest id wins
    (1.2, 2.0),      # in the hole of 1, nearest is the hole ring or the island
    (3.0, 8.0),      # in the notch of 3, outside
    (100.0, -50.0),  # far away
    (2.0, 2.0),      # inside the island
    (None, 1.0),     # no coordinate
    (7.9, 3.9),      # inside 2
]


def test_hand_made_shapes_match_brute_force(spark):
    layer = _layer(spark, SHAPES)
    pts = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(POINTS)], "i int, x double, y double")
    got = nearest_polygon_join(pts, layer, "x", "y", distance_out="d").orderBy("i").collect()
    want = brute_force(POINTS, {k: [list(r) for r in v] for k, v in SHAPES.items()})
    for row, (pid, d) in zip(got, want):
        assert row["feature_id"] == pid, row
        if d is None:
            assert row["d"] is None
        else:
            assert row["d"] == pytest.approx(d, abs=1e-12)
    assert [r["feature_id"] for r in got[:2]] == [1, 1]
    assert got[3]["feature_id"] == 3 and got[3]["d"] == pytest.approx(1.0)


def test_one_row_out_per_row_in(spark):
    layer = _layer(spark, SHAPES)
    pts = spark.createDataFrame([(i % 3 * 1.0, i % 7 * 1.0) for i in range(500)], "x double, y double")
    assert nearest_polygon_join(pts, layer, "x", "y").count() == 500


def _forward_utm(lon, lat, zone=31):
    k = kruger_coefficients(*GRS80)
    f = 1 / GRS80[1]
    n = f / (2 - f)
    a1 = n / 2 - 2 * n * n / 3 + 5 * n ** 3 / 16
    a2 = 13 * n * n / 48 - 3 * n ** 3 / 5
    a3 = 61 * n ** 3 / 240
    phi, lam = np.radians(lat), np.radians(lon - (zone * 6 - 183))
    c = 2 * np.sqrt(n) / (1 + n)
    t = np.sinh(np.arctanh(np.sin(phi)) - c * np.arctanh(c * np.sin(phi)))
    xi = np.arctan2(t, np.cos(lam))
    eta = np.arctanh(np.sin(lam) / np.sqrt(1 + t * t))
    e = eta + sum(a * np.cos(2 * j * xi) * np.sinh(2 * j * eta) for j, a in ((1, a1), (2, a2), (3, a3)))
    nn = xi + sum(a * np.sin(2 * j * xi) * np.cosh(2 * j * eta) for j, a in ((1, a1), (2, a2), (3, a3)))
    return UTM_FALSE_EASTING + UTM_SCALE * k["A"] * e, UTM_SCALE * k["A"] * nn


def test_reprojection_inverts_forward_series(spark, small):
    verts = FMT.vertices_lonlat(P.read(spark, small, P.BOUNDARIES)).collect()
    src = FMT.scan_polygons_frame(FMT.dedup_rows(P.read(spark, small, P.BOUNDARIES))).collect()
    flat = {}
    for r in src:
        for pi, part in enumerate(r["polygons"]):
            for ri, ring in enumerate(part):
                for vi, v in enumerate(ring):
                    flat[(r["feature_id"], pi, ri, vi)] = (v["x"], v["y"])
    lon = np.array([v["lon"] for v in verts])
    lat = np.array([v["lat"] for v in verts])
    e, n = _forward_utm(lon, lat)
    xy = np.array([flat[(v["feature_id"], v["part"], v["ring"], v["vertex"])] for v in verts])
    assert len(verts) == len(flat)
    assert np.max(np.abs(e - xy[:, 0])) < 1e-3
    assert np.max(np.abs(n - xy[:, 1])) < 1e-3
    centre = spark.createDataFrame([(500000.0, 0.0)], "x double, y double")
    from parcela.functions.geo import utm_zone, reproject_polygons
    one = centre.select(reproject_polygons(F.array(F.array(F.array(F.struct("x", "y")))),
                                           utm_zone(F.lit("urn:ogc:def:crs:EPSG::25831"))).alias("p")).first()["p"]
    assert one[0][0][0]["x"] == pytest.approx(3.0, abs=1e-12)
    assert one[0][0][0]["y"] == pytest.approx(0.0, abs=1e-12)


def test_landing_points_match_brute_force(spark, medium):
    boundaries = P.read(spark, medium, P.BOUNDARIES)
    polys = FMT.neighbourhood_polygons(boundaries).collect()
    shapes = {r["feature_id"]: [[(v["x"], v["y"]) for v in ring] for part in r["polygons"] for ring in part] for r in polys}
    points = P.read(spark, medium, P.LISTINGS).select("longitude", "latitude").withColumn(
        "i", F.monotonically_increasing_id())
    got = nearest_polygon_join(points, FMT.neighbourhood_layer(boundaries), "longitude", "latitude",
                               distance_out="distance").orderBy("i").collect()
    want = brute_force([(r["longitude"], r["latitude"]) for r in got], shapes)
    assert len(got) == P.read(spark, medium, P.LISTINGS).count()
    mismatched = 0
    for r, (pid, d) in zip(got, want):
        if pid is None:
            assert r["feature_id"] is None and r["distance"] is None
            continue
        assert r["distance"] == pytest.approx(d, abs=1e-9)
        if r["feature_id"] != pid and d > 1e-7:
            mismatched += 1
    assert mismatched == 0


def test_grid_size_counts_every_copy_of_a_large_polygon(spark):
    from parcela.operators.spatial import grid_bytes

    def layer(side: float, edges: int):
        return spark.range(1).selectExpr(
            f"array_repeat(id, {edges}) edges", f"struct(0D minx, 0D miny, {side}D maxx, {side}D maxy) bbox")

    small, large = layer(1.0, 4), layer(1000.0, 10_000)
    assert grid_bytes(small, 1.0, 0) < 10_000
    assert grid_bytes(small.union(large), 1.0, 0) > 1000 * 1000 * 10_000 * 40
