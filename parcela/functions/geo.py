"""Planar geometry as Spark column expressions.

Polygons are ``array<array<array<struct<x,y>>>>``: parts, each a list of rings
(outer first, then holes), each a list of vertices. Everything here is built
from built-in expressions and higher-order functions, so it runs inside the
JVM on the executors with no Python in the loop.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GeoJSON coordinate text of a Polygon (rings of [x, y]) and a MultiPolygon (parts of those).
POLYGON_COORDS = "array<array<array<double>>>"
MULTIPOLYGON_COORDS = "array<array<array<array<double>>>>"

# Ellipsoids used by the UTM systems we accept: semi-major axis (m) and inverse flattening.
GRS80 = (6378137.0, 298.257222101)
WGS84 = (6378137.0, 298.257223563)

# UTM constants: scale on the central meridian, false easting and false northing (m).
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0


def parse_geometry(geometry_type: Column, coordinates: Column) -> Column:
    """GeoJSON coordinate text to parts/rings/vertices; a Polygon becomes one part."""

    def to_xy(ring):
        return F.transform(ring, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))

    polygon = F.from_json(coordinates, POLYGON_COORDS)
    multi = F.from_json(coordinates, MULTIPOLYGON_COORDS)
    parts = F.when(geometry_type == "Polygon", F.array(polygon)).when(geometry_type == "MultiPolygon", multi)
    return F.transform(parts, lambda part: F.transform(part, to_xy))


def kruger_coefficients(a: float, inv_f: float) -> dict[str, float]:
    """Constants of the third-order Kruger series for an ellipsoid (rectifying radius, alphas, deltas)."""
    f = 1.0 / inv_f
    n = f / (2.0 - f)
    n2, n3 = n * n, n * n * n
    return {
        "A": a / (1.0 + n) * (1.0 + n2 / 4.0 + n2 * n2 / 64.0),
        "b1": n / 2.0 - 2.0 * n2 / 3.0 + 37.0 * n3 / 96.0,
        "b2": n2 / 48.0 + n3 / 15.0,
        "b3": 17.0 * n3 / 480.0,
        "d1": 2.0 * n - 2.0 * n2 / 3.0 - 2.0 * n3,
        "d2": 7.0 * n2 / 3.0 - 8.0 * n3 / 5.0,
        "d3": 56.0 * n3 / 15.0,
    }


def utm_zone(crs: Column) -> Column:
    """Struct of the projection constants for an accepted UTM ``crs`` text, else NULL.

    Accepted: ETRS89 / UTM zones 28N-38N (EPSG 25828-25838, GRS80) and
    WGS 84 / UTM zones (EPSG 32601-32660 north, 32701-32760 south). Fields:
    ``lon0`` (central meridian, degrees), ``fn`` (false northing) and the
    Kruger constants of the zone's ellipsoid.
    """
    code = F.regexp_extract(crs, r"EPSG:{1,2}(\d+)$", 1).try_cast("int")
    etrs = (code >= 25828) & (code <= 25838)
    wgs_n = (code >= 32601) & (code <= 32660)
    wgs_s = (code >= 32701) & (code <= 32760)
    zone = F.when(etrs, code - 25800).when(wgs_n, code - 32600).when(wgs_s, code - 32700)
    grs, wgs = kruger_coefficients(*GRS80), kruger_coefficients(*WGS84)
    fields = [
        (zone * 6 - 183).cast("double").alias("lon0"),
        F.when(wgs_s, F.lit(UTM_FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0)).alias("fn"),
    ]
    for key in grs:
        fields.append(F.when(etrs, F.lit(grs[key])).otherwise(F.lit(wgs[key])).alias(key))
    return F.when(zone.isNotNull(), F.struct(*fields))


def map_vertices(polygons: Column, fn) -> Column:
    """Applies ``fn`` to every vertex of every ring of every part."""
    return F.transform(polygons, lambda part: F.transform(part, lambda ring: F.transform(ring, fn)))


def reproject_polygons(polygons: Column, zone: Column) -> Column:
    """Inverse transverse Mercator (Kruger series, third order) of every vertex, to degrees.

    ``zone`` is the struct from :func:`utm_zone` (a column, evaluated once per
    row). The work is staged through successive transforms so that each step
    refers to plain fields and the expression stays small. Accurate to well
    under a millimetre inside a UTM zone.
    """
    k = zone

    def step1(v):
        return F.struct(
            ((v["y"] - k["fn"]) / (UTM_SCALE * k["A"])).alias("xi"),
            ((v["x"] - UTM_FALSE_EASTING) / (UTM_SCALE * k["A"])).alias("eta"),
        )

    def step2(v):
        xi, eta = v["xi"], v["eta"]
        xi_p, eta_p = xi, eta
        for j, b in ((1, k["b1"]), (2, k["b2"]), (3, k["b3"])):
            xi_p = xi_p - b * F.sin(2.0 * j * xi) * F.cosh(2.0 * j * eta)
            eta_p = eta_p - b * F.cos(2.0 * j * xi) * F.sinh(2.0 * j * eta)
        return F.struct(xi_p.alias("xi"), eta_p.alias("eta"))

    def step3(v):
        return F.struct(
            F.asin(F.sin(v["xi"]) / F.cosh(v["eta"])).alias("chi"),
            F.atan2(F.sinh(v["eta"]), F.cos(v["xi"])).alias("lam"),
        )

    def step4(v):
        chi = v["chi"]
        phi = chi + k["d1"] * F.sin(2.0 * chi) + k["d2"] * F.sin(4.0 * chi) + k["d3"] * F.sin(6.0 * chi)
        return F.struct((k["lon0"] + F.degrees(v["lam"])).alias("x"), F.degrees(phi).alias("y"))

    out = polygons
    for step in (step1, step2, step3, step4):
        out = map_vertices(out, step)
    return out


def polygon_edges(polygons: Column) -> Column:
    """All ring edges of all parts as ``array<struct<x1,y1,x2,y2>>``; each ring is closed."""
    rings = F.flatten(polygons)

    def ring_edges(ring):
        n = F.size(ring)
        return F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.struct(
                ring[i]["x"].alias("x1"),
                ring[i]["y"].alias("y1"),
                ring[F.pmod(i + 1, n)]["x"].alias("x2"),
                ring[F.pmod(i + 1, n)]["y"].alias("y2"),
            ),
        )

    return F.flatten(F.transform(F.filter(rings, lambda r: F.size(r) > 0), ring_edges))


def polygon_bbox(polygons: Column) -> Column:
    """``struct(minx, miny, maxx, maxy)`` over every vertex."""
    vs = F.flatten(F.flatten(polygons))
    xs = F.transform(vs, lambda v: v["x"])
    ys = F.transform(vs, lambda v: v["y"])
    return F.struct(
        F.array_min(xs).alias("minx"),
        F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"),
        F.array_max(ys).alias("maxy"),
    )


def segment_distance(px: Column, py: Column, e: Column) -> Column:
    """Euclidean distance from a point to a segment; zero-length segments are points."""
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / F.when(len2 > 0, len2)).otherwise(0.0)
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))
    return F.hypot(px - (e["x1"] + t * dx), py - (e["y1"] + t * dy))


def crosses(px: Column, py: Column, e: Column) -> Column:
    """True when a ray from the point towards +x crosses the edge (even-odd rule)."""
    straddles = (e["y1"] > py) != (e["y2"] > py)
    dy = e["y2"] - e["y1"]
    x_at = e["x1"] + (e["x2"] - e["x1"]) * (py - e["y1"]) / F.when(dy != 0, dy)
    return F.coalesce(straddles & (px < x_at), F.lit(False))


def point_polygon_distance(px: Column, py: Column, edges: Column) -> Column:
    """Planar distance from a point to a polygon given by its edges; 0 inside or on the boundary.

    Inside means an odd number of edge crossings over all rings, so holes and
    separate parts are handled by the same rule.
    """
    inside = F.size(F.filter(edges, lambda e: crosses(px, py, e))) % 2 == 1
    nearest = F.array_min(F.transform(edges, lambda e: segment_distance(px, py, e)))
    return F.when(inside, F.lit(0.0)).otherwise(nearest)


def cell_index(v: Column, size: Column | float) -> Column:
    """Grid cell number of a coordinate for cells of the given size."""
    return F.floor(v / size).cast("long")


def level_for(distance: Column, base: float, top: int) -> Column:
    """Smallest grid level whose cell size ``base * 2**level`` is at least ``distance``."""
    raw = F.ceil(F.log2(F.greatest(distance, F.lit(base)) / F.lit(base))).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(top + 1))
