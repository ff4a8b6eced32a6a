"""The neighbourhood layer from its own GeoJSON file, stored in degrees and ready to place listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions.geo import parse_geometry, polygon_bbox
from parcela.operators.spatial import polygon_layer
from parcela.plans import formatting as FMT
from parcela.plans import presets as P
from parcela.sources.zones import zone_read, zone_write

COLLECTION = "neighbourhood_layer"
# Coordinates stay text until the geometry's type is known, since it decides how deep they are nested.
FILE_SCHEMA = """
    crs struct<properties: struct<name: string>>,
    features array<struct<
        properties: struct<feature_id: bigint, TIPUS_UA: string, NOM: string, district_code: bigint>,
        geometry: struct<type: string, coordinates: string>>>
"""


def read_boundary_file(spark: SparkSession, path: str) -> DataFrame:
    """The features of a GeoJSON feature collection, with the collection's ``crs`` on each."""
    collection = spark.read.schema(FILE_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").json(path)
    features = collection.select(F.col("crs.properties.name").alias("crs"), F.inline("features"))
    return features.select("properties.*", F.col("geometry.type").alias("geometry_type"), "geometry.coordinates", "crs")


def _ring_area(ring: Column) -> Column:
    """The area inside a ring, whatever its direction; measured from its first vertex to keep all digits."""

    def corner(i: Column) -> tuple[Column, Column]:
        return F.get(ring, i)["x"] - F.get(ring, F.lit(0))["x"], F.get(ring, i)["y"] - F.get(ring, F.lit(0))["y"]

    def wedge(i: Column) -> Column:
        (x1, y1), (x2, y2) = corner(i), corner(i + 1)
        return x1 * y2 - x2 * y1

    wedges = F.transform(F.sequence(F.lit(0), F.greatest(F.size(ring) - 2, F.lit(0))), wedge)
    return F.abs(F.aggregate(wedges, F.lit(0.0), lambda total, value: total + F.coalesce(value, F.lit(0.0)))) / 2


def polygon_area(polygons: Column) -> Column:
    """The area of all parts: each one's outer ring, less its holes."""

    def part_area(part: Column) -> Column:
        areas = F.transform(part, _ring_area)
        return F.aggregate(areas, F.lit(0.0), lambda total, area: total - area) + 2 * F.coalesce(F.get(areas, F.lit(0)), F.lit(0.0))

    return F.aggregate(F.transform(polygons, part_area), F.lit(0.0), lambda total, area: total + area)


def import_boundaries(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Stores the neighbourhoods of a boundary file in degrees and returns one row of figures for each.

    ``area_m2`` is measured in the file's metres, the extent in degrees. Copies of
    a feature count once. A file in another coordinate system than the city's is
    rejected before anything is stored; a rerun replaces what was stored.
    """
    kind, value = P.NEIGHBOURHOOD_TYPE
    features = FMT.require_crs(read_boundary_file(spark, path), P.BOUNDARY_CRS)
    features = features.where(F.col("crs").isNotNull() & (F.col(kind) == value)).dropDuplicates(["feature_id"])
    metres = parse_geometry(F.col("geometry_type"), F.col("coordinates"))
    measured = features.select(
        "feature_id", F.col("NOM").alias("neighborhood"), "district_code", "crs", polygon_area(metres).alias("area_m2"), metres.alias("polygons")
    )
    zone_write(FMT.to_lonlat(measured).drop("crs"), root, FMT.FORMATTED_ZONE, COLLECTION)
    stored = zone_read(spark, root, FMT.FORMATTED_ZONE, COLLECTION).withColumn("box", polygon_bbox(F.col("polygons")))
    ends = {"min_lon": "minx", "min_lat": "miny", "max_lon": "maxx", "max_lat": "maxy"}
    return stored.select("feature_id", "neighborhood", "district_code", "area_m2", *[F.col(f"box.{end}").alias(name) for name, end in ends.items()])


def stored_layer(spark: SparkSession, root: str) -> DataFrame:
    """The stored neighbourhoods as a layer for :func:`nearest_polygon_join`."""
    return polygon_layer(zone_read(spark, root, FMT.FORMATTED_ZONE, COLLECTION), "feature_id", "neighborhood", "polygons")
