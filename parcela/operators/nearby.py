"""Nearest neighbours and close pairs among points on the Earth, by equality joins on grid cells.

Points become positions in space, in metres from the Earth's centre. Cells of a
space grid have no seams at poles or date lines, and a straight line is never
longer than the way over the ground, so cells close enough in space hold all
that is close enough on the ground.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS = 6371009.0
AXES = ("x", "y", "z")
# More than rounding can change a distance.
SLACK_M = 0.001
# Cells per axis at the finest level: 2 to this power. Three axes fit one 64-bit number.
GRID_BITS = 20


def space_point(latitude: Column, longitude: Column) -> dict[str, Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    values = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return {axis: value * EARTH_RADIUS for axis, value in zip(AXES, values)}


def ground_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres; zero for equal points."""
    up, across = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    part = up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across * across
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def cells_within(point: dict[str, Column], radius: float) -> list[Column]:
    """Per axis the cells of size four times ``radius`` that a ball around the point may touch."""
    size = 4 * radius
    return [F.sequence(F.floor((v - radius) / size), F.floor((v + radius) / size)) for v in point.values()]


def own_cell(point: dict[str, Column], radius: float) -> list[Column]:
    return [F.floor(v / (4 * radius)) for v in point.values()]


def _spread(value: Column) -> Column:
    """The lowest 21 bits of a number, moved apart so that each has two free places before it."""
    steps = [(32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)]
    for shift, mask in steps:
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
    return value


def _enough_near(groups: list[str], count: int) -> Column:
    """A distance within which every point surely has ``count`` points of its group, itself included; NULL if unknown.

    Along the interleaved cell numbers (``path``) points that are close on the
    ground mostly follow each other, so those around a point in that order give
    a good bound. Each range partition is looked at alone: at its ends the bound
    may be larger than needed, which costs time but changes no result.
    """
    window = Window.partitionBy("part", *groups).orderBy("path").rowsBetween(1 - count, count - 1)
    around = F.collect_list(F.struct("lat", "lon")).over(window)
    distances = F.transform(around, lambda other: ground_distance(F.col("lat"), F.col("lon"), other["lat"], other["lon"]))
    return F.get(F.array_sort(distances), F.lit(count - 1))


def nearest_neighbours(points: DataFrame, key: str, groups: list[str], latitude: str, longitude: str, count: int) -> DataFrame:
    """``key, rank, neighbour, distance_m``: the nearest other points of the same group, ``count`` or all if fewer.

    ``points`` has one row per key, without NULLs. At equal distance the smaller
    key comes first. A place where many points lie together is looked up once,
    and only its ``count + 1`` smallest keys can be anyone's neighbours.
    Everywhere else the size of the cells follows the density: each place searches
    as far as it surely finds enough points, in cells of about that size, so
    crowded areas use small cells.
    """
    place = [*groups, "lat", "lon"]
    points = points.select(F.col(key).alias("key"), *groups, F.col(latitude).alias("lat"), F.col(longitude).alias("lon"))
    first = F.row_number().over(Window.partitionBy(*place).orderBy("key"))
    kept = points.withColumn("order", first).where(F.col("order") <= count + 1).drop("order")
    kept = kept.withColumns(space_point(F.col("lat"), F.col("lon")))
    corner = kept.agg(*[F.min(a).alias(a) for a in AXES], F.greatest(*[F.max(a) - F.min(a) for a in AXES]).alias("extent"))
    corner = corner.select(F.struct("*").alias("corner")).scalar()
    unit = F.greatest(F.col("corner.extent"), F.lit(1.0)) / (2**GRID_BITS - 1)
    kept = kept.withColumn("corner", corner).select("key", *place, unit.alias("unit"), *[(F.col(a) - F.col(f"corner.{a}")).alias(a) for a in AXES])
    path = reduce(Column.bitwiseOR, [F.shiftleft(_spread(F.floor(F.col(a) / F.col("unit")).cast("long")), i) for i, a in enumerate(AXES)])
    dealt = kept.withColumn("path", path).repartitionByRange(*groups, "path").withColumn("part", F.spark_partition_id())
    bound = F.coalesce(_enough_near(groups, count + 1) + SLACK_M, F.lit(float("inf")))

    def cell(position: Column) -> Column:
        return F.floor(position / (F.col("unit") * F.pow(F.lit(2.0), F.col("level")))).cast("long")

    asked = dealt.withColumn("bound", bound).groupBy(*place, *AXES, "unit").agg(F.min("bound").alias("bound"))
    asked = asked.withColumn("reach", F.least("bound", F.col("unit") * 2**GRID_BITS))  # no axis is longer
    level = F.ceil(F.log2(F.greatest(F.col("reach") / F.col("unit"), F.lit(1.0))))
    asked = asked.withColumn("level", F.least(level, F.lit(GRID_BITS)).cast("int"))
    used = asked.select("level").distinct()
    listed = kept.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(GRID_BITS)))).join(F.broadcast(used), "level", "left_semi")  # at most 21 levels
    listed = listed.select("key", *groups, "level", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), *[cell(F.col(a)).alias(a) for a in AXES])
    for a in AXES:
        asked = asked.withColumn(a, F.explode(F.sequence(cell(F.col(a) - F.col("reach")), cell(F.col(a) + F.col("reach")))))
    met = asked.join(listed, [*groups, "level", *AXES])
    met = met.select(*place, "key", ground_distance(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon")).alias("distance_m"), "bound").where("distance_m <= bound")
    order = F.row_number().over(Window.partitionBy(*place).orderBy("distance_m", "key"))
    best = met.withColumn("order", order).where(F.col("order") <= count + 1)
    lists = best.groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("distance_m", F.col("key").alias("neighbour")))).alias("near"))

    others = F.slice(F.filter("near", lambda other: other["neighbour"] != F.col("key")), 1, count)
    found = points.join(lists, place).select("key", F.posexplode(others).alias("rank", "other"))
    return found.select(F.col("key").alias(key), (F.col("rank") + 1).alias("rank"), "other.neighbour", "other.distance_m")
