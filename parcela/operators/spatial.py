"""Point-in-polygon and nearest-polygon assignment without a cross join.

Every point gets the polygon that contains it, else the nearest one, with no
distance limit; ties go to the lowest polygon id. The point table is never
shuffled and never paired with every polygon:

1. The polygon layer is indexed on a square grid. Level 0 registers each
   polygon in the cells its bounding box overlaps. A point looks up its own
   cell with an equi-join and measures only those candidates. A polygon at
   distance 0 always overlaps the point's cell, so containment is exact here.
2. A point inside no candidate knows an upper bound ``ub`` of its nearest
   distance (its best candidate, or the farthest corner of the layer). At
   level ``L`` (cell size ``base * 2**L >= ub``) each polygon is registered in
   every cell within one cell size of its bounding box, so the point's level-L
   cell lists every polygon that can be nearest. One more equi-join finds them.
   Points farther than the top level fall back to the whole layer (one entry).

Both lookup tables have one row per grid cell holding the candidate
polygons as an array, so each point matches at most one row per join and the
result keeps exactly one row per input row. The tables grow with the layer,
not with the points; their size is summed over the polygons and they are
broadcast only under a fixed bound, otherwise joined by shuffle on the
cell key (where adaptive execution splits hot cells).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.functions.geo import (
    cell_index,
    level_for,
    point_polygon_distance,
    polygon_bbox,
    polygon_edges,
)
from parcela.session import fresh_workspace

# Broadcast the grid tables only below this size (bytes).
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Distances below this (in layer units) count as on the boundary, i.e. inside.
BOUNDARY_TOLERANCE = 1e-12


def polygon_layer(features: DataFrame, id_col: str, name_col: str, polygons_col: str) -> DataFrame:
    """Layer rows ``id, name, edges, bbox`` from features holding parsed polygons."""
    return features.select(
        F.col(id_col).alias("id"),
        F.col(name_col).alias("name"),
        polygon_edges(F.col(polygons_col)).alias("edges"),
        polygon_bbox(F.col(polygons_col)).alias("bbox"),
    ).where(F.size("edges") > 0)


def _stored(layer: DataFrame) -> DataFrame:
    """The layer written to the shared folder, so that its geometry is computed once and not per use."""
    path = fresh_workspace(layer.sparkSession, "polygon_layers")
    layer.write.parquet(path)
    return layer.sparkSession.read.schema(layer.schema).parquet(path)


def _layer_stats(layer: DataFrame) -> dict:
    row = layer.agg(
        F.count(F.lit(1)).alias("polygons"),
        F.avg(F.greatest(F.col("bbox.maxx") - F.col("bbox.minx"), F.col("bbox.maxy") - F.col("bbox.miny"))).alias("extent"),
        F.min("bbox.minx").alias("minx"),
        F.min("bbox.miny").alias("miny"),
        F.max("bbox.maxx").alias("maxx"),
        F.max("bbox.maxy").alias("maxy"),
    ).first()
    return row.asDict()


def grid_bytes(layer: DataFrame, base: float, top: int) -> float:
    """The size of the grid tables: every polygon's own size times the cells that will hold it."""

    def cells(size: float, margin: float) -> Column:
        spans = [F.floor((F.col(f"bbox.max{a}") - F.col(f"bbox.min{a}") + 2 * margin) / size) + 2 for a in "xy"]
        return spans[0] * spans[1]

    copies = cells(base, 0.0) + 1
    for level in range(top + 1):
        copies += cells(base * 2**level, base * 2**level)
    return float(layer.agg(F.sum(copies * (F.size("edges") * 40 + 64)).alias("bytes")).first()[0] or 0.0)


def _candidate(layer_row_cols=("id", "name", "edges", "bbox")) -> Column:
    return F.struct(*[F.col(c) for c in layer_row_cols])


def _grid(layer: DataFrame, base: float, top: int) -> tuple[DataFrame, DataFrame]:
    """Level-0 overlap cells, and expanded cells for levels 0..top plus the whole-layer entry."""
    b = F.col("bbox")
    level0 = (
        layer.select(
            _candidate().alias("cand"),
            F.explode(F.sequence(cell_index(b["minx"], base), cell_index(b["maxx"], base))).alias("cx"),
            b,
        )
        .select("cand", "cx", F.explode(F.sequence(cell_index(b["miny"], base), cell_index(b["maxy"], base))).alias("cy"))
        .groupBy("cx", "cy")
        .agg(F.collect_list("cand").alias("cands0"))
    )
    by_level = layer.select(_candidate().alias("cand"), b, F.explode(F.sequence(F.lit(0), F.lit(top))).alias("level"))
    size = F.lit(base) * F.pow(F.lit(2.0), F.col("level"))
    expanded = (
        by_level.select(
            "cand",
            "level",
            b,
            size.alias("s"),
        )
        .select(
            "cand",
            "level",
            "s",
            b,
            F.explode(F.sequence(cell_index(b["minx"] - F.col("s"), F.col("s")), cell_index(b["maxx"] + F.col("s"), F.col("s")))).alias("cx"),
        )
        .select(
            "cand",
            "level",
            "cx",
            F.explode(F.sequence(cell_index(b["miny"] - F.col("s"), F.col("s")), cell_index(b["maxy"] + F.col("s"), F.col("s")))).alias("cy"),
        )
    )
    whole = layer.select(_candidate().alias("cand"), F.lit(top + 1).alias("level"), F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy"))
    levels = expanded.unionByName(whole).groupBy("level", "cx", "cy").agg(F.collect_list("cand").alias("cands1"))
    return level0, levels


def _box_distance(px: Column, py: Column, box: Column) -> Column:
    """Distance from a point to a bounding box (0 inside): a lower bound of the polygon distance."""
    dx = F.greatest(box["minx"] - px, F.lit(0.0), px - box["maxx"])
    dy = F.greatest(box["miny"] - py, F.lit(0.0), py - box["maxy"])
    return F.hypot(dx, dy)


def _nearest(px: Column, py: Column, cands: Column, id_type) -> Column:
    """Struct ``(d, id, name)`` of the nearest candidate by branch and bound, NULL without candidates.

    Candidates are visited by increasing bounding-box distance (a lower bound of
    the polygon distance); once a box is farther than the best distance so far,
    the exact test is skipped. Ties go to the lowest id. Only the point's own
    coordinates are referenced inside the lambdas, so no per-row value is
    re-evaluated per candidate.
    """
    keyed = F.array_sort(F.transform(cands, lambda c: F.struct(
        _box_distance(px, py, c["bbox"]).alias("b"), c["id"].alias("id"), c["name"].alias("name"), c["edges"].alias("edges"),
    )))
    start = F.struct(F.lit(float("inf")).alias("d"), F.lit(None).cast(id_type).alias("id"), F.lit(None).cast("string").alias("name"))

    def visit(acc, c):
        d = point_polygon_distance(px, py, c["edges"])
        d = F.when(d < BOUNDARY_TOLERANCE, F.lit(0.0)).otherwise(d)
        here = F.struct(d.alias("d"), c["id"].alias("id"), c["name"].alias("name"))
        return F.when(c["b"] > acc["d"], acc).otherwise(F.array_min(F.array(acc, here)))

    return F.when(F.size(cands) > 0, F.aggregate(keyed, start, visit))


def _best(px: Column, py: Column, cands: Column) -> Column:
    """Struct ``(d, id, name)`` of the candidate at least distance, lowest id on ties."""
    measured = F.transform(
        cands,
        lambda c: F.struct(
            point_polygon_distance(px, py, c["edges"]).alias("d"),
            c["id"].alias("id"),
            c["name"].alias("name"),
        ),
    )
    snapped = F.transform(
        measured,
        lambda m: F.struct(
            F.when(m["d"] < BOUNDARY_TOLERANCE, F.lit(0.0)).otherwise(m["d"]).alias("d"),
            m["id"].alias("id"),
            m["name"].alias("name"),
        ),
    )
    return F.array_min(snapped)


def nearest_polygon_join(
    points: DataFrame,
    layer: DataFrame,
    x: str,
    y: str,
    id_out: str | None = "feature_id",
    name_out: str | None = "neighborhood",
    distance_out: str | None = None,
    where: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Adds the containing-or-nearest polygon's id and name (and distance) to every row.

    ``layer`` comes from :func:`polygon_layer`. Rows with a NULL or non-finite
    coordinate, or failing ``where``, get NULLs. One row out per row in. The
    work per point is CPU-bound; ``partitions`` spreads points that arrive in
    fewer partitions than there are cores.
    """
    layer = _stored(layer)
    stats = _layer_stats(layer)
    if not stats["polygons"]:
        empty = {id_out: layer.schema["id"].dataType, name_out: "string", distance_out: "double"}
        return points.withColumns({k: F.lit(None).cast(t) for k, t in empty.items() if k})
    base = float(stats["extent"] or 0.0) or 1.0
    width = float(stats["maxx"] - stats["minx"])
    height = float(stats["maxy"] - stats["miny"])
    half_diag = math.hypot(width, height) / 2.0
    top = max(0, math.ceil(math.log2(max(2.0 * half_diag, base) / base)) + 1)
    centre_x = (stats["minx"] + stats["maxx"]) / 2.0
    centre_y = (stats["miny"] + stats["maxy"]) / 2.0

    level0, levels = _grid(layer, base, top)
    if grid_bytes(layer, base, top) <= BROADCAST_LIMIT_BYTES:
        level0, levels = F.broadcast(level0), F.broadcast(levels)

    if partitions:
        points = points.repartition(partitions)
    px = F.col("__px")
    py = F.col("__py")
    rx = F.col(x).cast("double")
    ry = F.col(y).cast("double")
    valid = rx.isNotNull() & ry.isNotNull() & ~F.isnan(rx) & ~F.isnan(ry)
    valid = valid & (F.abs(rx) < F.lit(float("inf"))) & (F.abs(ry) < F.lit(float("inf")))
    if where is not None:
        valid = valid & F.coalesce(where, F.lit(False))
    staged = points.select(
        "*",
        F.when(valid, F.col(x).cast("double")).alias("__px"),
        F.when(valid, F.col(y).cast("double")).alias("__py"),
    )
    staged = staged.withColumn("__k0x", cell_index(px, base)).withColumn("__k0y", cell_index(py, base))
    joined = staged.join(
        level0,
        (F.col("__k0x") == level0["cx"]) & (F.col("__k0y") == level0["cy"]),
        "left",
    ).drop("cx", "cy")
    boxed = F.filter(
        F.col("cands0"),
        lambda c: (px >= c["bbox"]["minx"]) & (px <= c["bbox"]["maxx"]) & (py >= c["bbox"]["miny"]) & (py <= c["bbox"]["maxy"]),
    )
    first_vertex = F.array_min(F.transform(
        F.col("cands0"), lambda c: F.hypot(px - c["edges"][0]["x1"], py - c["edges"][0]["y1"])
    ))
    joined = joined.withColumn("__m0", _best(px, py, boxed)).withColumn("__v0", first_vertex).drop("cands0")
    resolved = F.col("__m0.d") == 0.0
    upper = F.coalesce(
        F.least(F.col("__m0.d"), F.col("__v0")),
        F.hypot(px - F.lit(centre_x), py - F.lit(centre_y)) + F.lit(half_diag),
    )
    level = F.when(px.isNotNull() & ~F.coalesce(resolved, F.lit(False)), level_for(upper, base, top))
    joined = joined.withColumn("__lv", level)
    s = F.lit(base) * F.pow(F.lit(2.0), F.col("__lv"))
    far = F.col("__lv") > F.lit(top)
    joined = joined.withColumn("__kx", F.when(far, F.lit(0).cast("long")).otherwise(cell_index(px, s)))
    joined = joined.withColumn("__ky", F.when(far, F.lit(0).cast("long")).otherwise(cell_index(py, s)))
    joined = joined.join(
        levels,
        (F.col("__lv") == levels["level"]) & (F.col("__kx") == levels["cx"]) & (F.col("__ky") == levels["cy"]),
        "left",
    ).drop("level", "cx", "cy")
    best = F.when(F.coalesce(resolved, F.lit(False)), F.col("__m0")).otherwise(
        _nearest(px, py, F.col("cands1"), layer.schema["id"].dataType)
    )
    joined = joined.withColumn("__best", best)
    produced = {id_out: F.col("__best.id"), name_out: F.col("__best.name"), distance_out: F.col("__best.d")}
    produced = {k: v for k, v in produced.items() if k}
    cols = [produced[c].alias(c) if c in produced else F.col(c) for c in points.columns]
    cols += [v.alias(k) for k, v in produced.items() if k not in points.columns]
    return joined.select(*cols)
