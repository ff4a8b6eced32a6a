"""Which polygons of a layer share a border, and how long it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.functions.geo import cell_index, polygon_edges

# Lines at most this far apart (in the layer's unit) count as one.
TOLERANCE = 0.001
# Of two edges that run together, the sine of their angle is at most this.
PARALLEL = 0.1


def _shared_length(a: Column, b: Column) -> Column:
    """The length of edge ``a`` that runs along edge ``b``, zero if they are not parallel."""
    ax, ay, bx, by = a["x2"] - a["x1"], a["y2"] - a["y1"], b["x2"] - b["x1"], b["y2"] - b["y1"]
    length_a, length_b = F.hypot(ax, ay), F.hypot(bx, by)

    def off(x: str, y: str) -> Column:
        """How far an end of ``a`` lies beside the line of ``b``."""
        return ((a[x] - b["x1"]) * by - (a[y] - b["y1"]) * bx) / length_b

    def along(x: str, y: str) -> Column:
        """How far along ``b`` an end of ``a`` lies."""
        return ((a[x] - b["x1"]) * bx + (a[y] - b["y1"]) * by) / length_b

    def part(first: Column, last: Column, low: Column, high: Column) -> tuple[Column, Column]:
        """Where a value that goes evenly from ``first`` to ``last`` lies between two bounds, as shares of the way."""
        way = last - first
        ends = [(bound - first) / F.nullif(way, F.lit(0.0)) for bound in (low, high)]
        within = first.between(low, high)
        start = F.when(way == 0, F.when(within, 0.0).otherwise(1.0)).otherwise(F.least(*ends))
        end = F.when(way == 0, F.when(within, 1.0).otherwise(0.0)).otherwise(F.greatest(*ends))
        return start, end

    beside = part(off("x1", "y1"), off("x2", "y2"), F.lit(-TOLERANCE), F.lit(TOLERANCE))
    inside = part(along("x1", "y1"), along("x2", "y2"), F.lit(0.0), length_b)
    share = F.least(beside[1], inside[1], F.lit(1.0)) - F.greatest(beside[0], inside[0], F.lit(0.0))
    parallel = F.abs(ax * by - ay * bx) <= PARALLEL * length_a * length_b
    return F.when(parallel & (share > 0), share * length_a).otherwise(0.0)


def shared_borders(features: DataFrame, id_col: str, polygons_col: str, least: float = 0.01) -> DataFrame:
    """``a, b, border`` for every two features (``a < b``) whose outlines run together for at least ``least``.

    Outlines include holes. Edges of both sides are listed in the grid cells
    they may touch and meet there; the cells are as large as an edge is on
    average. Where one side has more vertices, each of its edges counts for its
    own part. Features that only touch at a point share no border.
    """
    edges = features.select(F.col(id_col).alias("id"), F.explode(polygon_edges(F.col(polygons_col))).alias("edge"))
    across = {axis: F.abs(F.col(f"edge.{axis}2") - F.col(f"edge.{axis}1")) for axis in "xy"}
    edges = edges.where((across["x"] > 0) | (across["y"] > 0)).distinct()
    size = edges.agg(F.avg(F.greatest(across["x"], across["y"]))).scalar()

    def cells(axis: str) -> Column:
        ends = F.col(f"edge.{axis}1"), F.col(f"edge.{axis}2")
        return F.sequence(cell_index(F.least(*ends) - TOLERANCE, F.col("size")), cell_index(F.greatest(*ends) + TOLERANCE, F.col("size")))

    listed = edges.withColumn("size", size).withColumn("column", F.explode(cells("x"))).withColumn("row", F.explode(cells("y")))
    a, b = (listed.select("column", "row", F.col("id").alias(name), F.col("edge").alias(f"edge_{name}")) for name in "ab")
    met = a.join(b, ["column", "row"]).where(F.col("a") < F.col("b")).select("a", "b", "edge_a", "edge_b").distinct()
    borders = met.groupBy("a", "b").agg(F.sum(_shared_length(F.col("edge_a"), F.col("edge_b"))).alias("border"))
    return borders.where(F.col("border") >= least)
