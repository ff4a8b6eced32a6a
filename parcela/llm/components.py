"""Connected components of a graph given as links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.session import shared_root


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Points the neighbours of every node to the smallest node among them.

    The large star moves the neighbours greater than the node, the small star
    the smaller ones and the node itself.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = near.join(least, "a").where("b > a" if large else "b <> least").select(F.col("b").alias("a"), "least")
    if not large:
        moved = moved.union(least)
    return moved.where("a <> least").select("a", F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node.

    ``links`` has two columns of the same ordered type. Direction, repeats and
    links of a node with itself do not matter; a null end is no link. Nodes
    without links to others are absent. Every round of the contraction is
    checkpointed, so a lost executor costs one round at most; the number of
    rounds grows with the logarithm of a component's diameter.
    """
    shared_root(links.sparkSession)
    a, b = (F.col(f"`{name}`") for name in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull())
    links = links.where("a <> b").distinct().checkpoint()
    before = None
    while True:
        # The sum of row hashes changes with any link.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        links = _star(_star(links, large=True), large=False).checkpoint()
