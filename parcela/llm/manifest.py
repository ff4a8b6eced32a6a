"""A Merkle manifest of a dataset: one hash names all rows, and any row can be checked alone.

The rows of each group (such as a source) are the leaves of a hash tree with 16
children per node, and the groups' roots are the leaves of one more such tree.
Whoever holds a row and the nodes beside its path can recompute the root.

A parent keeps a copy of its hash state from before each child. To fold a
changed child in, that state is resumed with the new child and the siblings to
its right; those to its left are never hashed again.

No group is gathered anywhere. Leaves are ranked by a range-partitioned sort,
and subtrees of 4,096 leaves are built in tasks of their own. Above them is one
node for 4,096 rows, so the tree's upper part takes a few bytes per row.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcela.session import fresh_workspace

FANOUT = 16
LEVELS = 3  # levels of the tree that one task builds at once

Path = list[dict[str, str]]


def hash_text(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def depth(leaves: int) -> int:
    """How many levels lie above so many leaves until a single node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


class Subtree:
    """Hash nodes above consecutive leaves, each with the states that it had before its children."""

    def __init__(self, leaves: list[str], levels: int):
        self.rows, self.states = [leaves], []
        for _ in range(levels):
            below, row, states = self.rows[-1], [], []
            for start in range(0, len(below), FANOUT):
                state = sha256()
                for child in below[start : start + FANOUT]:
                    states.append(state.copy())
                    state.update(child.encode())
                row.append(state.hexdigest())
            self.rows.append(row)
            self.states.append(states)

    def path(self, place: int) -> Path:
        """The siblings to the left and to the right of a leaf's path, level by level, each side joined."""
        found = []
        for row in self.rows[:-1]:
            first = place - place % FANOUT
            found.append({"left": "".join(row[first:place]), "right": "".join(row[place + 1 : first + FANOUT])})
            place //= FANOUT
        return found

    def fold(self, place: int, leaf: str) -> str:
        """The top node if the leaf at ``place`` were this one."""
        for row, states in zip(self.rows, self.states):
            state = states[place].copy()
            state.update("".join([leaf, *row[place + 1 : place - place % FANOUT + FANOUT]]).encode())
            leaf, place = state.hexdigest(), place // FANOUT
        return leaf


def _group(column: str) -> Column:
    """A group's name as text that is never null and sorts as the group does, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def leaf_hash(fields: list[Column]) -> Column:
    """SHA-256 of the fields one after the other: ``-`` for null, else byte count, colon and value."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def rank_in_groups(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, the rank of a row within its ``group`` (from 0), and ``size``, the group's number of rows.

    Rows are sorted over range partitions, and only the number of rows per
    partition and group is summed up, so a group of any size is spread.
    """
    spark, written = nodes.sparkSession, fresh_workspace(nodes.sparkSession, "ranked")
    dealt = nodes.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    dealt.withColumn("number", F.monotonically_increasing_id()).write.parquet(written)
    ranked = spark.read.parquet(written).withColumn("part", F.shiftright("number", 33))
    runs = ranked.groupBy("group", "part").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("group")
    before = F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("group", "part", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(whole).alias("size"))
    place = F.col("number") - F.col("first") + F.col("before")
    return ranked.join(runs, ["group", "part"]).withColumn("place", place).drop("number", "part", "first", "before")


def _by_subtree(nodes: DataFrame, levels: int):
    return nodes.withColumn("subtree", F.floor(F.col("place") / FANOUT**levels).cast("long")).groupBy("group", "subtree")


def _ordered(table: pa.Table) -> pa.Table:
    return table.sort_by("place")


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top node of every subtree, as nodes of a smaller tree."""

    def build(table: pa.Table) -> pa.Table:
        table, first = _ordered(table), table.slice(0, 1).to_pylist()[0]
        top = Subtree(table["node"].to_pylist(), min(levels, depth(first["size"]))).rows[-1][0]
        row = {"group": first["group"], "place": first["subtree"], "size": -(-first["size"] // FANOUT**levels), "node": top}
        return pa.Table.from_pylist([row], schema=table.select(["group", "place", "size", "node"]).schema)

    kept = nodes.select("group", "place", "size", "node")
    return _by_subtree(kept, levels).applyInArrow(build, "group string, place long, size long, node string")


PATH = "array<struct<left: string, right: string>>"


def climb(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``group, place, path, top``: the siblings beside each node's way up, and its group's root.

    ``nodes`` has ``group, place, size, node``. Paths are some kilobytes long, so
    this is for trees whose leaves stand for many rows each.
    """
    written = fresh_workspace(nodes.sparkSession, "tree")
    nodes.select("group", "place", "size", "node").write.parquet(written)
    nodes = nodes.sparkSession.read.parquet(written)
    if not nodes.where("size > 1").take(1):
        return nodes.select("group", "place", F.array().cast(PATH).alias("path"), F.col("node").alias("top"))
    above = climb(_tops(nodes, levels), levels).select("group", F.col("place").alias("subtree"), F.col("path").alias("rest"), "top")

    def paths(table: pa.Table) -> pa.Table:
        table = _ordered(table)
        tree = Subtree(table["node"].to_pylist(), min(levels, depth(table["size"][0].as_py())))
        found = pa.array([tree.path(i) for i in range(len(table))], pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
        return table.select(["group", "place", "subtree"]).append_column("path", found)

    inner = _by_subtree(nodes, levels).applyInArrow(paths, f"group string, place long, subtree long, path {PATH}")
    return inner.join(above, ["group", "subtree"]).select("group", "place", F.concat("path", "rest").alias("path"), "top")


def _resume(path: Path) -> list[tuple]:
    """The hash state before the slot on the path, and what follows the slot, for every level of a path."""
    return [(sha256(level["left"].encode()), level["right"]) for level in path]


def verify_rows(
    documents: DataFrame,
    key: str = "doc_id",
    group: str = "source",
    fields: list[str] | None = None,
    current: dict[str, Column] | None = None,
    levels: int = LEVELS,
) -> DataFrame:
    """The manifest's entry of every row, and whether the row as it is now still leads to the root.

    ``fields`` are hashed in that order (all columns by default). ``current``
    gives, by field, what the row holds now if that may differ from what was
    recorded. Columns: the key, ``leaf``, ``subroot`` (the group's root),
    ``root``, ``proof_sha256`` (a hash of the siblings beside the path, from the
    leaf up and left to right), ``folded_root`` (computed from the row as it is
    now and those siblings) and ``verified``.

    Leaves of a group are ordered by key, null keys first, equal keys by leaf.
    Repeated rows are leaves of their own. A null group comes first. An empty
    table has no entries.
    """
    fields, current = fields or documents.columns, current or {}
    recorded = [F.col(f"`{name}`") for name in fields]
    now = [current.get(name, F.col(f"`{name}`")) for name in fields]
    leaves = documents.select(
        _group(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"),
        leaf_hash(recorded).alias("node"), leaf_hash(now).alias("now"),
    )
    leaves = rank_in_groups(leaves, ["key", "node"])
    subtrees = climb(_tops(leaves, levels), levels)
    tops = subtrees.where("place = 0").select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("top").alias("node"))
    tops = rank_in_groups(tops, ["key"])
    names = tops.select("place", F.col("key").alias("name"))
    roots = climb(tops, levels).join(names, "place").select(
        F.col("name").alias("group"), F.col("path").alias("root_path"), F.col("top").alias("root")
    )
    above = subtrees.join(roots, "group").withColumnRenamed("place", "subtree")
    key_type = leaves.schema["key"].dataType.simpleString()
    added = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"

    def entries(left: pa.Table, right: pa.Table) -> pa.Table:
        left, up = _ordered(left), right.to_pylist()[0]
        tree = Subtree(left["node"].to_pylist(), min(levels, depth(left["size"][0].as_py())))
        beside = up["path"] + up["root_path"]
        upper, states = "".join(level["left"] + level["right"] for level in beside), _resume(beside)
        made = {name: [] for name in ("leaf", "proof_sha256", "folded_root")}
        for place, (leaf, changed) in enumerate(zip(left["node"].to_pylist(), left["now"].to_pylist())):
            node = tree.fold(place, changed)
            for before, after in states:
                state = before.copy()
                state.update((node + after).encode())
                node = state.hexdigest()
            made["leaf"].append(leaf)
            made["proof_sha256"].append(hash_text("".join(x["left"] + x["right"] for x in tree.path(place)) + upper))
            made["folded_root"].append(node)
        size = len(left)
        return pa.table({
            "key": left["key"], "leaf": made["leaf"], "subroot": [up["top"]] * size, "root": [up["root"]] * size,
            "proof_sha256": made["proof_sha256"], "folded_root": made["folded_root"],
            "verified": [node == up["root"] for node in made["folded_root"]],
        })

    schema = f"key {key_type}, {added}"
    checked = _by_subtree(leaves, levels).cogroup(above.groupBy("group", "subtree")).applyInArrow(entries, schema)
    return checked.withColumnRenamed("key", key)
