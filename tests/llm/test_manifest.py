"""The Merkle manifest against a plain version that builds the whole tree in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from parcela.llm.manifest import verify_rows

FIELDS = ["doc_id", "source", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def climb(nodes: list[str], place: int) -> tuple[str, list[str]]:
    """The root above the nodes and the siblings beside the way up from one of them."""
    siblings = []
    while len(nodes) > 1:
        first = place - place % 16
        siblings += [node for i, node in enumerate(nodes[first : first + 16], first) if i != place]
        nodes, place = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], place // 16
    return nodes[0], siblings


def plain(rows: list[tuple], changed: dict[int, tuple]) -> list[tuple]:
    groups: dict = {}
    for i, row in sorted(enumerate(rows), key=lambda x: (x[1][0] is not None, x[1][0] or 0, leaf(x[1]))):
        groups.setdefault(row[1], []).append(i)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))

    def root(leaves: dict[int, str], at: int):
        tops = [climb([leaves[i] for i in groups[name]], 0)[0] for name in names]
        place = names.index(rows[at][1])
        beside = climb([leaves[i] for i in groups[names[place]]], groups[names[place]].index(at))[1]
        whole, upper = climb(tops, place)
        return tops[place], whole, digest(*beside, *upper)

    leaves = {i: leaf(row) for i, row in enumerate(rows)}
    found = []
    for i, row in enumerate(rows):
        subroot, whole, proof = root(leaves, i)
        folded = root(leaves | {i: leaf(changed.get(i, row))}, i)[1]
        found.append((row[0], leaves[i], subroot, whole, proof, folded, folded == whole))
    return found


def plain_text(entries: list) -> list[str]:
    return sorted(map(str, map(tuple, entries)))


@pytest.mark.parametrize("levels", [1, 3])
def test_entries_equal_a_plain_tree(spark, levels):
    rows = [(i * 7 % 290, "hot", f"Text {i}") for i in range(290)]
    rows += [(300 + i, f"s{i}", "Ä\nB") for i in range(18)] + [(400, None, None), (401, None, ""), (402, "", "x"), (None, "hot", "N"), (3, "hot", "Text twice")]
    rows += [(403, "-", "same")] * 2
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("node", F.lit(1)).withColumn("group", F.lit("x"))
    now = {"text": F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))}
    changed = {i: (r[0], r[1], r[2].lower()) for i, r in enumerate(rows) if r[0] is not None and r[0] % 5 == 0 and r[2]}
    found = verify_rows(documents, fields=FIELDS, current=now, levels=levels).collect()
    assert plain_text(found) == plain_text(plain(rows, changed))
    assert {r.doc_id for r in found if not r.verified} == {rows[i][0] for i, r in changed.items() if r != rows[i]}


def test_empty_and_single_tables(spark):
    documents = spark.createDataFrame([(1, "a", "t")], "doc_id long, source string, text string")
    assert verify_rows(documents.limit(0)).collect() == []
    only = verify_rows(documents).first()
    assert only.leaf == only.subroot == only.root == only.folded_root == leaf((1, "a", "t"))
    assert only.proof_sha256 == digest()
