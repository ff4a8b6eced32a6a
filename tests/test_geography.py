"""Misspelt names against all-pairs edit distance, and shared borders on made-up shapes."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from parcela.operators.similar_texts import similar_texts
from parcela.plans import geography as GEO
from parcela.plans import presets as P


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_similar_texts_equal_all_pairs(spark):
    draw = random.Random(2)
    left, right = ({"".join(draw.choices("aàb ", k=draw.randint(0, 6))) for _ in range(150)} for _ in range(2))
    frames = [spark.createDataFrame([(t,) for t in [*side, None, *extra]], f"{name} string") for side, name, extra in
              ((left, "x", ["a" * 30_000]), (right, "y", []))]
    found = {tuple(r) for r in similar_texts(*frames, "x", "y", 2).collect()}
    assert found == {(a, b, edits(a, b)) for a in left for b in right if a and b and edits(a, b) <= 2}


def test_misspelt_names_find_their_place(spark):
    lookups = [("b", "el raval", "El raval"), ("a", "la bordeta", "La bordeta"), ("c", "sants", "Sants"), ("d", "santa", "Santa")]
    lookups = spark.createDataFrame(lookups, "_id string, neighborhood_name string, neighborhood_reconciled string")
    names = ["Raval", "Ravál", "Rava", "L'Raval", "Bordta", "  la  BORDETAS", "Sant", "El", "'", "Gràcia", "Sants"]
    found = GEO.fuzzy_reconcile_frame(spark.createDataFrame([("s", n) for n in names], "source string, source_name string"), lookups)
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("Raval", "b", "El raval", 0), ("Ravál", "b", "El raval", 0), ("Rava", "b", "El raval", 1), ("L'Raval", "b", "El raval", 0),
        ("Bordta", "a", "La bordeta", 1), ("  la  BORDETAS", "a", "La bordeta", 1), ("Sant", "c", "Sants", 1),
        ("El", None, None, None), ("'", None, None, None), ("Gràcia", None, None, None)}  # "Sants" is matched exactly


def test_normal_form_of_combined_and_rare_letters(spark):
    names = spark.createDataFrame([("Gràcia",), ("GRÀCIA",), ("Ơ Ẽ-ł",)], "name string")
    assert [r[0] for r in names.select(GEO.normal_form(F.col("name"))).collect()] == ["gracia", "gracia", "o e ł"]


def square(x: float, y: float, side: float) -> list[list[float]]:
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def layer(spark, shapes: dict[int, list], repeat: bool = False):
    rows = [(i, "BARRI", f"n{i}", 1, "Polygon", json.dumps(rings), "urn:ogc:def:crs:EPSG::25831") for i, rings in shapes.items()]
    columns = "feature_id long, TIPUS_UA string, NOM string, district_code long, geometry_type string, coordinates string, crs string"
    return spark.createDataFrame(rows + rows[:1] * repeat, columns)


def test_borders_of_hand_made_shapes(spark):
    right = [[10, 0], [20, 0], [20, 10], [10.0004, 10], [10, 7], [10, 3], [10, 0]]
    shapes = {
        1: [square(0, 0, 10), square(4, 4, 2)[::-1]],  # has a hole, which 3 fills
        2: [right],  # more vertices on the border with 1, one of them half a millimetre off
        3: [square(4, 4, 2)],
        4: [square(-10, -10, 10)],  # touches 1 at a corner
        5: [square(3, 10, 100)[::-1]],  # long edge along the short ones of 1 and 2
        6: [square(200, 0, 5)],
    }
    found = {tuple(r)[:4]: r.border_m for r in GEO.adjacency_frame(layer(spark, shapes, repeat=True)).collect()}
    expected = {(1, 2): 10, (1, 3): 8, (1, 5): 7, (2, 5): 10}
    assert found == {(a, b, f"n{a}", f"n{b}"): pytest.approx(length, abs=2e-3) for (a, b), length in expected.items()}


def test_extra_vertices_and_direction_change_no_border(spark, small):
    boundaries = P.read(spark, small, P.BOUNDARIES)

    def denser(kind: str, text: str) -> str:
        parts = json.loads(text) if kind == "MultiPolygon" else [json.loads(text)]
        for part in parts:
            for i, ring in enumerate(part):
                middles = [[(a[0] + b[0]) / 2, (a[1] + b[1]) / 2] for a, b in zip(ring, ring[1:])]
                part[i] = [p for pair in zip(ring, middles) for p in pair][::-1]
                part[i].append(part[i][0])
        return json.dumps(parts if kind == "MultiPolygon" else parts[0])

    rows = [r.asDict() | {"coordinates": denser(r.geometry_type, r.coordinates) if r.feature_id % 2 else r.coordinates} for r in boundaries.collect()]
    changed = spark.createDataFrame(rows, boundaries.schema)
    before, after = ({tuple(r)[:2]: r.border_m for r in GEO.adjacency_frame(frame).collect()} for frame in (boundaries, changed))
    assert len(before) > 80 and before.keys() == after.keys()
    assert all(after[pair] == pytest.approx(length, abs=1e-2) for pair, length in before.items())
