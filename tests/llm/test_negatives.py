"""Hard negatives against plain scores of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcela.llm.negatives import mine_negatives


def plain(rows: list[tuple], every: int, positives: int = 5, negatives: int = 3) -> list[tuple]:
    """``rows`` are (key, vector, label); anchors are those whose key ``every`` divides."""
    usable = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])]
    scaled = [[math.floor(256 * x) for x in r[1]] for r in usable]
    found = []
    for i, (anchor, _, label) in enumerate(usable):
        if anchor % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(scaled[i], other)), usable[j][0], j) for j, other in enumerate(scaled) if j != i)
        near = [(-s, k) for s, k, j in ranked if usable[j][2] == label][:positives]
        for score, positive in near:
            hard = [(-s, k) for s, k, j in ranked if usable[j][2] != label and 50 * score <= -100 * s <= 95 * score][:negatives]
            found += [(anchor, positive, rank, k, score, s) for rank, (s, k) in enumerate(hard, 1)]
    return sorted(found)


def made_up_rows(size: int) -> list[tuple]:
    draw = np.random.default_rng(size)
    centres = draw.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + 0.7 * draw.normal(size=12)).astype(np.float32).tolist(), int(draw.integers(4))) for i in range(size)]
    copied = [(size + i, rows[3][1], i % 4) for i in range(size // 2)]
    odd = [(-10, [0.0] * 12, 1), (-20, [1e9, -1e5], 2), (-30, [1.0, 2.0, 3.0], 2), (-40, [], 0), (-50, rows[4][1], None), (-60, None, 1)]
    odd += [(-70, [math.nan] * 12, 1), (-80, [math.inf] * 12, 1), (-90, [1.0, None], 1), (None, rows[5][1], 1), (20, rows[0][1], 2), (20, rows[0][1], 2)]
    return rows + copied + odd


@pytest.mark.parametrize("size", [60, 700])
def test_negatives_equal_plain_scores(spark, size):
    rows = made_up_rows(size)
    held = [(k, v if v is None else [x if x is None else max(min(x, 2**19), -(2**19)) for x in v] if k == -20 else v, c) for k, v, c in rows]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("key", F.lit("clash"))
    found = mine_negatives(vectors.repartition(6), anchors=F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == plain(held, 10)


def test_empty_and_unlabelled_tables(spark):
    vectors = spark.createDataFrame([(1, [1.0], None)], "vec_id long, embedding array<float>, label int")
    assert mine_negatives(vectors, anchors=F.lit(True)).collect() == []
    assert mine_negatives(vectors.limit(0), anchors=F.lit(True)).collect() == []
