"""Hard negatives for contrastive training: rows of another label that score almost as well as an anchor's positives.

Vectors are scaled to integers, so scores are exact. Every row keeps its angles
to a few reference directions. For two rows with angles ``s`` and ``t`` to one
direction, the angle between them lies between ``|s - t|`` and ``s + t``; the
cosines of both, times the norms, bound the score. The bounds are widened by more
than any rounding error. Whole windows of rows with close angles are judged this
way, and only where the bounds overlap the wanted scores are rows scored.

Rows are dealt into slices by their nearest direction, large ones into several.
A query visits the slices that its bounds allow. Each task compares a bounded
number of rows with a bounded number of queries and returns the best few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcela.session import fresh_workspace

DIRECTIONS = 16
SAMPLE_ROWS = 2000  # from which the reference directions are chosen; results do not depend on them
SLICE_ROWS = 1 << 16
LEAST_SLICES = 32
WINDOW_ROWS = 256
QUERY_ROWS = 1 << 16
LARGEST = 1 << 27  # of a scaled component, so that scores fit 64 bits
SLACK = 1e-5  # of a cosine; rounding errors of stored angles are far smaller
EXACT = 2.0**53
ANY_SCORE = (-(1 << 63), (1 << 63) - 1)
NO_MATCH = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter ones end in zeros."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    wide = np.zeros((len(column), int(sizes.max(initial=0))))
    wide[np.arange(wide.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return wide


def widened(values: np.ndarray, width: int) -> np.ndarray:
    return np.pad(values, ((0, 0), (0, max(0, width - values.shape[1]))))


def unit(values: np.ndarray) -> np.ndarray:
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-300)


def choose_directions(sample: np.ndarray, count: int = DIRECTIONS) -> np.ndarray:
    """Mean directions of groups of similar vectors, by a few rounds of spherical k-means."""
    sample = np.unique(unit(sample), axis=0)
    chosen = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)]
    for _ in range(8):
        nearest = (sample @ chosen.T).argmax(axis=1)
        means = [sample[nearest == i].sum(axis=0) if (nearest == i).any() else chosen[i] for i in range(len(chosen))]
        chosen = unit(np.array(means))
    return chosen


def score_bounds(norms: np.ndarray, angles: np.ndarray, windows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each query can have with any row of each window."""
    near, far = np.zeros((len(norms), len(windows["low"]))), np.full((len(norms), len(windows["low"])), np.pi)
    for i in range(angles.shape[1]):
        own, low, high = angles[:, i, None], windows["low"][:, i], windows["high"][:, i]
        near = np.maximum(near, np.maximum(own - high, low - own))
        far = np.minimum(far, np.minimum(own + high, 2 * np.pi - own - low))
    short, long = norms[:, None] * windows["short"], norms[:, None] * windows["long"]
    slack = SLACK * long + 1
    nearest, farthest = np.cos(near), np.cos(np.clip(far, 0, np.pi))
    return np.minimum(short * farthest, long * farthest) - slack, np.maximum(short * nearest, long * nearest) + slack


def integer_scores(queries: np.ndarray, rows: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products; ``largest`` is the greatest product of norms."""
    if largest < EXACT:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


class Best:
    """The best ``top`` rows of every query so far: higher scores first, then smaller keys."""

    def __init__(self, queries: int, top: int):
        self.top, self.least = top, np.full(queries, ANY_SCORE[0])
        self.found = np.zeros((4, 0), np.int64)  # query, score, key, row

    def add(self, query: np.ndarray, score: np.ndarray, key: np.ndarray, row: np.ndarray) -> None:
        every = np.hstack([self.found, np.stack([query, score, key, row])])
        every = every[:, np.lexsort((every[3], every[2], ~every[1], every[0]))]
        first = np.searchsorted(every[0], every[0])
        rank = np.arange(every.shape[1]) - first
        self.found = every[:, rank < self.top]
        full = every[:, rank == self.top - 1]
        self.least[full[0]] = full[1]


def best_matches(rows: pa.Table, queries: pa.Table, same_label: bool, top: int) -> pa.Table:
    """For every wanted range of scores of every query its best rows of the same label or of others."""
    order = np.lexsort((rows["angle"].to_numpy(), rows["cell"].to_numpy()))
    rows, queries = rows.take(order).combine_chunks(), queries.combine_chunks()
    vectors, asked = matrix(rows["vector"].combine_chunks()), matrix(queries["vector"].combine_chunks())
    width = max(vectors.shape[1], asked.shape[1])
    vectors, asked = widened(vectors, width), widened(asked, width)
    angles, norms = matrix(rows["angles"].combine_chunks()), rows["norm"].to_numpy()
    starts = np.arange(0, len(rows), WINDOW_ROWS)
    windows = {
        "low": np.minimum.reduceat(angles, starts), "high": np.maximum.reduceat(angles, starts),
        "short": np.minimum.reduceat(norms, starts), "long": np.maximum.reduceat(norms, starts),
    }
    numbers, keys, labels = (rows[name].to_numpy() for name in ("number", "key", "label"))
    own_angles, own_norms = matrix(queries["angles"].combine_chunks()), queries["norm"].to_numpy()
    own_number, own_label = queries["number"].to_numpy(), queries["label"].to_numpy()
    wanted = queries["wanted"].to_pylist()
    found = []
    for first in range(0, len(queries), WINDOW_ROWS):
        part = slice(first, first + WINDOW_ROWS)
        least, greatest = score_bounds(own_norms[part], own_angles[part], windows)
        for place in range(max(map(len, wanted[part]))):
            ranges = np.array([(w[place]["low"], w[place]["high"]) if place < len(w) else ANY_SCORE[::-1] for w in wanted[part]])
            best = Best(len(ranges), top)
            for window in np.argsort(-greatest.max(axis=0), kind="stable"):
                low = np.maximum(ranges[:, 0], best.least)
                near = np.flatnonzero((greatest[:, window] >= low) & (least[:, window] <= ranges[:, 1]) & (ranges[:, 0] <= ranges[:, 1]))
                if not len(near):
                    continue
                at = slice(starts[window], starts[window] + WINDOW_ROWS)
                scores = integer_scores(asked[part][near], vectors[at], own_norms[part].max() * windows["long"][window])
                fits = (scores >= low[near, None]) & (scores <= ranges[near, 1, None])
                fits &= (own_label[part][near, None] == labels[at]) == same_label
                fits &= own_number[part][near, None] != numbers[at]
                query, row = np.nonzero(fits)
                if len(query):
                    best.add(near[query], scores[query, row], keys[at][row], numbers[at][row])
            query, score, key, row = best.found
            found.append(np.stack([own_number[part][query], np.full(len(query), place), score, key, row]))
    query, place, score, key, row = np.hstack(found)
    return pa.table({"query": query, "place": pa.array(place, pa.int32()), "score": score, "key": key, "row": row})


def scaled_rows(vectors: DataFrame, key: str, vector: str, label: str, anchors: Column, scale: float) -> DataFrame:
    """The rows that take part, their vectors scaled to integers."""
    values = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    bound = F.lit(float(LARGEST))
    scaled = F.transform(values, lambda x: F.greatest(F.least(F.floor(F.greatest(F.least(x * scale, bound), -bound)), bound), -bound).cast("int"))
    names = [F.col(f"`{name}`").cast("long") for name in (key, label)]
    return vectors.where(finite & names[0].isNotNull() & names[1].isNotNull()).select(
        names[0].alias("key"), names[1].alias("label"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"), scaled.alias("vector")
    )


def add_angles(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    """Adds each row's norm, its angles to the directions, and which one is nearest (``cell``) at what ``angle``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("vector"))
            width = max(values.shape[1], directions.shape[1])
            angles = np.arccos(np.clip(unit(widened(values, width)) @ widened(directions, width).T, -1, 1)).astype(np.float32)
            cell = angles.argmin(axis=1)
            offsets = np.arange(0, angles.size + 1, angles.shape[1], dtype=np.int32)
            made = [
                pa.array(np.linalg.norm(values, axis=1)), pa.array(cell, pa.int32()), pa.array(angles[np.arange(len(cell)), cell]),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(angles.ravel())),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, "norm", "cell", "angle", "angles"])

    added = "norm double, cell int, angle float, angles array<float>"
    return rows.mapInArrow(measure, f"key long, label long, is_anchor boolean, vector array<int>, {added}")


def deal_into_slices(rows: DataFrame) -> tuple[DataFrame, dict[str, np.ndarray]]:
    """Adds ``slice`` and returns the ranges of angles and norms of every slice, which has a bounded number of rows."""
    cells = {row.cell: row["count"] for row in rows.groupBy("cell").count().collect()}  # one row per direction
    most = max(1, min(SLICE_ROWS, -(-sum(cells.values()) // LEAST_SLICES)))
    parts = [-(-cells.get(cell, 0) // most) or 1 for cell in range(DIRECTIONS)]
    firsts = np.cumsum([0, *parts[:-1]]).tolist()
    chosen = [F.get(F.array(*map(F.lit, numbers)), F.col("cell")) for numbers in (firsts, parts)]
    rows = rows.withColumn("slice", (chosen[0] + F.col("number") % chosen[1]).cast("int"))
    ends = [F.array(*[end(F.get("angles", F.lit(i))) for i in range(DIRECTIONS)]) for end in (F.min, F.max)]
    named = [ends[0].alias("low"), ends[1].alias("high"), F.min("norm").alias("short"), F.max("norm").alias("long")]
    slices = rows.groupBy("slice").agg(*named).orderBy("slice").collect()  # some hundred bytes for thousands of rows
    return rows, {name: np.array([row[name] for row in slices], float) for name in ("slice", "low", "high", "short", "long")}


MATCH = "query long, place int, score long, key long, row long"
QUERY = ["number", "label", "norm", "angles", "vector", "wanted"]


def search(rows: DataFrame, slices: dict[str, np.ndarray], queries: DataFrame, chunks: int, same_label: bool, top: int) -> DataFrame:
    """The ``top`` best rows for each wanted range of scores (``place``) of each query, ranked from 1."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least, greatest = score_bounds(batch.column("norm").to_numpy(), matrix(batch.column("angles")), slices)
            visited = np.zeros(least.shape, bool)
            for i, ranges in enumerate(batch.column("wanted").to_pylist()):
                for wanted in ranges:
                    if wanted["low"] <= wanted["high"]:
                        visited[i] |= (greatest[i] >= wanted["low"]) & (least[i] <= wanted["high"])
            query, place = np.nonzero(visited)
            numbers = pa.array(slices["slice"][place], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(query)).columns, numbers], names=[*QUERY, "slice"])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if len(left) and len(right):
            return best_matches(left, right, same_label, top)
        return pa.table({name: pa.array([], kind) for name, kind in zip(("query", "place", "score", "key", "row"), NO_MATCH)})

    queries = queries.select(QUERY)
    types = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in queries.schema)
    sent = queries.mapInArrow(route, f"{types}, slice int").withColumn("chunk", (F.col("number") % chunks).cast("int"))
    copies = rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).drop("is_anchor")
    matches = copies.groupBy("slice", "chunk").cogroup(sent.groupBy("slice", "chunk")).applyInArrow(compare, MATCH)
    ranked = Window.partitionBy("query", "place").orderBy(F.desc("score"), "key", "row")
    return matches.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)


def mine_negatives(
    vectors: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    scale: float = 256.0,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product with the anchor after every component was
    multiplied by ``scale`` and rounded down. The anchor's positives are its best
    other rows of the same label. For each, its negatives are the best rows of
    other labels that score ``lowest`` to ``highest`` percent of the positive.
    Ties go to the smaller key.

    Rows without key, label or vector, or with a component that is null or not
    finite, take no part. A vector that is shorter than others ends in zeros, and
    a scaled component beyond 2**27 counts as that. Repeated rows are rows of
    their own, also next to an anchor that they repeat. A positive whose score is
    below zero has no negatives.
    """
    spark, written = vectors.sparkSession, fresh_workspace(vectors.sparkSession, "vectors")
    rows = scaled_rows(vectors, key, vector, label, anchors, scale)
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    directions = choose_directions(matrix(sample)) if len(sample) else np.zeros((1, 1))
    directions = np.vstack([directions, np.repeat(directions[:1], DIRECTIONS - len(directions), axis=0)])
    add_angles(rows, directions).withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{written}/rows")
    rows, slices = deal_into_slices(spark.read.parquet(f"{written}/rows"))
    if not len(slices["slice"]):
        slices = {name: np.zeros((0, DIRECTIONS) if name in ("low", "high") else 0) for name in slices}
    asked = rows.where("is_anchor").drop("slice")
    chunks = max(1, -(-asked.count() // QUERY_ROWS))

    everything = F.array(F.struct(F.lit(ANY_SCORE[0]).alias("low"), F.lit(ANY_SCORE[1]).alias("high")))
    found = search(rows, slices, asked.withColumn("wanted", everything), chunks, True, positives)
    found.write.parquet(f"{written}/positives")
    found = spark.read.parquet(f"{written}/positives")

    def percent(share: int) -> Column:
        return F.col("score").cast("decimal(20,0)") * share / 100

    wanted = F.struct("rank", F.ceil(percent(lowest)).cast("long").alias("low"), F.floor(percent(highest)).cast("long").alias("high"))
    ranges = found.groupBy(F.col("query").alias("number")).agg(F.array_sort(F.collect_list(wanted)).alias("wanted"))
    ranges = ranges.withColumn("wanted", F.transform("wanted", lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high"))))
    hard = search(rows, slices, asked.join(ranges, "number"), chunks, False, negatives)

    pairs = found.select("query", (F.col("rank") - 1).alias("place"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score"))
    names = asked.select(F.col("number").alias("query"), F.col("key").alias("anchor_id"))
    return hard.join(pairs, ["query", "place"]).join(names, "query").select(
        "anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
