"""Near-duplicate texts by SimHash: fingerprints within a few bits, found by a generalised pigeonhole rule.

If two 64-bit fingerprints differ in at most ``r`` bits and the bits are dealt
into parts with thresholds ``t`` whose ``t + 1`` add up to ``r + 1``, then some
part differs in no more bits than its own threshold (a threshold of -1 leaves
the part out). So it is enough to compare fingerprints that agree, within that
threshold, on a part. Correlated bits share a part, because a part of them
tells less apart than its width suggests, and dynamic programming chooses the
thresholds with the fewest expected candidates, counted over all fingerprints.

Some part values are shared by very many fingerprints, as in a large group of
near copies. There, pairs would grow with the square of the group. Instead
each such fingerprint is listed under every point one bit away; two that
differ in at most two bits have such a point in common, and a point has at most
65 fingerprints around it. No link is lost and none needs all pairs.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcela.llm.batches import add_columns, texts
from parcela.llm.components import connected_components
from parcela.session import shared_root

BITS = 64
SEED = 42
# Beyond this many fingerprints with one part value, points one bit away are fewer than pairs.
CROWDED = 2 * (BITS + 1)
PART_COUNTS = (2, 3, 4)


def simhash(text: str, words_per_shingle: int = 3) -> int:
    """The fingerprint of a text as a signed 64-bit integer; zero if it has no words.

    Words are separated by ASCII white space and A-Z is lower-cased. Each bit is
    set if it is in the XXH64 of over half the shingles, repeats included.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(words_per_shingle, len(words)))]
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*shifted))), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprints(documents: DataFrame, keep: list[str], text: str = "text", words: int = 3) -> DataFrame:
    """The ``keep`` columns plus ``bits``, the fingerprint of every whole text (null: zero)."""

    def make():
        return lambda column: [pa.array([simhash(value, words) for value in texts(column)], pa.int64())]

    return add_columns(documents, [text], keep, "bits long", make)


def _bit(i: int) -> int:
    """Bit ``i`` of a signed 64-bit integer."""
    return 1 << i if i < 63 else -(1 << 63)


def _mask(part: list[int]) -> int:
    return sum(map(_bit, part))


def bit_correlations(fingerprints: DataFrame) -> np.ndarray:
    """The absolute correlation of every two bits over all fingerprints."""

    def products(batches):
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            octets = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            ones = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            ones = np.hstack([ones, np.ones((len(ones), 1), np.float32)])
            total += ones.T @ ones
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel(), pa.float64())], names=["i", "j", "n"]
        )

    sums = fingerprints.select("bits").mapInArrow(products, "i int, j int, n double").groupBy("i", "j").agg(F.sum("n"))
    both = np.zeros((BITS + 1, BITS + 1))
    for i, j, n in sums.collect():  # 65 by 65 sums, whatever the number of fingerprints
        both[i, j] = n
    size = max(both[BITS, BITS], 1.0)
    mean = both[:BITS, BITS] / size
    deviation = np.sqrt(np.clip(mean * (1 - mean), 1e-9, None))
    return np.abs(both[:BITS, :BITS] / size - np.outer(mean, mean)) / np.outer(deviation, deviation)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deals the bits into parts of about equal size so that correlated bits meet."""
    room = -(-BITS // parts)
    left = set(range(1, BITS))
    grouped = [[0]]
    while len(grouped) < parts:  # each part starts with the bit least tied to those that others start with
        seeds = [part[0] for part in grouped]
        grouped.append([min(left, key=lambda bit: (correlation[bit, seeds].max(), bit))])
        left.discard(grouped[-1][0])
    while left:
        _, bit, k = max(
            (correlation[bit, part].mean(), -bit, -k) for k, part in enumerate(grouped) if len(part) < room for bit in left
        )
        grouped[-k].append(-bit)
        left.discard(-bit)
    return grouped


def allocate_thresholds(costs: list[list[float]], radius: int) -> tuple[float, list[int]]:
    """The cheapest thresholds whose ``t + 1`` add up to ``radius + 1``; ``costs[k][t + 1]`` is that of part ``k``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (total, chosen) in best.items():
            for more in range(radius + 2 - spent):
                option = (total + cost[more], [*chosen, more - 1])
                step[spent + more] = min(step.get(spent + more, option), option)
        best = step
    return best[radius + 1]


def _variants(part: list[int], radius: int) -> list[int]:
    """What to flip in a part to reach every value within a radius."""
    found = {0}
    for _ in range(radius):
        found |= {flip ^ _bit(i) for flip in found for i in part}
    return sorted(found)


def choose_parts(fingerprints: DataFrame, radius: int) -> list[tuple[list[int], int]]:
    """The parts of the bits and their thresholds that promise the fewest candidates."""
    correlation = bit_correlations(fingerprints)
    layouts = [group_bits(correlation, count) for count in PART_COUNTS]
    parts = [part for layout in layouts for part in layout]
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("part"), F.col("bits").bitwiseAND(F.lit(_mask(p))).alias("value")) for k, p in enumerate(parts)]))
    crowds = fingerprints.select(values.alias("x")).groupBy("x.part", "x.value").count()
    work = F.sum(F.least(F.col("count") * F.col("count"), F.col("count") * CROWDED))
    met = {row.part: float(row.met) for row in crowds.groupBy("part").agg(work.alias("met")).collect()}
    costs = [[0.0, *(len(_variants(part, t)) * met.get(k, 0.0) for t in range(radius + 1))] for k, part in enumerate(parts)]
    options, start = [], 0
    for layout in layouts:
        cost, thresholds = allocate_thresholds(costs[start : start + len(layout)], radius)
        options.append((cost, list(zip(layout, thresholds))))
        start += len(layout)
    return [(part, t) for part, t in min(options, key=lambda option: option[0])[1] if t >= 0]


def _probes(fingerprints: DataFrame, parts: list[tuple[list[int], int]], own: bool) -> DataFrame:
    """One row per part and value that a fingerprint has (``own``) or reaches within the part's threshold."""

    def rows(k: int, part: list[int], threshold: int) -> Column:
        value = F.col("bits").bitwiseAND(F.lit(_mask(part)))
        flips = F.array(*map(F.lit, _variants(part, 0 if own else threshold)))
        return F.transform(flips, lambda flip: F.struct(F.lit(k).alias("part"), value.bitwiseXOR(flip).alias("value")))

    found = F.explode(F.concat(*[rows(k, part, threshold) for k, (part, threshold) in enumerate(parts)]))
    return fingerprints.select("bits", found.alias("x")).select("bits", "x.part", "x.value")


def near_fingerprints(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints of the column ``bits`` within ``radius`` (1 or 2) bits.

    Every link joins two fingerprints at most that far apart, and any two such
    are connected by links; in crowded places not by a link of their own.
    """
    if radius not in (1, 2):
        raise ValueError("the radius must be 1 or 2")
    parts = choose_parts(fingerprints, radius)
    index, probes = _probes(fingerprints, parts, own=True), _probes(fingerprints, parts, own=False)
    crowded = index.groupBy("part", "value").count().where(F.col("count") > CROWDED).select("part", "value")
    calm = index.join(crowded, ["part", "value"], "left_anti").withColumnRenamed("bits", "other")
    apart = F.bit_count(F.col("bits").bitwiseXOR(F.col("other")))
    pairs = probes.join(calm, ["part", "value"]).where((F.col("bits") < F.col("other")) & (apart <= radius))
    points = F.explode(F.array(*[F.col("bits").bitwiseXOR(F.lit(flip)) for flip in [0, *map(_bit, range(BITS))]]))
    around = (
        probes.join(crowded, ["part", "value"], "left_semi")
        .select("bits").distinct()
        .select("bits", points.alias("point"))
        .groupBy("point")
        .agg(F.collect_set("bits").alias("near"))
        .where(F.size("near") > 1)
        .where(F.lit(True) if radius == 2 else F.array_contains("near", F.col("point")))
        .select((F.array_min("near") if radius == 2 else F.col("point")).alias("bits"), F.explode("near").alias("other"))
    )
    return pairs.select("bits", "other").union(around.where("bits <> other")).toDF("a", "b").distinct()


def group_near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, radius: int = 2
) -> DataFrame:
    """One row per document: its key, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest key reachable over links. Texts without
    words, null ones included, have fingerprint zero and are linked like any
    other. Repeated keys keep a row each; null keys are no component's id
    unless all keys of the component are null.
    """
    shared_root(documents.sparkSession)
    marked = add_fingerprints(documents, [key], text, words).toDF("key", "bits").checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("key").alias("first")).checkpoint()
    groups = connected_components(near_fingerprints(distinct.select("bits"), radius))
    labelled = distinct.join(groups, distinct.bits == groups.node, "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")
    )
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(least, "component").select("bits", "component_id")
    digits = F.lpad(F.lower(F.hex("bits")), 16, "0")
    return marked.join(named, "bits").select(F.col("key").alias(key), digits.alias("fingerprint"), "component_id")
