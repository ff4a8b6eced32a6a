"""Benchmark passages in documents: SimHash of item-sized windows, Hamming blocks, exact similarity.

A window as long as a benchmark item is compared with the items of that length.
Both have a 64-bit SimHash over their five-word shingles; the fingerprint is cut
into one block more than the largest distance allowed, so that every pair within
that distance agrees on a block and is found by an equality join. The weighted
similarity of the shingles, each counted as often as it occurs, then decides.

Only windows that share a shingle with an item can be similar to it. They are
found by looking all shingle hashes of the documents up in those of the items,
which places the window as the item lies; no other window needs a fingerprint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.llm.quality import let, shingle_hashes
from parcela.session import fresh_workspace

SHINGLE = 5
RADIUS = 20
SIMILARITY = 0.8
# Shingles of benchmark items, at 24 bytes each, up to which they are sent to every executor.
BROADCAST_SHINGLES = 1_000_000


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{M}\\p{N}]+")
    return F.filter(parts, lambda word: word != "")


def shingles(words: Column) -> Column:
    """The five-word shingles of a list of words as texts; a shorter list is one shingle."""
    last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
    return F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.array_join(F.slice(words, i, SHINGLE), " "))


def simhash(parts: Column) -> Column:
    """A fingerprint of 64 bits, each set if it is in over half the hashes of the shingles."""

    def fold(hashes: Column) -> Column:
        def add(bits: Column, i: Column) -> Column:
            ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, i).cast("int"))
            return bits.bitwiseOR(F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(0))

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)

    return let(F.transform(parts, lambda part: F.xxhash64(part)), fold)


def blocks(bits: Column) -> Column:
    """The fingerprint's ``RADIUS + 1`` blocks, each with its number."""
    cuts = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    values = [
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ]
    return F.array(*values)


def weighted_similarity(left: Column, right: Column) -> Column:
    """The weighted Jaccard similarity of two lists of shingles, each weighing as often as it occurs."""

    def times(parts: Column, part: Column) -> Column:
        return F.size(F.filter(parts, lambda other: other == part))

    both = F.aggregate(
        F.array_distinct(left), F.lit(0), lambda n, part: n + F.least(times(left, part), times(right, part))
    )
    return both / (F.size(left) + F.size(right) - both)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that it contains: both keys, ``similarity``, ``start`` and ``n_words``.

    An item counts as contained if some window of its length has a shingle
    similarity of at least 0.8 to it; the row gives the most similar window, the
    first of equals, in words from the document's start. An item of under five
    words is one shingle, so it must stand in the text word for word. Items and
    texts that are null or without words match nothing. Equal items each match.
    Of documents that share a key the best window is given.
    """
    spark = documents.sparkSession
    items = (
        benchmark.select(F.col(f"`{item_key}`").alias("item"), plain_words(F.col(f"`{item_text}`")).alias("words"))
        .withColumn("size", F.size("words"))
        .where(F.col("size") > 0)
    )
    folder = fresh_workspace(spark, "contamination")
    items.withColumn("parts", shingles(F.col("words"))).withColumn("bits", simhash(F.col("parts"))).write.parquet(
        f"{folder}/items"
    )
    items = spark.read.parquet(f"{folder}/items")
    short = items.where(F.col("size") < SHINGLE).select("size").distinct().collect()  # at most four
    lengths = [*sorted(size for (size,) in short), SHINGLE]

    known = (
        items.select("size", F.posexplode(shingle_hashes(F.col("words"), F.least("size", F.lit(SHINGLE)))).alias("at", "hash"))
        .select("hash", "size", "at").distinct()
    )
    if known.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)

    worded = documents.select(
        F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{text}`").alias("copy"), plain_words(F.col(f"`{text}`")).alias("words")
    )
    # One pass per length: hashes that are exploded where they are made are computed once.
    hashed = reduce(
        DataFrame.union,
        [
            worded.select("key", "copy", F.size("words").alias("length"), F.posexplode(shingle_hashes(F.col("words"), n)).alias("place", "hash"))
            for n in lengths
        ],
    )
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.col("length") - F.col("size")))
    found = hashed.join(known, "hash").select("key", "copy", start.alias("start"), "size").distinct()
    found.groupBy("key", "copy").agg(F.collect_set(F.struct("start", "size")).alias("windows")).write.parquet(f"{folder}/windows")

    # The written table's size lets Spark choose between sending it to all executors and a shuffle.
    placed = spark.read.parquet(f"{folder}/windows").withColumnsRenamed({"key": "window_key", "copy": "window_copy"})
    windows = (
        worded.join(placed, F.col("key").eqNullSafe(F.col("window_key")) & (F.col("copy") == F.col("window_copy")))
        .select("key", "words", F.explode("windows").alias("window"))
        .select("key", "window.start", "window.size", F.slice("words", F.col("window.start") + 1, F.col("window.size")).alias("words"))
        .withColumn("parts", shingles(F.col("words")))
        .withColumn("bits", simhash(F.col("parts")))
        .select("key", "start", "size", "parts", "bits")
    )
    windows.write.parquet(f"{folder}/fingerprints")
    windows = spark.read.parquet(f"{folder}/fingerprints")

    sides = [
        side.select(*columns, "size", F.col("bits").alias(name), F.explode(blocks(F.col("bits"))).alias("b")).select(
            *columns, "size", name, "b.block", "b.value"
        )
        for side, columns, name in ((windows, ["key", "start", "parts"], "bits"), (items.withColumnRenamed("parts", "item_parts"), ["item", "item_parts"], "item_bits"))
    ]
    differing = F.col("bits").bitwiseXOR(F.col("item_bits"))
    # Of several blocks that agree, the lowest one reports the pair.
    agreeing = F.array_min(
        F.transform(
            F.filter(blocks(differing), lambda b: b["value"] == 0), lambda b: b["block"]
        )
    )
    candidates = sides[0].join(sides[1], ["size", "block", "value"]).where(
        (F.bit_count(differing) <= RADIUS) & (F.col("block") == agreeing)
    )
    similar = candidates.withColumn("similarity", weighted_similarity(F.col("parts"), F.col("item_parts")))
    best = similar.where(F.col("similarity") >= SIMILARITY).groupBy("key", "item").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("before"), "size")).alias("best")
    )
    return best.select(
        F.col("key").alias(key),
        F.col("item").alias(item_key),
        "best.similarity",
        (-F.col("best.before")).alias("start"),
        F.col("best.size").alias("n_words"),
    )
