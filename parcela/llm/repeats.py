"""Removes passages that repeat within or between texts: level-wise doubling over windows of words.

A passage of ``length`` words can only repeat if its parts do. So windows of a
shorter length are looked up first, and only where they repeat is the next
length, at most twice as long, looked up, until the full length is reached or
nothing is left. Most of a corpus drops out at the first length.

Of the first length not every window is needed. In each possible passage the
window with the smallest hash stands for it; equal passages choose equal
windows, and neighbouring passages mostly choose the same one.

Texts are packed into blocks of some megabytes. A block asks for the hashes of
its windows, dealt into buckets by another hash, and gets back one bit for each:
whether the hash came more than once. The number of buckets grows with the
corpus, so that a task holds a bounded number of hashes, and a block sends a
hash twice at most, so that very frequent passages crowd no bucket.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh64_intdigest

from parcela.session import fresh_workspace

LENGTH = 35
BLOCK_BYTES = 1 << 22
BUCKET_HASHES = 1 << 21
WORD_BYTES = 6  # of a common text, the space included
LEAST_BUCKETS = 64
SHORT = 24  # shorter passages are looked up at once

BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64


def lengths(length: int) -> list[int]:
    """The lengths to look up: each at most twice the one before, the last one ``length``."""
    return [length] if length < SHORT else [*lengths(-(-length // 2)), length]


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of so many consecutive word hashes."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(BASE, len(words)), dtype=np.uint64)])
    back = _powers(pow(BASE, -1, 1 << 64), len(words) - length + 1)
    return mix((sums[length:] - sums[:-length]) * back)


def smallest_of_each_run(values: np.ndarray, run: int) -> np.ndarray:
    """For every ``run`` consecutive values, the place of the smallest one (the first of equal ones)."""
    places, width = np.arange(len(values)), 1
    while width < run:  # the smallest of two overlapping halves
        step = min(width, run - width)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        width += step
    return places


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes sorted by bucket, their buckets, how often each came, and each given hash's place among them."""
    distinct, places, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    bucket = (mix(distinct ^ np.uint64(BASE)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return distinct[order], bucket[order], counts[order], back[places]


def _runs(bucket: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of every run of equal numbers."""
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
    return zip(cuts[:-1], cuts[1:]) if len(bucket) else iter(())


class Block:
    """Some texts and the starts of windows of the full length that may still repeat in them."""

    def __init__(self, texts: pa.Array, length: int, buckets: int):
        self.texts = texts.cast(pa.binary()).to_pylist()
        self.steps, self.buckets = lengths(length), buckets
        self.words = []
        for text in self.texts:
            words = (text or b"").split()
            self.words.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))
        self.alive = [np.arange(max(0, len(words) - length + 1)) for words in self.words]

    def _windows(self, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every text the hashes of its windows at a level, and for each live start the window that decides on it."""
        for words, alive in zip(self.words, self.alive):
            hashes = window_hashes(words, self.steps[level]) if len(alive) else words[:0]
            if level == 0 and len(alive):
                alive = smallest_of_each_run(hashes, self.steps[-1] - self.steps[0] + 1)
            yield hashes, alive

    def ask(self, level: int) -> Iterator[tuple[int, bytes]]:
        """Buckets and the hashes to send there; one that repeats within the block is sent twice."""
        hashes = np.concatenate([words[np.unique(places)] for words, places in self._windows(level)])
        distinct, bucket, counts, _ = _by_bucket(hashes, self.buckets)
        for start, end in _runs(bucket):
            again = distinct[start:end][counts[start:end] > 1]
            yield int(bucket[start]), np.concatenate([distinct[start:end], again]).tobytes()

    def keep(self, level: int, answers: dict[int, bytes]) -> None:
        """Drops the starts whose window at this level came only once."""
        hashes = [words[places] for words, places in self._windows(level)]
        distinct, bucket, _, places = _by_bucket(np.concatenate(hashes), self.buckets)
        repeated = np.zeros(len(distinct), bool)
        for start, end in _runs(bucket):
            bits = np.frombuffer(answers[int(bucket[start])], np.uint8)
            repeated[start:end] = np.unpackbits(bits, count=end - start)
        cuts = np.cumsum([len(found) for found in hashes])[:-1]
        self.alive = [alive[found] for alive, found in zip(self.alive, np.split(repeated[places], cuts))]

    def without_repeats(self) -> Iterator[tuple[int, int, bytes]]:
        """For every text its number of words, how many of them lie in a live window, and the others."""
        for text, alive in zip(self.texts, self.alive):
            words = (text or b"").split()
            edges = np.zeros(len(words) + 1, np.int64)
            edges[alive] += 1
            edges[alive + self.steps[-1]] -= 1
            stays = np.cumsum(edges[:-1]) == 0
            yield len(words), len(words) - int(stays.sum()), b" ".join(itertools.compress(words, stays))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, texts first, as compressed blocks of about ``BLOCK_BYTES`` of text; a longer text has a block of its own."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch.slice(start, end - start))
            columns = [pa.array([int(ends[end - 1]) - before]), pa.array([sink.getvalue().to_pybytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["size", "packed"])
            start = end


def _settle(table: pa.Table) -> pa.Table:
    """For the hashes that each block sent to a bucket, a bit each: whether it came more than once."""
    sent = [np.frombuffer(hashes, np.uint64) for hashes in table["hashes"].to_pylist()]
    every = np.concatenate(sent)
    ordered = np.sort(every)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    places = np.searchsorted(repeated, every)
    found = (places < len(repeated)) & (np.append(repeated, every[:1])[places] == every)
    bits = [np.packbits(part).tobytes() for part in np.split(found, np.cumsum([len(hashes) for hashes in sent])[:-1])]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "bits": pa.array(bits, pa.binary()), "any": [len(repeated) > 0] * len(sent)})


def remove_repeats(documents: DataFrame, keep: list[str], text: str = "text", length: int = LENGTH) -> DataFrame:
    """The ``keep`` columns plus ``n_words``, ``n_removed`` and ``kept``, the text without its repeated passages.

    A word goes if it lies in a window of ``length`` words that also starts
    anywhere else, in the same text or another one; the first copy goes as well.
    Words are separated by ASCII white space and compared as they are; those
    that stay are joined by single spaces. Null texts have no words, and texts
    of fewer than ``length`` words lose none. Rows that repeat are texts like
    any other and lose what they share.
    """
    spark, steps = documents.sparkSession, lengths(length)
    names = [F.col(f"`{name}`").alias(f"kept_{i}") for i, name in enumerate(keep)]
    rows = documents.select(F.col(f"`{text}`").alias("text"), *names)
    written = fresh_workspace(spark, "text_blocks")
    packed = rows.mapInArrow(_pack, "size long, packed binary")
    packed.withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{written}/blocks")
    blocks = spark.read.parquet(f"{written}/blocks")
    total = blocks.agg(F.sum("size")).first()[0] or 0
    buckets = max(LEAST_BUCKETS, total // WORD_BYTES // BUCKET_HASHES)

    def restored(batch: pa.RecordBatch, levels: int) -> Iterator[tuple[pa.RecordBatch, Block]]:
        """The rows of every block, and the block as the answers at so many levels leave it."""
        for i in range(len(batch)):
            with pa.ipc.open_stream(batch.column("packed")[i].as_buffer()) as reader:
                part = reader.read_next_batch()
            block = Block(part.column(0), length, buckets)
            answers = batch.column("answers")[i].as_py() if levels else []
            for level in range(levels):
                block.keep(level, {a["bucket"]: a["bits"] for a in answers or [] if a["level"] == level})
            yield part, block

    def asking(level: int):
        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, (_, block) in enumerate(restored(batch, level)):
                    sent = list(block.ask(level))
                    number = pa.array([batch.column("block")[i].as_py()] * len(sent), pa.int64())
                    columns = [number, pa.array([b for b, _ in sent], pa.int32()), pa.array([h for _, h in sent], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["block", "bucket", "hashes"])

        return ask

    answered, levels = blocks, 0
    while levels < len(steps):
        asked = answered.mapInArrow(asking(levels), "block long, bucket int, hashes binary")
        answers = asked.groupBy("bucket").applyInArrow(_settle, "block long, bucket int, bits binary, any boolean")
        answers.write.parquet(f"{written}/answers/level={levels}")
        levels += 1
        answers = spark.read.parquet(f"{written}/answers")
        gathered = answers.groupBy("block").agg(F.collect_list(F.struct("level", "bucket", "bits")).alias("answers"))
        answered = blocks.join(gathered, "block", "left")
        if not answers.where(F.col("any") & (F.col("level") == levels - 1)).take(1):
            break

    added = "n_words long, n_removed long, kept string"
    schema = T.StructType([*rows.schema.fields[1:], *T.StructType.fromDDL(added).fields])
    arrow = to_arrow_schema(schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in restored(batch, levels):
                words, removed, kept = zip(*block.without_repeats())
                made = [pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *made], names=arrow.names)

    return answered.mapInArrow(finish, schema).toDF(*keep, "n_words", "n_removed", "kept")
