"""Token counts with a cache keyed by digests of the text and of the tokenizer.

Every text is reduced to the SHA-256 digest of its normalised content. Digests
found in the stored cache take their count from there; of the others each is
encoded once, whatever the number of copies, and appended to the cache, so the
next run over grown or overlapping data encodes only what is new. The cache is
kept per tokenizer version (the digest of its file).
"""

from __future__ import annotations

import hashlib
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcela.llm.batches import Memo, add_columns, kept, texts

CACHE_SCHEMA = "digest string, n_tokens long"
# A word of Latin letters before a space or a simple mark, or else all up to the next space.
# The dotted capital I is left out, as it ends in a mark once it is in lower case.
CHUNKS = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ɏ]++(?=[ \n.,;:!?]|$)|[^ \n]+").findall


class TokenCounter:
    """Counts the tokens of texts for a tokenizer that drops white space.

    Such a tokenizer never joins characters across a space, nor a letter with a
    mark that follows it, so the count of a text is the sum over its chunks.
    Tokenizers that keep white space are given whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.counts = Memo(self._count, limit=300_000)
        letters = self._count("ab cd\nef, gh")
        self.by_chunk = (
            self._count("  \n ") == 0
            and letters == sum(map(self._count, ["ab", "cd", "ef", ",", "gh"]))
            and self._count("a" * 50 + " . " + "a" * 50) == 2 * self._count("a" * 50) + 1
        )

    def _count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def count(self, text: str) -> int:
        if not self.by_chunk:
            return self._count(text)
        return sum(map(self.counts.__getitem__, CHUNKS(text)))


def count_texts(frame: DataFrame, definition: str, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns plus ``n_tokens`` of every text, all encoded anew."""

    def make():
        count = kept(TokenCounter, definition).count
        return lambda column: [pa.array([count(value) for value in texts(column)], pa.int64())]

    return add_columns(frame, [text], keep, "n_tokens long", make)


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts, one row per digest; an absent cache is made, empty."""
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(path)
    # Runs side by side may append the same digest twice, with the same count.
    return spark.read.schema(CACHE_SCHEMA).parquet(path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    documents: DataFrame, tokenizer_path: str | Path, cache_root: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its key, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    Null and empty texts have zero of both. Rows with equal texts, or with a
    null or repeated key, each keep a row of their own. Counts are as the
    tokenizer gives them without special, begin or end tokens added.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    version = hashlib.sha256(definition.encode()).hexdigest()
    cache = f"{cache_root.rstrip('/')}/{version}"
    content = documents.select(
        F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("content")
    )
    # White space around a text never becomes a token of a tokenizer that drops it; others keep it.
    strip = kept(TokenCounter, definition).by_chunk
    normal = F.trim("content") if strip else F.col("content")
    digest = F.sha2(normal, 256).alias("digest")
    known = read_cache(spark, cache)
    # The row with the smallest key stands for all copies of a text.
    missing = (
        content.where(F.col("key").isNotNull())
        .select(digest, "key")
        .groupBy("digest")
        .agg(F.min("key").alias("key"))
        .join(known, "digest", "left_anti")
    )
    nameless = content.where(F.col("key").isNull()).select(digest, "content").join(known, "digest", "left_anti")
    texts_to_encode = (
        content.select("key", digest, normal.alias("content"))
        .join(missing.hint("shuffle_hash"), ["key", "digest"], "left_semi")
        .select("digest", "content")
        .unionByName(nameless)
    )
    count_texts(texts_to_encode, definition, ["digest"], "content").write.mode("append").parquet(cache)
    sized = content.select("key", digest, F.octet_length("content").cast("long").alias("n_bytes"))
    counted = sized.join(read_cache(spark, cache), "digest", "left")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens")
