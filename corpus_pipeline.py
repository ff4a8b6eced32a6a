"""Prepares a text corpus for training: five stages, each over all that the one before it kept.

Every stage takes ``(spark, docs, folder)``, where ``docs`` has the columns of
the ``documents`` table, and returns such a table again; only the last returns
token ids. ``run`` writes each stage's result to the shared folder and reads it
back for the next, so a lost executor or a restart never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.llm import queries
from parcela.llm.contamination import find_contamination
from parcela.llm.fingerprints import group_near_duplicates
from parcela.llm.languages import identify_languages, train_language_model
from parcela.llm.pieces import round_trip_pieces
from parcela.llm.secret_scan import mask_secrets
from parcela.session import fresh_workspace

ROW = "corpus_row_number"


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language cannot be told: without letters, or with no word or letter group that is known."""
    places = [f"column_{i}" for i in range(len(docs.columns))]  # names of the input may clash with new ones
    text = places[docs.columns.index("text")]
    known = identify_languages(docs.toDF(*places), train_language_model(docs), places, text)
    return known.where("known").select(places).toDF(*docs.columns)


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``ROW``, since ids may be null or repeated; written, so that it stays."""
    written = fresh_workspace(spark, "numbered")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(written)
    return spark.read.parquet(written)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of every group of near duplicates: that with the smallest id, null ids last."""
    numbered = number_rows(spark, docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    groups = group_near_duplicates(numbered.select(place.alias("place"), "text"), "place", words=3, radius=2)
    first = groups.where(F.col(f"place.{ROW}") == F.col(f"component_id.{ROW}")).select(f"place.{ROW}")
    return numbered.join(first, ROW, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    numbered = number_rows(spark, docs)
    found = find_contamination(numbered, queries.table(spark, folder, "benchmark"), ROW).select(ROW).distinct()
    written = fresh_workspace(spark, "contaminated")
    found.write.parquet(written)
    return numbered.join(spark.read.parquet(written), ROW, "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks credentials within the texts; no document is dropped."""
    return mask_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of every text, and whether decoding them gives the text back."""
    model = queries.tokenizer_file("piece_bpe_32k.model")
    encoded = round_trip_pieces(docs, model, ["doc_id", "lang", "source", "text"])
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret masking", hide_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder and returns the encoded corpus."""
    docs = queries.table(spark, folder, "documents")
    root = fresh_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
