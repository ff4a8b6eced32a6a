"""One job per operator over a folder of tables (``documents``, ``pages``, ``benchmark``) in Parquet.

Each function takes the session and the folder, applies its operator to the
whole table and returns the full result. Tokenizer files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.llm.contamination import find_contamination
from parcela.llm.fingerprints import group_near_duplicates
from parcela.llm.languages import held_out, identify_languages, train_language_model
from parcela.llm.licences import find_licences, train_licence_model
from parcela.llm.page_text import extract_text
from parcela.llm.personal_data import find_personal_data, train_span_classifier
from parcela.llm.pieces import round_trip_pieces
from parcela.llm.quality import measure_quality
from parcela.llm.repeats import remove_repeats
from parcela.llm.secret_scan import scan_secrets
from parcela.llm.token_counts import count_tokens
from parcela.session import workspace

CONTEXT_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(text: str | Column) -> Column:
    return F.sha2(text, 256)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token number and digests of the SentencePiece ids and of the text decoded from them, per document."""
    encoded = round_trip_pieces(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), ["doc_id"])
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join("ids", ",")).alias("ids_sha256"),
        digest("decoded").alias("decoded_sha256"),
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice of the documents with its family."""
    documents = table(spark, folder, "documents")
    return find_licences(documents, train_licence_model(documents))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document; groups are linked by fingerprints at most two bits apart."""
    return group_near_duplicates(table(spark, folder, "documents"), words=3, radius=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rule and verdict of the quality rules per document."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return measure_quality(table(spark, folder, "documents"), ["doc_id"]).select(columns)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place."""
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and spans of secrets per document."""
    found = scan_secrets(table(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", "n_assign", "n_access", "n_hex", digest("base_spans").alias("base_sha256"), "spans")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is marked as held out."""
    documents = table(spark, folder, "documents")
    model = train_language_model(documents.where(~held_out()))
    predicted = identify_languages(documents, model, ["doc_id"])
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and number of tokens per document, and whether it is over a context of 2,048 tokens."""
    cache = workspace(spark, "token_counts")
    counted = count_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, folder, "pages"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and spans of personal data per document."""
    documents = table(spark, folder, "documents")
    found = find_personal_data(documents, train_span_classifier(documents), ["doc_id"])
    counts = ["n_email", "n_ip", "n_card", "n_phone"]
    return found.select("doc_id", *counts, digest("base_spans").alias("base_sha256"), "spans")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words that repeat, and a digest of the others."""
    found = remove_repeats(table(spark, folder, "documents"), ["doc_id"], length=35)
    return found.select("doc_id", "n_words", "n_removed", digest("kept").alias("kept_sha256"))
