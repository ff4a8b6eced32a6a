"""Language identification: known words first, then ever shorter letter groups.

The model holds the log frequency of each word per language, and of letter
groups of one to five characters. A text's words are scored by their own
frequency if the word is known; an unseen word is scored by its longest known
letter groups, falling back to shorter ones where those are unknown.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.llm.batches import Memo, add_columns, let_go, texts

UNDETERMINED = "und"
LONGEST_GROUP = 5
# A training task hands its counts on once it holds so many.
COUNTS_HELD = 100_000
# Runs of letters; one of over 64 letters counts as several words.
WORDS = re.compile(r"[^\W\d_]{1,64}").findall


def letter_groups(word: str, size: int) -> list[str]:
    """The letter groups of one size of a word, with a space on both sides if they are of two letters or more."""
    padded = f" {word} " if size > 1 else word
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language (columns) of words and letter groups (rows of ``table``)."""

    languages: list[str]
    rows: dict[str, int]
    table: np.ndarray

    def score_word(self, word: str) -> bytes:
        """Log probabilities of a word per language, as 32-bit floats; all zero if nothing of it is known."""
        row = self.rows.get(f"w{word}")
        if row is None:
            return self._score_groups(word).astype(np.float32).tobytes()
        return self.table[row].tobytes()

    def _score_groups(self, word: str) -> np.ndarray:
        for size in range(min(LONGEST_GROUP, len(word) + 2), 0, -1):
            groups = letter_groups(word, size)
            known = [row for group in groups if (row := self.rows.get(f"g{group}")) is not None]
            if 2 * len(known) >= len(groups):
                return self.table[known].mean(axis=0)
        return np.zeros(len(self.languages))


def train_language_model(
    examples: DataFrame, text: str = "text", language: str = "lang", sample_rows: int = 4000
) -> LanguageModel:
    """Learns from at most about ``sample_rows`` different labelled texts, chosen by the hash of the text.

    Every language has an equal part of them, or all its texts if they are
    fewer, so that a rare language is learned from a table of any size. The
    sample bounds the model: its words and letter groups are counted in Spark
    and only those seen at least three times reach the driver. Rows without a
    text or a language teach nothing. Copies of a text count once, however many
    there are.
    """
    labelled = examples.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull()
    )
    different = F.approx_count_distinct(F.xxhash64("text"), 0.02)
    sizes = labelled.groupBy("lang").agg(different).collect()  # a row per language, as the model has columns
    shares = {lang: min(1.0, sample_rows / len(sizes) / size) for lang, size in sizes}
    limits = F.create_map(*[F.lit(x) for lang, share in shares.items() for x in (lang, int(share * 1_000_003) + 1)])
    limit = limits.cast("map<string, int>")[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < limit).distinct()

    def handed_on(counts: Counter) -> pa.RecordBatch:
        langs, units = zip(*counts)
        columns = [pa.array(langs, pa.string()), pa.array(units, pa.string()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "unit", "n"])

    def count(batches):
        let_go()
        counts: Counter = Counter()
        for batch in batches:
            words: Counter = Counter()
            for value, lang in zip(texts(batch.column(0)), batch.column(1).to_pylist()):
                words.update((lang, word) for word in WORDS(value.lower()))
            for (lang, word), n in words.items():
                counts[lang, f"w{word}"] += n
                for size in range(1, LONGEST_GROUP + 1):
                    for group in letter_groups(word, size):
                        counts[lang, f"g{group}"] += n
                if len(counts) >= COUNTS_HELD:
                    yield handed_on(counts)
                    counts.clear()
        if counts:
            yield handed_on(counts)

    counted = (
        sample.mapInArrow(count, "lang string, unit string, n long")
        .groupBy("unit")
        .agg(F.collect_list(F.struct("lang", "n")).alias("by"), F.sum("n").alias("total"))
        .where("total >= 3")
    )
    # One job and plain arrays: a Python object per count would take many times the memory.
    counts = counted.select("unit", "by").toArrow().combine_chunks()
    units = counts["unit"].to_pylist()
    found = pa.concat_arrays(counts["by"].chunks or [pa.array([], counts.schema.field("by").type)])
    by = found.flatten()
    named = by.field("lang").dictionary_encode()
    languages = sorted(named.dictionary.to_pylist())
    column = np.array([languages.index(lang) for lang in named.dictionary.to_pylist()], dtype=int)
    table = np.full((len(units), len(languages)), 0.5)
    np.add.at(table, (pc.list_parent_indices(found).to_numpy(), column[named.indices.to_numpy()]), by.field("n").to_numpy())
    # Frequencies are relative to all words, or all groups of the same size, of the language.
    kinds = np.array([0 if unit[0] == "w" else len(unit) - 1 for unit in units], dtype=int)
    for kind in set(kinds.tolist()):
        table[kinds == kind] /= table[kinds == kind].sum(axis=0)
    logs = np.minimum(np.log(table), -1e-6)  # zero is for unknown words
    return LanguageModel(languages, {unit: i for i, unit in enumerate(units)}, logs.astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns plus ``lang_pred``, ``score`` (its probability, 0 to 1) and ``known`` of every whole text.

    A null text and one without letters are ``und`` with score 0, as is every
    text if the model learned no language. ``known`` is false for these, and for
    a text of which the model knows no word or letter group, as in a script that
    it never saw: there all languages are equally likely. Ties go to the first
    language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    def make():
        let_go()
        model = shared.value
        scores = Memo(model.score_word, limit=100_000)
        width = len(model.languages)

        def predict(value: str) -> tuple[str, float, bool]:
            words = WORDS(value.lower())
            if not width or not any(map(str.isalpha, value)):
                return UNDETERMINED, 0.0, False
            total = np.frombuffer(b"".join(map(scores.__getitem__, words)), np.float32).reshape(-1, width).sum(0, float)
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            return model.languages[best], float(odds[best] / odds.sum()), bool(total.any())

        return lambda column: list(zip(*map(predict, texts(column)))) or [[], [], []]

    return add_columns(documents, [text], keep, "lang_pred string, score double, known boolean", make)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter kept out of training."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))
