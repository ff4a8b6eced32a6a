"""Text quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a ratio of counts over the whole text: word length, symbols,
capitals, stop words, repeated lines and repeated passages. All counts are
Spark's own functions over the text's array of words; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WINDOW = 8

# Frequent function words of English, German, French and Spanish; any two of them are enough.
STOP_WORDS = (
    "the of and to in a is that it was for on with as by at from are be this or "
    "der die das und in zu den ist von mit sich auf für im nicht ein eine als auch "
    "le la les de des du et un une est que dans pour sur pas par en au "
    "el los las del y se por con para una lo es al"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure (an SQL expression over the counts) and the range in which a text is kept."""

    name: str
    measure: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("mean word length", "word_chars / n_words", 2.0, 25.0),
    Rule("symbols per word", "n_symbols / n_words", most=0.5),
    Rule("exclamation marks per word", "n_exclamations / n_words", most=0.4),
    Rule("column bars per word", "n_bars / n_words", most=0.25),
    Rule("share of two different stop words", "n_stop_words / 2", least=1.0),
    Rule("share of repeated lines", "n_dup_lines / n_lines", most=0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where it is used inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text between ASCII white space."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[\\x20\\x09-\\x0D]+"))


def shingle_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` words, in order."""
    last = F.size(words) - size
    runs = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(last >= 0, runs).otherwise(F.array().cast("array<bigint>"))


def covered_words(hashes: Column, size: int = WINDOW) -> Column:
    """How many words lie in runs of ``size`` words that occur at least twice, from the hashes of all runs."""

    def positions(ordered: Column) -> Column:
        def repeated(run: Column, i: Column) -> Column:
            same = [F.get(ordered, i + step)["hash"] == run["hash"] for step in (-1, 1)]
            return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))

        return F.array_sort(F.transform(F.filter(ordered, repeated), lambda run: run["at"]))

    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    covered = F.aggregate(
        let(ordered, positions),
        F.struct(F.lit(0).alias("total"), F.lit(-size).alias("last")),
        lambda sofar, at: F.struct(
            (sofar["total"] + F.least(F.lit(size), at - sofar["last"])).alias("total"), at.alias("last")
        ),
        lambda sofar: sofar["total"],
    )
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)


def measure_quality(
    documents: DataFrame, keep: list[str], text: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """The ``keep`` columns plus the counts of every whole text, ``base_failed`` and ``kept``.

    A text fails the base rule with under 20 words or with over 30% of its words
    in repeated passages; it is kept if it passes that and every rule of the
    table. A null text counts as one without words, and is not kept.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split("content", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    plain = F.length(F.regexp_replace("content", "[#*$%&|<>]", ""))
    stops = F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))
    counted = (
        documents.select(*[F.col(f"`{name}`").alias(f"kept_{i}") for i, name in enumerate(keep)], content.alias("content"))
        .withColumn("words", words_of(F.col("content")))
        .withColumns({"lines": lines, "runs": shingle_hashes(F.col("words"), WINDOW)})
        .select(
            *[F.col(f"kept_{i}") for i in range(len(keep))],
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.length("content") - plain).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            covered_words(F.col("runs")).cast("long").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size(stops).cast("long").alias("n_stop_words"),
            *[
                (F.length("content") - F.length(F.replace("content", F.lit(mark), F.lit("")))).cast("long").alias(name)
                for name, mark in (("n_exclamations", "!"), ("n_bars", "|"))
            ],
        )
    )
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    passed = F.lit(True)
    for rule in rules:
        passed &= F.expr(rule.measure).between(rule.least, rule.most)
    verdict = F.when(F.col("base_failed"), False).otherwise(passed)
    result = counted.withColumn("base_failed", base_failed).withColumn("kept", verdict)
    return result.withColumnsRenamed({f"kept_{i}": name for i, name in enumerate(keep)})
