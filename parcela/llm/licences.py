"""Licence notices in texts: wordings found by templates, judged by a trained classifier.

A notice may be wrapped over lines or stand within a longer one, so a text is
read as one run of words. Around each word that notices share, such as
"licensed", the words are compared with the known wordings. One that has most
word pairs of a wording, and all words that tell its licence from its relatives
(version, Lesser, ShareAlike and the like), is a candidate.

A sparse multinomial logistic regression over hashed counts of words and word
pairs, trained on variants of known notices and on lines of the corpus itself,
gives each candidate the probability of its family. The least probability is
calibrated on lines that were not trained on.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.llm.contamination import plain_words
from parcela.llm.quality import let
from parcela.session import shared_root

GNU = (("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",)))
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_wordings(kind: str, version: str = "") -> tuple[str, ...]:
    name = f"the GNU {kind} Public License"
    grant = f"redistribute it and/or modify it under the terms of {name}"
    if not version:
        return f"licensed under {name}", grant
    published = "as published by the Free Software Foundation"
    return (
        f"licensed under {name}, version {version}",
        f"{grant}, version {version}",
        f"{grant} {published}; version {version} of the License",
        f"{grant} {published}, either version {version} of the License",
    )


def _creative_commons_wordings(code: str, name: str, version: str) -> tuple[str, ...]:
    scope = "International" if version == "4.0" else "Unported"
    names = {name, name.replace("NoDerivatives", "NoDerivs")}
    return (
        f"Licensed under CC {code} {version}",
        *(f"licensed under a Creative Commons {each} {version} {scope} License" for each in sorted(names)),
        *(f"Creative Commons {each} {version} {scope} License" for each in sorted(names)),
    )


# Licence families and the wordings in which their notices are usually given. GPL, LGPL, AGPL and
# BSD without a number are for notices that leave the version or the number of clauses open.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
    ),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    **{name: _gnu_wordings(kind) for name, kind, _ in GNU},
    **{
        f"{name}-{version if '.' in version else version + '.0'}": _gnu_wordings(kind, version)
        for name, kind, versions in GNU
        for version in versions
    },
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License",),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License",),
    "ISC": (
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License 2.0",),
    **{
        f"CC-{code}-{version}": _creative_commons_wordings(code, name, version)
        for version in ("3.0", "4.0")
        for code, name in CREATIVE_COMMONS.items()
    },
}
# Every template has one of these words.
SIGNAL_WORDS = "licen[sc]e|permission|redistribut"
# Words that, like numbers, tell a licence from its relatives.
KINDS = (
    "lesser library affero sharealike share alike noncommercial non commercial noderivatives noderivs derivatives derivs sa nc nd"
).split()
VERSION = r"(?i)\bv(?:ersion)?[. ]*(?=[0-9])"
# Words that a notice may have beyond those of its template.
EXTRA_WORDS = 2

CONFIRMED = 0.8
FALSE_ALARMS = 0.001


@dataclass
class LicenceModel:
    """The classifier, whose labels are places in ``TEMPLATES`` and after them "unknown", and the least probability."""

    features: HashingTF
    classifier: LogisticRegressionModel
    least: float


def word_pairs(words: Column) -> Column:
    """Every two neighbouring words, as texts."""

    def pairs(known: Column) -> Column:
        rest = F.slice(known, 2, F.greatest(F.size(known), F.lit(1)))
        return F.transform(rest, lambda word, i: F.concat_ws(" ", F.get(known, i), word))

    return let(words, pairs)


def notice_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; "v2" and "v. 2" become "version 2"."""
    return plain_words(F.regexp_replace(text, VERSION, "version "))


def with_units(worded: DataFrame) -> DataFrame:
    """Adds the words and word pairs of the column ``words`` together."""
    return worded.withColumn("units", F.concat("words", word_pairs(F.col("words"))))


def known_words(text: str) -> list[str]:
    """``notice_words`` of a template."""
    return re.findall(r"[^\W_]+", re.sub(VERSION, "version ", text).lower())


def telling_words(words: list[str]) -> list[str]:
    """The numbers and kinds among the words of a template."""
    return sorted({word for word in words if word.isdigit() or word in KINDS})


def _strings(values: list[str]) -> str:
    return f"cast(array({', '.join(map(repr, values))}) as array<string>)"


def template_table() -> Column:
    """All wordings as one constant array of structs.

    ``label`` is the family's place in the table, ``signal`` the first signal
    word, ``before`` the number of words before it, ``size`` that of all words.
    """
    rows = []
    for label, texts in enumerate(TEMPLATES.values()):
        for words in map(known_words, texts):
            before = next(i for i, word in enumerate(words) if re.search(SIGNAL_WORDS, word))
            pairs = sorted({f"{first} {second}" for first, second in zip(words, words[1:])})
            telling = telling_words(words)
            others = [kind for kind in KINDS if kind not in telling]
            rows.append(
                f"named_struct('label', {label}, 'signal', {words[before]!r}, 'before', {before}, 'size', {len(words)}, "
                f"'pairs', {_strings(pairs)}, 'telling', {_strings(telling)}, 'others', {_strings(others)})"
            )
    return F.expr(f"array({', '.join(rows)})")


def shared_pairs(pairs: Column, template: Column) -> Column:
    """The share of a template's word pairs that are among ``pairs``."""
    return F.size(F.array_intersect(pairs, template["pairs"])) / F.size(template["pairs"])


def notices(text: Column) -> Column:
    """The wordings of templates in a text, in order: ``label``, ``line`` where it begins, ``overlap`` and ``words``.

    At each signal word the longest wording that fits is taken. Wordings of one
    family that overlap or follow each other in a line are one notice.
    """
    lines = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.transform(notice_words(line), lambda word: F.struct(word.alias("word"), i.alias("line"))),
    )

    def fitting(read: Column, signal: Column, at: Column) -> Column:
        def fit(template: Column) -> Column:
            start = F.greatest(at - template["before"], F.lit(0))
            span = F.slice(read, start + 1, at - start + template["size"] - template["before"] + EXTRA_WORDS)

            def first_line(pairs: Column) -> Column:
                known = F.transform(pairs, lambda pair: F.array_contains(template["pairs"], pair))
                return F.get(span, F.array_position(known, True).cast("int") - 1)["line"]

            def wording(words: Column) -> Column:
                """The words from the template's first pair to its last; those around them belong to other sentences."""

                def between(known: Column) -> Column:
                    first, after = F.array_position(known, True).cast("int"), F.array_position(F.reverse(known), True).cast("int")
                    return F.slice(words, F.greatest(first, F.lit(1)), F.greatest(F.size(words) + 2 - after - first, F.lit(0)))

                return let(F.transform(word_pairs(words), lambda pair: F.array_contains(template["pairs"], pair)), between)

            def compare(words: Column) -> Column:
                told = F.size(F.array_except(template["telling"], words)) == 0
                return F.when(
                    told & ~F.arrays_overlap(wording(words), template["others"]),
                    let(
                        word_pairs(words),
                        lambda pairs: F.struct(
                            F.size(template["pairs"]).alias("length"),
                            shared_pairs(pairs, template).alias("overlap"),
                            (-template["label"]).alias("order"),
                            start.alias("start"),
                            (at - template["before"] + template["size"]).alias("end"),
                            first_line(pairs).alias("line"),
                            words.alias("words"),
                        ),
                    ),
                )

            return let(span["word"], compare)

        candidates = F.filter(template_table(), lambda template: template["signal"] == signal["word"])
        return F.array_max(F.filter(F.transform(candidates, fit), lambda found: found["overlap"] >= CONFIRMED))

    def search(read: Column) -> Column:
        found = F.transform(read, lambda word, i: F.when(word["word"].rlike(SIGNAL_WORDS), fitting(read, word, i)))
        return F.filter(found, lambda notice: notice.isNotNull())

    def merge(found: Column) -> Column:
        def first(notice: Column, i: Column) -> Column:
            last = F.get(found, i - 1)
            apart = (last["line"] != notice["line"]) & (last["end"] <= notice["start"])
            return (i == 0) | apart | (last["order"] != notice["order"])

        return F.filter(found, first)

    return let(let(F.flatten(lines), search), merge)


def notice_variants(spark: SparkSession) -> DataFrame:
    """The words of the templates with up to two missing at either end, none of them a telling one, and their labels."""
    rows = []
    for label, texts in enumerate(TEMPLATES.values()):
        for words in map(known_words, texts):
            parts = [words[a : len(words) - b] for a in range(3) for b in range(3)]
            rows += [(float(label), part) for part in parts if telling_words(part) == telling_words(words)]
    values = ", ".join(f"struct({label}d, {_strings(part)})" for label, part in rows)
    return spark.range(1).select(F.explode(F.expr(f"array({values})")).alias("x")).select("x.*").toDF("label", "words")


def train_licence_model(documents: DataFrame, text: str = "text", sample_rows: int = 4000) -> LicenceModel:
    """Trains on the notices and about ``sample_rows`` lines of the corpus, chosen by hash.

    Half of those lines teach what is unknown, the other half set the least
    probability so that one in a thousand of them would pass; it is at most a half,
    since a small corpus can hold an odd line. Lines that match
    half of a template or more are left out of both.
    """
    spark = documents.sparkSession
    shared_root(spark)
    lines = documents.select(F.explode(F.split(F.col(f"`{text}`"), "\n")).alias("line")).where("line <> ''")
    share = min(1.0, sample_rows / max(lines.count(), 1))
    draw = F.pmod(F.xxhash64("line"), F.lit(1_000_003))
    sample = lines.where(draw <= F.lit(int(share * 1_000_003))).withColumn("draw", draw)
    sample = with_units(sample.withColumn("words", notice_words(F.col("line"))).coalesce(8).checkpoint())  # read many times
    closest = F.array_max(F.transform(template_table(), lambda template: shared_pairs(F.col("units"), template)))
    alike = F.when(F.lower("line").rlike(SIGNAL_WORDS), closest >= 0.5).otherwise(False)
    other = sample.where(~alike).select(F.lit(float(len(TEMPLATES))).alias("label"), "units", (F.col("draw") % 2).alias("half"))
    hashing = HashingTF(inputCol="units", outputCol="features", numFeatures=1 << 12)
    known = with_units(notice_variants(spark)).select("label", "units", F.lit(0).alias("half"))
    taught = hashing.transform(known.union(other.where("half = 0"))).select("label", "features").coalesce(4).checkpoint()
    model = LogisticRegression(maxIter=60, regParam=1e-3, family="multinomial").fit(taught)
    scored = model.transform(hashing.transform(other.where("half = 1")))
    best = F.array_max(F.slice(vector_to_array("probability"), 1, len(TEMPLATES)))
    alarms = scored.select(best.alias("p")).approxQuantile("p", [1 - FALSE_ALARMS], 0.0001)
    return LicenceModel(hashing, model, min(0.5, max([0.2, *alarms])))


def find_licences(documents: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence notice: the document's key, ``paragraph``, ``family``, ``probability``, ``overlap``.

    ``paragraph`` is the line, from 0, in which the notice begins. Texts without
    notices, null and empty ones give no row. Equal notices and repeated
    documents each give their own.
    """
    signalled = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).where(
        F.lower("text").rlike(SIGNAL_WORDS)
    )
    found = signalled.select("key", F.explode(notices(F.col("text"))).alias("notice")).select("key", "notice.*")
    scored = model.classifier.transform(model.features.transform(with_units(found)))
    label = -F.col("order")
    return (
        scored.withColumn("probability", F.get(vector_to_array("probability"), label))
        .where(F.col("probability") >= model.least)
        .withColumn("family", F.get(F.array(*map(F.lit, TEMPLATES)), label))
        .select(F.col("key").alias(key), F.col("line").alias("paragraph"), "family", "probability", "overlap")
    )
