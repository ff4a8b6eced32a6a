"""Removal of repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from parcela.llm.repeats import lengths, remove_repeats


def plain(texts: list[str | None], length: int) -> list[tuple[int, int, str]]:
    split = [(text or "").encode().split() for text in texts]
    windows = Counter(tuple(words[i : i + length]) for words in split for i in range(len(words) - length + 1))
    found = []
    for words in split:
        gone = {i + j for i in range(len(words) - length + 1) if windows[tuple(words[i : i + length])] > 1 for j in range(length)}
        found.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return found


def odd_texts(length: int) -> list[str | None]:
    draw = random.Random(length)
    words = [f"w{i}" for i in range(400)] + ["É", "a\xa0b", "日本"]
    shared = [draw.choices(words, k=n) for n in (length - 1, length, length + 1, 3 * length)]
    texts: list[str | None] = [None, "", " \t\n", "a " * 200, "b c " * length, "x"]
    for _ in range(120):
        parts = [draw.choices(words, k=draw.randint(0, length)), draw.choice(shared), draw.choices(words, k=draw.randint(0, 60))]
        texts.append(draw.choice((" ", "\n", "\r\n ")).join(word for part in parts for word in part))
    return texts + texts[10:13]


@pytest.mark.parametrize("length", [5, 35, 60])
def test_removed_words_equal_a_plain_count(spark, length):
    texts = odd_texts(length)
    documents = spark.createDataFrame([(i // 2 or None, text, i) for i, text in enumerate(texts)], "doc_id long, text string, kept long")
    found = remove_repeats(documents.repartition(5), ["kept", "doc_id"], length=length).toDF("row", "doc_id", "n_words", "n_removed", "text")
    rows = sorted(found.collect())
    assert [tuple(r)[2:] for r in rows] == plain(texts, length)
    assert [r.doc_id for r in rows] == [i // 2 or None for i in range(len(texts))]


def test_tables_without_repeats_stay_whole(spark):
    documents = spark.createDataFrame([(1, "one  two three"), (2, " ".join(map(str, range(300))))], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(documents, ["doc_id"]).collect()}
    assert found == {1: (3, 0, "one two three"), 2: (300, 0, " ".join(map(str, range(300))))}
    assert remove_repeats(documents.limit(0), ["doc_id"]).collect() == []


def test_lengths_double():
    assert lengths(35) == [18, 35]
    assert lengths(100) == [13, 25, 50, 100]
