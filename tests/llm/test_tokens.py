"""SentencePiece encoding and token counts against the libraries of the tokenizers."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parcela.llm.batches import Memo
from parcela.llm.pieces import PieceModel, decode_pieces, encode_pieces, round_trip_pieces
from parcela.llm.token_counts import TokenCounter, count_tokens

PARTS = [" ", "  ", "▁", "a", "the", "\n", "\t", "é", "é", "😀", "ẞ", "梦", "1", "23", "_", "{", "\\", "(", "²", ".", "...", "->", "\x00"]
PARTS += ["ing", "tion", "'s", "''", "‍", "日本", "X", "<s>", "<0x41>", "<|endoftext|>", "�", "\xa0", "\x1c", "ZZ", ",", "İ", "Σ"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def odd_texts(number: int) -> list[str]:
    draw = random.Random(5)
    return ["", *("".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(number))]


def test_pieces_equal_the_library(folder):
    path = f"{folder}/piece_bpe_32k.model"
    with open(path, "rb") as file:
        model = PieceModel(file.read())
    library = SentencePieceProcessor(model_file=path)
    for text in odd_texts(8000) + ["ab" * 20_000, "a b" * 5000]:
        ids = library.encode(text)
        assert np.frombuffer(model.encode(text), np.int32).tolist() == ids, text
        assert model.decode(ids) == library.decode(ids), text
    draw = random.Random(6)
    for _ in range(4000):
        ids = [draw.randrange(draw.choice((300, 32_000))) for _ in range(draw.randint(0, 7))]
        assert model.decode(ids) == library.decode(ids), ids


def test_pieces_round_trip_in_spark(spark, folder):
    path = f"{folder}/piece_bpe_32k.model"
    rows = [(1, "One  two\nthree é", 7), (1, "One  two\nthree é", 7), (None, None, 8), (4, "", 9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    encoded = encode_pieces(documents, path, ["doc_id", "text"])
    decoded = decode_pieces(encoded, path, ["text", "ids"]).collect()
    assert [r.decoded for r in decoded] == [r.text or "" for r in decoded]
    assert [len(r.ids) > 0 for r in decoded] == [True, True, False, False]
    assert encode_pieces(documents.limit(0), path, ["doc_id"]).count() == 0
    assert round_trip_pieces(documents, path, ["text"]).drop("ids").collect() == [(r.text, r.decoded) for r in decoded]
    assert sorted(r.ids for r in round_trip_pieces(documents, path, ["doc_id"]).collect()) == sorted(r.ids for r in decoded)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(folder, name):
    with open(f"{folder}/{name}", encoding="utf-8") as file:
        definition = file.read()
    counter, library = TokenCounter(definition), Tokenizer.from_str(definition)
    for text in odd_texts(8000):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False)), text


def test_counts_come_from_the_cache(spark, folder, tmp_path):
    rows = [(1, "One two."), (2, "One two."), (2, " One two. "), (None, "é"), (None, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    path, cache = f"{folder}/word_bpe_49k.json", str(tmp_path)

    def counted(frame):
        return sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in count_tokens(frame, path, cache).collect())

    expected = [("1", 8, 3), ("2", 8, 3), ("2", 10, 3), ("5", 0, 0), ("None", 0, 0), ("None", 2, 1)]
    assert counted(documents) == sorted(expected)
    stored = spark.read.parquet(f"{cache}/*").count()
    assert counted(documents) == sorted(expected)
    assert spark.read.parquet(f"{cache}/*").count() == stored
    assert counted(documents.limit(0)) == []


def test_memo_keeps_what_was_used_last():
    calls = []
    memo = Memo(lambda key: calls.append(key) or len(key), limit=2, longest=3)
    assert [memo[key] for key in ("a", "bb", "ccc", "a", "dddd", "dddd")] == [1, 2, 3, 1, 4, 4]
    assert calls == ["a", "bb", "ccc", "dddd", "dddd"]
