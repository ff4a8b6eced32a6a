"""SentencePiece encoding and decoding of BPE models, exact and by backtracking.

A merge-type (BPE) model joins neighbouring symbols in order of score. The
result is the only split of a text into pieces in which every two neighbours
would stay apart if their joined text were merged alone, so it can be found by
search instead of by merging:

* an Aho-Corasick automaton finds the longest piece at a position; shorter
  ones, its prefixes, are tried after it;
* a piece is taken if it fits the piece before it, which is found by replaying
  the merges of both side by side;
* a position from which the rest cannot be split is marked in a bit field and
  never tried again.

Texts are cut into words first. No piece crosses those cuts (this is checked
against the vocabulary), so words are encoded once and remembered.
"""

from __future__ import annotations

import codecs
import re
from array import array
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from parcela.llm.batches import Memo, add_columns, kept, texts

SPACE = "\u2581"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
WORDS = re.compile(f" *(?:[{LETTERS}]+|[^{LETTERS} ]+)| +")
ANY_WORDS = re.compile(" *[^ ]+| +")
BORDER = re.compile(f"[{LETTERS}][^{LETTERS}]|[^{LETTERS}{SPACE}][{LETTERS}]|[^{SPACE}]{SPACE}")

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def _one_by_one(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


codecs.register_error("replace_each_byte", _one_by_one)


class PieceModel:
    """Encodes and decodes texts as the SentencePiece library does for the same BPE model.

    Supported are models without text normalisation and user-defined pieces and
    with byte fallback; others are rejected.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        normalizer, kinds = proto.normalizer_spec, {piece.type for piece in proto.pieces}
        if (
            proto.trainer_spec.model_type != 2
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or not normalizer.escape_whitespaces
            or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}
            or BYTE not in kinds
        ):
            raise ValueError("not a plain BPE model with byte fallback")
        self.prefix = " " if normalizer.add_dummy_prefix else ""
        normal = [(i, p.piece, p.score) for i, p in enumerate(proto.pieces) if p.type == NORMAL]
        self.ids = {piece: i for i, piece, _ in normal}
        self.scores = {piece: score for _, piece, score in normal}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.reach = max(map(len, self.ids))
        crossing = any(BORDER.search(piece) for piece in self.ids)
        spaced = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.words = None if spaced else ANY_WORDS if crossing else WORDS
        self.merges = Memo(self._merges, limit=50_000)
        self.longest = Memo(self._longest, limit=100_000)
        self.fitting = Memo(self._fits, limit=120_000)
        self.codes = Memo(self._bytes_of, limit=50_000)
        self.encoded = Memo(self._encode_word, limit=150_000)
        surfaces = {i: piece.replace(SPACE, " ") for i, piece, _ in normal}
        # A byte over 127 stands as a lone surrogate until all bytes of its character are there.
        surfaces |= {i: chr(b if b < 128 else 0xDC00 + b) for b, i in self.bytes.items()}
        unknown = proto.trainer_spec.unk_surface
        surfaces |= {i: unknown for i, p in enumerate(proto.pieces) if p.type == UNKNOWN}
        self.surfaces = [surfaces.get(i, "") for i in range(len(proto.pieces))]
        self.spaced = {i for i, piece, _ in normal if piece[0] == SPACE} if self.prefix else set()

    def _merges(self, piece: str) -> tuple[bool, list[tuple[float, str, str]]]:
        """Whether merging a text alone makes it one piece, and after each merge its score and both outer symbols."""
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            best, at = None, 0
            for k in range(len(symbols) - 1):
                score = self.scores.get(symbols[k] + symbols[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return False, steps
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            steps.append((best, symbols[0], symbols[-1]))
        return True, steps

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether two pieces stay apart when their joined text is merged."""
        left, right = pair
        (_, first), (_, second) = self.merges[left], self.merges[right]
        inner, outer, i, j = left[-1], right[0], 0, 0
        while True:
            across = self.scores.get(inner + outer)
            here = first[i][0] if i < len(first) else None
            there = second[j][0] if j < len(second) else None
            # Equal scores: the leftmost merge comes first.
            if across is not None and (here is None or across > here) and (there is None or across >= there):
                return False
            if here is not None and (there is None or here >= there):
                inner, i = first[i][2], i + 1
            elif there is not None:
                outer, j = second[j][1], j + 1
            else:
                return True

    def _longest(self, text: str) -> str:
        """The longest piece that a text starts with, or else its first character."""
        for size in range(len(text), 1, -1):
            if text[:size] in self.ids and self.merges[text[:size]][0]:
                return text[:size]
        return text[:1]

    def _split(self, text: str) -> list[str]:
        """The pieces of a text, by backtracking; a character without a piece stands for itself."""
        matched, longest, fitting, reach = self.automaton.longest_prefix, self.longest, self.fitting, self.reach
        failed, path, last, at, size = bytearray(len(text) + 1), [], "", 0, len(text)
        while at < size:
            ahead = text[at : at + reach]
            piece = longest[ahead[: matched(ahead) or 1]]
            end = at + len(piece)
            while failed[end] or last and not fitting[last, piece]:
                if end > at + 1:
                    piece = longest[piece[:-1]]
                else:  # nothing fits here: go back and try a shorter piece before
                    failed[at] = 1
                    piece = path.pop()
                    at -= len(piece)
                    last = path[-1] if path else ""
                end = at + len(piece)
            path.append(piece)
            last, at = piece, end
        return path

    def _bytes_of(self, piece: str) -> bytes:
        known = self.ids.get(piece)
        return array("i", [known] if known is not None else [self.bytes[b] for b in piece.encode()]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        """The ids of a word as 32-bit integers."""
        return b"".join(map(self.codes.__getitem__, self._split(word.replace(" ", SPACE))))

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers, without begin or end ids."""
        if not text:
            return b""
        spaced = self.prefix + text.replace(SPACE, " ")
        if self.words is None:
            return self._encode_word(spaced)
        return b"".join(map(self.encoded.__getitem__, self.words.findall(spaced)))

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids."""
        text = "".join(map(self.surfaces.__getitem__, ids))
        if text[:1] == " " and next(i for i in ids if self.surfaces[i]) in self.spaced:
            text = text[1:]  # the space put before every text
        if text.isascii():
            return text
        return text.encode("utf-8", "surrogateescape").decode("utf-8", "replace_each_byte")


def encode_pieces(
    frame: DataFrame, model_path: str | Path, keep: list[str], text: str = "text", ids: str = "ids"
) -> DataFrame:
    """The ``keep`` columns plus the SentencePiece ids of every whole text.

    A null or empty text has an empty list. Equal texts have equal lists, rows
    are neither dropped nor merged, and other columns are not read. The model
    file is read on the driver and travels with the tasks (its size is fixed).
    """
    model = Path(model_path).read_bytes()

    def make():
        encode = kept(PieceModel, model).encode
        return lambda column: [_id_lists([encode(value) for value in texts(column)])]

    return add_columns(frame, [text], keep, f"`{ids}` array<int>", make)


def _id_lists(encoded: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def round_trip_pieces(
    frame: DataFrame, model_path: str | Path, keep: list[str], text: str = "text", ids: str = "ids", decoded: str = "decoded"
) -> DataFrame:
    """Adds the ids of every whole text and the text that they decode to, as the two steps one after the other would.

    A task then needs one Python worker and one copy of the model in place of two.
    """
    model = Path(model_path).read_bytes()

    def make():
        pieces = kept(PieceModel, model)

        def work(column: pa.Array) -> list:
            encoded = [pieces.encode(value) for value in texts(column)]
            return [_id_lists(encoded), pa.array((pieces.decode(memoryview(i).cast("i").tolist()) for i in encoded), pa.string())]

        return work

    return add_columns(frame, [text], keep, f"`{ids}` array<int>, `{decoded}` string", make)


def decode_pieces(
    frame: DataFrame, model_path: str | Path, keep: list[str], ids: str = "ids", text: str = "decoded"
) -> DataFrame:
    """The ``keep`` columns plus the text of every list of SentencePiece ids (null: empty)."""
    model = Path(model_path).read_bytes()

    def make():
        decode = kept(PieceModel, model).decode
        return lambda column: [[decode(row.as_py() or []) for row in column]]

    return add_columns(frame, [ids], keep, f"`{text}` string", make)
