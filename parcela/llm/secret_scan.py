"""Secrets in texts: keyword hits by Aho-Corasick, anchored patterns there, checksums where a token has one.

One automaton pass finds the few places where a credential can start; only
there is a pattern tried. Tokens that embed a checksum must carry the right
one, so lookalikes are left alone. Long hexadecimal runs have no keyword; they
are found by a search for that many hexadecimal characters in a row.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.batches import add_columns, texts
from parcela.llm.spans import Span, ascii_view, in_order, masked, written

ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
# Tokens of 30 random characters and 6 that hold the CRC-32 of those in base 62.
CHECKED = re.compile(rb"(gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "checked"]
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24

KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "checked": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
}
HEX_MARKS = bytes(ord("h") if chr(b) in "0123456789abcdef" else ord(" ") for b in range(256))


@lru_cache(maxsize=1)
def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum(body: bytes) -> str:
    """The CRC-32 of a token's body as six digits in base 62."""
    value, digits = zlib.crc32(body), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = DIGITS[digit] + digits
    return digits


def find_secrets(text: str) -> list[Span]:
    """The secrets of one text in order; per kind they do not overlap, and a match that fails its check uses up its place."""
    flat = ascii_view(text)
    found: list[Span] = []
    done = dict.fromkeys(KINDS, 0)
    for last, (kind, size) in keyword_automaton().iter(flat.lower().decode("ascii")):
        start = last + 1 - size
        if start < done[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(flat, start)
        if not match:
            continue
        done[kind] = match.end()
        if kind == "assign":
            good = len(match[1]) >= MIN_VALUE
        elif kind == "access":
            good = len(match[0]) >= MIN_ACCESS
        else:
            good = checksum(match[2]) == match[3].decode()
        if good:
            found.append((kind, start, match.end()))
    marks, run = flat.translate(HEX_MARKS), b"h" * MIN_HEX
    start = marks.find(run)
    while start >= 0:
        end = HEX.match(flat, start).end()
        found.append(("hex", start, end))
        start = marks.find(run, end)
    return in_order(found, KINDS)


def scan_secrets(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns plus the secrets of every whole text.

    ``spans`` and ``base_spans`` (without checksummed tokens) are written as
    ``kind:start:end`` in code points; ``masked_text`` is the text with each
    secret replaced by its kind, and equals the text where there is none. A
    null text has no spans and stays null. Rows are neither dropped nor merged.
    """

    def work(column: pa.Array) -> list:
        rows = list(texts(column))
        found = [find_secrets(value) for value in rows]
        base = [[span for span in spans if span[0] in BASE_KINDS] for spans in found]
        counts = [[sum(span[0] == kind for span in spans) for spans in base] for kind in BASE_KINDS]
        clean = [masked(value, spans) if spans else value for value, spans in zip(rows, found)]
        known = column.is_valid().to_pylist()
        clean = [value if valid else None for value, valid in zip(clean, known)]
        return [*counts, [*map(written, base)], [*map(written, found)], clean]

    added = "n_assign long, n_access long, n_hex long, base_spans string, spans string, masked_text string"
    return add_columns(documents, [text], keep, added, lambda: work)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret in ``text`` masked and ``n_chars`` set anew where one was."""
    places = [f"column_{i}" for i in range(len(documents.columns))]  # names of the input may clash with new ones
    text, size = (places[documents.columns.index(name)] for name in ("text", "n_chars"))
    scanned = scan_secrets(documents.toDF(*places), places, text)
    length = F.when(F.col("spans") != "", F.length("masked_text").cast("long")).otherwise(F.col(size))
    values = {text: F.col("masked_text"), size: length}
    return scanned.select(*[values.get(c, F.col(c)).alias(name) for c, name in zip(places, documents.columns)])
