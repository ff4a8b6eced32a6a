"""Personal data in texts by weak supervision: labelers vote, expectation-maximisation weighs them.

Strict patterns give the base spans: e-mail and network addresses, payment card
numbers that pass the Luhn check, and international phone numbers. Looser
patterns propose further candidates: numbers and addresses written in other
ways. Labelers then vote on every span of both sorts for or against personal
data, or abstain:

* pattern: the strict patterns, and plain decimal or year-like numbers against;
* gazetteer: domains of mail providers, phone country codes, card number ranges;
* context: words such as "call" or "invoice" before the span;
* company: other strict spans close by in the same text.

The votes of the whole corpus are counted per pattern of votes (a few hundred
at most). From those counts expectation-maximisation estimates how reliable
each labeler is, without any labelled data. The probabilities it gives train a
final classifier, a naive Bayes model over features of the span and the words
around it, which decides on the candidates. Base spans always stay.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.batches import add_columns, texts
from parcela.llm.spans import Span, ascii_view, in_order, written

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "mail_spelled", "number_id"]

MAIL_LEFT = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_RIGHT = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(rb"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
# Candidates beyond the strict patterns: "name (at) host dot com", and national phone or identity numbers.
DIGIT = re.compile(rb"[0-9]")
SPELLED_AT = re.compile(rb"[(\[] ?[Aa][Tt] ?[)\]]")
MAIL_SPELLED = re.compile(
    rb"(?i)(?<![\w.%+-])[\w.%+-]{1,64} ?[(\[] ?at ?[)\]] ?[a-z0-9-]{1,63}(?: ?(?:\.|[(\[]? ?dot ?[)\]]?) ?[a-z0-9-]{2,63})+"
)
NUMBER_ID = re.compile(rb"(?<![\w.+-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-][0-9]{2,5}){2,4}(?![\w-])")

PROVIDERS = (b"gmail.", b"hotmail.", b"outlook.", b"yahoo.", b"icloud.", b"proton", b"gmx.", b"mail")
COUNTRY_CODES = (b"+1", b"+33", b"+34", b"+44", b"+49")
CARD_RANGES = (b"34", b"37", b"4", b"51", b"52", b"53", b"54", b"55", b"6011", b"65")
PERSONAL_WORDS = re.compile(rb"(?i)\b(?:call|phone|tel|mobile|fax|mail|contact|card|visa|ssn|passport|iban|address)\b")
OTHER_WORDS = re.compile(rb"(?i)\b(?:version|isbn|invoice|order|page|chapter|section|figure|table|total|price)\b")

LABELERS = ["pattern", "gazetteer", "context", "company"]
AROUND = 40
BUCKETS = 4096


def luhn(digits: bytes) -> bool:
    """Whether a card number's check digit is right."""
    values = [digit - 48 for digit in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * value, 10)) for value in values[1::2]]) % 10 == 0


def base_spans(flat: bytes) -> list[Span]:
    """The spans of the strict patterns; per kind leftmost and not overlapping, those that fail a check dropped."""
    found: list[Span] = []
    at, done = flat.find(b"@"), 0
    while at >= 0:
        left = flat[done:at]
        start = done + len(left.rstrip(MAIL_LEFT))
        match = MAIL_RIGHT.match(flat, at + 1) if start < at else None
        done = match.end() if match else at + 1
        if match:
            found.append(("email", start, done))
        at = flat.find(b"@", done)
    if not DIGIT.search(flat):
        return found
    for match in IP.finditer(flat):
        if all(len(part.lstrip(b"0")) <= 3 and int(part[-3:]) <= 255 for part in match.groups()):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(flat):
        digits = match[0].translate(None, b" -")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(flat):
        if 9 <= len(match[0].translate(None, b"+ ().-")) <= 15:
            found.append(("phone", *match.span()))
    return found


def candidate_spans(flat: bytes, base: list[Span]) -> list[Span]:
    """Spans of the looser patterns that touch no base span."""
    found: list[Span] = []
    taken = sorted((start, end) for _, start, end in base)
    for kind, sign, pattern in (("mail_spelled", SPELLED_AT, MAIL_SPELLED), ("number_id", DIGIT, NUMBER_ID)):
        if sign.search(flat):
            found += [(kind, *match.span()) for match in pattern.finditer(flat)]
    free, i = [], 0
    for kind, start, end in sorted(found, key=lambda span: span[1]):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i == len(taken) or taken[i][0] >= end:
            free.append((kind, start, end))
    return free


def votes(flat: bytes, span: Span, near: bool) -> str:
    """One character per labeler: + for personal data, - against, 0 to abstain."""
    kind, start, end = span
    body, before = flat[start:end], flat[max(0, start - AROUND) : start]
    digits = re.sub(rb"[^0-9]", b"", body)
    pattern = "+" if kind in BASE_KINDS or kind == "mail_spelled" else "-" if len(digits) < 9 else "0"
    if kind in ("email", "mail_spelled"):
        listed = any(word in body.lower() for word in PROVIDERS)
    elif kind == "card":
        listed = digits.startswith(CARD_RANGES)
    else:
        listed = kind == "phone" and body.startswith(COUNTRY_CODES)
    context = "+" if PERSONAL_WORDS.search(before) else "-" if OTHER_WORDS.search(before) else "0"
    return pattern + ("+" if listed else "0") + context + ("+" if near else "-")


def features(flat: bytes, span: Span) -> list[int]:
    """Hashed features of a span: kind, shape, number of digits, and the two words on each side."""
    kind, start, end = span
    body = flat[start:end]
    shape = re.sub(rb"[0-9]+", b"9", re.sub(rb"[A-Za-z]+", b"a", body))[:24]
    words = flat[max(0, start - AROUND) : start].lower().split()[-2:] + flat[end : end + AROUND].lower().split()[:2]
    named = [b"kind " + kind.encode(), b"shape " + shape, b"digits %d" % min(sum(48 <= c <= 57 for c in body), 20)]
    return [zlib.crc32(name) % BUCKETS for name in [*named, *(b"word " + word for word in words)]]


@dataclass
class SpanClassifier:
    """Naive Bayes over hashed features: the log odds of personal data before and per feature."""

    prior: float
    weights: np.ndarray

    def accepts(self, found: list[int]) -> bool:
        return self.prior + float(self.weights[found].sum()) > 0


def vote_reliability(patterns: list[str], counts: list[int], rounds: int = 50) -> np.ndarray:
    """The probability of personal data for each pattern of votes, by expectation-maximisation.

    Each labeler has a probability of each vote given that a span is, or is
    not, personal data; labelers are independent given that. The first guess is
    the majority of votes.
    """
    seen = np.array([["-0+".index(vote) for vote in pattern] for pattern in patterns], int).reshape(-1, len(LABELERS))
    weight = np.array(counts, float)
    positive = np.clip((seen - 1).sum(axis=1) / 4 + 0.5, 0.1, 0.9)
    for _ in range(rounds):
        chance = []
        for belief in (positive, 1 - positive):
            mass = weight * belief
            log = np.log((mass.sum() + 1) / (weight.sum() + 2)) * np.ones(len(patterns))
            for j in range(len(LABELERS)):
                share = np.bincount(seen[:, j], mass, 3) + 1
                log += np.log(share / share.sum())[seen[:, j]]
            chance.append(log)
        positive = 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -50, 50)))
    return positive


def _scan(text: str) -> tuple[bytes, list[Span], list[Span]]:
    flat = ascii_view(text)
    base = base_spans(flat)
    return flat, in_order(base, KINDS), candidate_spans(flat, base)


def train_span_classifier(documents: DataFrame, text: str = "text") -> SpanClassifier:
    """Learns from the spans of all documents; only counts per pattern of votes and feature leave the tasks."""

    def evidence(batches):
        for batch in batches:
            found = []
            for value in texts(batch.column(0)):
                flat, base, more = _scan(value)
                starts = np.array([start for _, start, _ in base])
                for span in [*base, *more]:
                    near = int((abs(starts - span[1]) < 200).sum()) > (span[0] in BASE_KINDS) if base else False
                    pattern = votes(flat, span, near)
                    found += [(pattern, -1), *((pattern, feature) for feature in features(flat, span))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in found], pa.string()), pa.array([f for _, f in found], pa.int32())],
                names=["votes", "feature"],
            )

    counted = (
        documents.select(F.col(f"`{text}`"))
        .mapInArrow(evidence, "votes string, feature int")
        .groupBy("votes", "feature")
        .count()
        .collect()  # at most 81 patterns of votes by 4,097 features
    )
    patterns = sorted({row.votes for row in counted})
    totals = {row.votes: row["count"] for row in counted if row.feature < 0}
    belief = dict(zip(patterns, vote_reliability(patterns, [totals[p] for p in patterns])))
    mass = np.ones((2, BUCKETS))
    size = np.ones(2)
    for row in counted:
        share = np.array([belief[row.votes], 1 - belief[row.votes]]) * row["count"]
        if row.feature < 0:
            size += share
        else:
            mass[:, row.feature] += share
    rates = mass / (size[:, None] + 1)
    return SpanClassifier(float(np.log(size[0] / size[1])), np.log(rates[0] / rates[1]))


def find_personal_data(
    documents: DataFrame, classifier: SpanClassifier, keep: list[str], text: str = "text"
) -> DataFrame:
    """The ``keep`` columns plus the personal data of every whole text.

    ``base_spans`` holds the strict spans and ``spans`` also the candidates that
    the classifier accepts, as ``kind:start:end`` in code points. Null and
    empty texts have none. Rows are neither dropped nor merged.
    """

    def work(column: pa.Array) -> list:
        base, full = [], []
        for value in texts(column):
            flat, strict, more = _scan(value)
            base.append(strict)
            full.append(in_order([*strict, *(s for s in more if classifier.accepts(features(flat, s)))], KINDS))
        counts = [[sum(span[0] == kind for span in spans) for spans in base] for kind in BASE_KINDS]
        return [*counts, [*map(written, base)], [*map(written, full)]]

    added = "n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string"
    return add_columns(documents, [text], keep, added, lambda: work)
