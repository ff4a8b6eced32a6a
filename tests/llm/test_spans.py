"""Secrets and personal data. All credentials, names and numbers here are made up for the tests."""

from __future__ import annotations

import re

from parcela.llm.personal_data import SpanClassifier, base_spans, find_personal_data, train_span_classifier, vote_reliability
from parcela.llm.secret_scan import checksum, find_secrets, mask_secrets, scan_secrets
from parcela.llm.spans import ascii_view, masked

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string"


def plain(kind, pattern, text, good):
    return [(kind, *m.span()) for m in re.finditer(pattern, text) if good(m)]


def test_base_secrets_equal_plain_patterns():
    words = ["token", "Secret", "api_key", "APIKEY", "=", ": ", '"', "'", " ", "abcdef12", "x", "é", "İ", "K", "AKIA", "AKIA" + "A1" * 9]
    words += ["0a" * 12, "0a" * 11, "password", "\n", "🙂"]
    assign = r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for seed in range(3000):
        text = "".join(words[(seed * 7919 + k * k * (seed % 13 + 1)) % len(words)] for k in range(seed % 17))
        expected = (
            plain("assign", assign, text, lambda m: len(m[2]) >= 6)
            + plain("access", r"AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 20)
            + plain("hex", r"[0-9a-f]+", text, lambda m: len(m[0]) >= 24)
        )
        assert sorted(s for s in find_secrets(text) if s[0] != "checked") == sorted(expected), text


def test_checksummed_tokens_need_the_right_checksum():
    body = b"abcdefghij0123456789ABCDEFGHIJ"
    good = f"ghp_{body.decode()}{checksum(body)}"
    assert find_secrets(f"é {good}.") == [("checked", 2, 2 + len(good))]
    assert find_secrets(good[:-1] + ("0" if good[-1] != "0" else "1")) == []


def test_masking_joins_overlapping_spans():
    assert masked("ab cdef gh", [("x", 3, 7), ("y", 5, 7)]) == "ab [x] gh"


def test_scan_and_mask_handle_odd_rows(spark):
    rows = [
        (1, "token = abcdef99 end", "en", "s", 20, "kept"),
        (1, "token = abcdef99 end", "en", "s", 20, "kept"),
        (None, None, None, None, None, None),
        (3, "", None, None, 0, None),
    ]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = scan_secrets(documents, ["doc_id"]).collect()
    assert [r.n_assign for r in found] == [1, 1, 0, 0] and found[2].masked_text is None
    cleaned = mask_secrets(documents)
    assert cleaned.columns == documents.columns
    assert [r.text for r in cleaned.collect()] == ["[assign] end", "[assign] end", None, ""]
    assert [r.n_chars for r in cleaned.collect()] == [12, 12, None, 0]
    assert mask_secrets(documents.limit(0)).count() == 0


def luhn(match):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", match[0]))]
    return 12 <= len(digits) <= 19 and sum(sum(map(int, str(d * (1 + i % 2)))) for i, d in enumerate(digits)) % 10 == 0


def test_base_personal_data_equals_plain_patterns():
    parts = ["a", "@", ".", "b.c", "1", "4111 1111 1111 1111", "192.168.0.1", "300.1.1.1", "+", "-", " ", "(", ")", "é", "77", "+1 (555) 555-0100"]
    for seed in range(3000):
        text = "".join(parts[(seed * 104729 + k * k * (seed % 11 + 1)) % len(parts)] for k in range(seed % 19))
        expected = (
            plain("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text, lambda m: True)
            + plain("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: all(int(x) < 256 for x in m[0].split(".")))
            + plain("card", r"[0-9]([\x20-]?[0-9])+", text, luhn)
            + plain("phone", r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 9 <= len(re.sub(r"\D", "", m[0])) <= 15)
        )
        assert sorted(base_spans(ascii_view(text))) == sorted(expected), text


def test_long_texts_take_linear_time():
    assert base_spans(b"a" * 2_000_000 + b"@" + b"1" * 2_000_000) == []
    assert find_secrets("g" * 2_000_000) == []


def test_votes_that_agree_are_trusted():
    belief = vote_reliability(["++++", "+0++", "-0--", "-0-+"], [50, 50, 80, 5])
    assert belief[0] > 0.9 > 0.1 > belief[2]


def test_classifier_adds_spelled_out_addresses(spark):
    texts = [f"mail contact user{i}@mail.example.com or call +1 (555) 555-01{i:02}" for i in range(40)]
    texts += [f"version {i} 10.20.30 total 12-34-56" for i in range(40)]
    texts += ["contact user (at) mail.example.com", None, ""]
    documents = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    classifier = train_span_classifier(documents)
    found = {r.doc_id: r for r in find_personal_data(documents, classifier, ["doc_id"]).collect()}
    assert found[0].n_email == 1 and found[0].n_phone == 1
    assert found[80].spans.startswith("mail_spelled:") and found[80].base_spans == ""
    assert found[41].spans == "" and found[81].spans == "" and found[82].spans == ""
    empty = documents.limit(0)
    assert isinstance(train_span_classifier(empty), SpanClassifier)
    assert find_personal_data(empty, classifier, ["doc_id"]).count() == 0
