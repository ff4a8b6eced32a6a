"""Helpers for finding and writing spans of characters in texts."""

from __future__ import annotations

from collections.abc import Iterable

Span = tuple[str, int, int]


def ascii_view(text: str) -> bytes:
    """One byte per character of a text, with a question mark for each that is not ASCII.

    Patterns made of ASCII characters other than the question mark match it at
    the same positions as the text, and run faster.
    """
    return text.encode("ascii", "replace")


def in_order(spans: Iterable[Span], kinds: list[str]) -> list[Span]:
    """Spans by start, then by the order of their kinds."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    return sorted(spans, key=lambda span: (span[1], rank[span[0]], span[2]))


def written(spans: Iterable[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def masked(text: str, spans: Iterable[Span], label: str = "[{}]") -> str:
    """The text with each span, overlapping ones taken as one, replaced by its first kind in brackets."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            parts += [text[done:start], label.format(kind)]
        done = max(done, end)
    return "".join([*parts, text[done:]])
