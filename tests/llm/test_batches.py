"""Work on batches of rows inside Python workers."""

from __future__ import annotations

import gc
import weakref

import pyarrow as pa

from parcela.llm.batches import PART_ROWS, Memo, add_columns, kept, let_go


def test_large_batches_are_worked_on_in_parts(spark):
    rows = spark.range(0, 2500, 1, 1).selectExpr("id", "repeat('a', int(id % 7)) AS text")

    def make():
        return lambda text, number: [[len(value) for value in text.to_pylist()], pa.array([len(number)] * len(number), pa.int64())]

    found = add_columns(rows, ["text", "id"], ["text"], "size long, together long", make).collect()
    assert len(found) == 2500 and all(row.size == len(row.text) for row in found)
    assert max(row.together for row in found) <= PART_ROWS


class Lengths:
    """Remembers results of its own method, as tokenizers do."""

    def __init__(self, source: str):
        self.sizes = Memo(self.size)

    def size(self, text: str) -> int:
        return len(text)


def test_what_was_kept_is_freed_at_once():
    gc.disable()
    try:
        first = weakref.ref(kept(Lengths, "first"))
        assert kept(Lengths, "first") is first()
        second = weakref.ref(kept(Lengths, "second"))
        assert first() is None and second() is not None
        let_go()
        assert second() is None
    finally:
        gc.enable()
