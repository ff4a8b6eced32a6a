"""Helpers for work that runs on Arrow batches of rows inside Spark's Python workers."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


# Rows that are worked on, and given back to Spark, at a time.
PART_ROWS = 1_000


class Memo(dict):
    """Results of a pure function, remembered for the keys used last: ``limit`` to twice as many.

    Looking a key up computes a missing result. Keys longer than ``longest``
    are computed each time, so that a few huge ones cannot fill the memory.
    """

    def __init__(self, function: Callable, limit: int = 150_000, longest: int = 64):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
            if len(key) > self.longest:
                return value
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


_kept: dict = {}
_asked: set = set()


def kept(function: Callable, source: object) -> object:
    """``function(source)``, such as a tokenizer with all that it remembers, kept in this process for later tasks."""
    key = function, source
    _asked.add(key)
    if key not in _kept:
        let_go()
        _kept[key] = function(source)
    return _kept[key]


def let_go(wanted: set = frozenset()) -> None:
    """Frees what this process kept for later tasks, but for the ``wanted`` keys.

    A task that needs much memory of its own and nothing kept calls this first,
    so that both are never held at once. What remembers results of its own
    methods refers to itself, so only a collection frees it.
    """
    unwanted = _kept.keys() - wanted
    for key in unwanted:
        del _kept[key]
    if unwanted:
        gc.collect()


def prepare(make: Callable[[], Callable[..., list]]) -> Callable[..., list]:
    """``make()``; what this process kept for the tasks of other operators is let go."""
    _asked.clear()
    work = make()
    let_go(_asked)
    return work


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = PART_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def add_columns(
    frame: DataFrame,
    inputs: list[str],
    keep: list[str],
    added: str,
    make: Callable[[], Callable[..., list]],
) -> DataFrame:
    """The ``keep`` columns of ``frame`` plus the ``added`` ones (a DDL string), computed per batch.

    ``make()`` runs once per task and returns a function from the batch's input
    columns (Arrow arrays) to one array or list per added column. No other
    column of ``frame`` is read, so their names do not matter. A column that is
    both kept and an input is sent once, and a batch is worked on and given back
    in parts, so that long texts are not held many times over.
    """
    new = T.StructType.fromDDL(added)
    others = [name for name in inputs if name not in keep]
    picked = frame.select(
        *[F.col(f"`{name}`") for name in keep],
        *[F.col(f"`{name}`").alias(f"input_{i}") for i, name in enumerate(others)],
    )
    kept = len(keep)
    places = [[*keep, *others].index(name) for name in inputs]
    schema = T.StructType([*picked.schema.fields[:kept], *new.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare(make)
        for part in in_parts(batches):
            made = work(*[part.column(place) for place in places])
            typed = [
                column if isinstance(column, pa.Array) else pa.array(column, field.type)
                for column, field in zip(made, list(arrow)[kept:], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*part.columns[:kept], *typed], names=arrow.names)
        pa.default_memory_pool().release_unused()  # the process outlives the task

    return picked.mapInArrow(run, schema)


def texts(column: pa.Array, at_once: int = 256) -> Iterator[str]:
    """The values of a text column as Python strings, a few at a time; null is the empty text."""
    for start in range(0, len(column), at_once):
        for text in column.slice(start, at_once).to_pylist():
            yield text or ""
