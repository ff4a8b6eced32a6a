"""Bag union by column name with explicit type widening.

Snapshot files drift: a column can be an integer in one crawl and text in the
next. ``unionByName`` alone would either fail or, under ANSI mode, try to cast
text to a number. Here every clashing column is first widened on each side:
numbers to the wider numeric type, anything else to string.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal digits of the integer types.
_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}
# Numeric types from narrowest to widest.
_NUMERIC_ORDER = [T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType]


def _rank(dtype: T.DataType) -> int | None:
    for i, kind in enumerate(_NUMERIC_ORDER):
        if isinstance(dtype, kind):
            return i
    if isinstance(dtype, T.DecimalType):
        return len(_NUMERIC_ORDER) - 1
    return None


def widen(a: T.DataType, b: T.DataType) -> T.DataType:
    """The common type of two column types: wider numeric, else string."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    # An integer next to a decimal is a decimal without fraction, so that no digit is lost.
    if isinstance(a, T.DecimalType) and type(b) in _DIGITS:
        b = T.DecimalType(_DIGITS[type(b)], 0)
    elif isinstance(b, T.DecimalType) and type(a) in _DIGITS:
        a = T.DecimalType(_DIGITS[type(a)], 0)
    if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
        scale = max(a.scale, b.scale)
        whole = max(a.precision - a.scale, b.precision - b.scale)
        return T.DecimalType(whole + scale, scale) if whole + scale <= 38 else T.DoubleType()
    ra, rb = _rank(a), _rank(b)
    if {T.FloatType, type(a), type(b)} in ({T.FloatType, T.IntegerType}, {T.FloatType, T.LongType}):
        return T.DoubleType()  # a float has too few digits for them
    if ra is not None and rb is not None:
        return _NUMERIC_ORDER[max(ra, rb)]()
    return T.StringType()


def union_by_name(frames: list[DataFrame], order_from: int | None = None) -> DataFrame:
    """Union of all rows by column name; absent columns are NULL, clashing types widened.

    Columns follow the frame at ``order_from``, or the first frame holding every
    column, else the first frame's order with new names appended.
    """
    if not frames:
        raise ValueError("nothing to union")
    names: list[str] = []
    types: dict[str, T.DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            if f.name not in types:
                names.append(f.name)
                types[f.name] = f.dataType
            else:
                types[f.name] = widen(types[f.name], f.dataType)
    if order_from is None:
        order_from = next((i for i, df in enumerate(frames) if set(df.columns) == set(names)), None)
    if order_from is not None:
        base = frames[order_from].columns
        names = base + [n for n in names if n not in base]
    aligned = []
    for df in frames:
        cols = []
        for n in names:
            c = F.col(n) if n in df.columns else F.lit(None)
            cols.append(c.cast(types[n]).alias(n))
        aligned.append(df.select(*cols))
    return reduce(lambda left, right: left.unionByName(right), aligned)
