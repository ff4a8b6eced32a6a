"""Lenient integer conversion.

Turns text, numbers and booleans into 32-bit integers without ever failing:
decimals are truncated toward zero and anything unparseable, non-finite or
out of range becomes NULL. It is built from JVM expressions only, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal: optional sign, digits with an optional fraction, or a point and digits.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def lenient_int_expr(column: Column | str, data_type: T.DataType) -> Column:
    """Integer value of ``column`` (of ``data_type``) or NULL; never raises."""
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(data_type, T.StringType):
        text = F.trim(c)
        sign = F.regexp_extract(text, r"^([+-]?)", 1)
        whole = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
        digits = F.when(whole == "", F.lit("0")).otherwise(whole)
        return F.when(text.rlike(PLAIN_DECIMAL), F.concat(sign, digits).try_cast("int"))
    if isinstance(data_type, T.BooleanType):
        return c.cast("int")
    if isinstance(data_type, _INTEGRAL):
        return c.try_cast("int")
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
        return F.when(finite, c.try_cast("int"))
    if isinstance(data_type, T.DecimalType):
        return c.try_cast("int")
    return F.lit(None).cast("int")


def lenient_int(df: DataFrame, name: str) -> Column:
    """``lenient_int_expr`` for a column of ``df`` looked up by name."""
    return lenient_int_expr(df[name], df.schema[name].dataType)


def cast_all_except(df: DataFrame, exclude: list[str]) -> DataFrame:
    """Every column becomes a lenient integer except those in ``exclude``."""
    return df.select(
        *[df[c] if c in exclude else lenient_int(df, c).alias(c) for c in df.columns]
    )
