"""What counts as a missing value.

Landing data spells "missing" four ways: a real NULL, a float NaN, and the
texts ``'None'`` and ``'nan'`` left behind by earlier string conversions.
The test dispatches on the column type so it never compares a number or a
struct with text (which ANSI mode would reject).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that stand for a missing value in string columns (exact, case-sensitive).
MISSING_TEXTS = ("None", "nan")


def is_missing_expr(column: Column | str, data_type: T.DataType) -> Column:
    """Boolean column: true when the value is missing for its type; never NULL."""
    c = F.col(column) if isinstance(column, str) else column
    test = c.isNull()
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        test = test | F.isnan(c)
    elif isinstance(data_type, T.StringType):
        test = test | c.isin(*MISSING_TEXTS)
    return F.coalesce(test, F.lit(True))


def is_missing(df: DataFrame, name: str) -> Column:
    """``is_missing_expr`` for a column of ``df`` looked up by name."""
    return is_missing_expr(df[name], df.schema[name].dataType)


def missing_flags(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """One boolean per listed column telling whether that value is missing."""
    keep = keep or []
    return df.select(*keep, *[is_missing(df, c).alias(c) for c in columns])
