"""Row digests: one SHA-256 value per row that is equal exactly when the rows are equal.

Equality follows grouping semantics: NULL equals NULL, NaN equals NaN and 0.0
equals -0.0. The row is serialised to JSON with every column named, so the
text is unambiguous; timestamps are first written out in full (JSON's default
pattern would drop microseconds).

Deduplicating on the digest instead of on every column lets Spark shuffle only
the digest plus the columns a later step needs, instead of whole rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _canonical(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
    if isinstance(dtype, T.TimestampNTZType):
        return c.cast("string")  # date_format would shift it into the session's time zone
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def row_digest(df: DataFrame, columns: list[str] | None = None) -> Column:
    """SHA-256 hex digest of the listed columns (all by default)."""
    names = columns or df.columns
    typed = F.struct(*[_canonical(df[c], df.schema[c].dataType).alias(c) for c in names])
    return F.sha2(F.to_json(F.array(typed)), 256)
