"""Projections, reshaping and row filters.

Thin, declarative operators: each is a single ``select`` or ``where`` that
Catalyst can push into the scan (filters) or prune (projections).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.functions.casts import lenient_int
from parcela.functions.missing import is_missing


def explode_records(df: DataFrame, array_column: str, parents: list[str] | None = None) -> DataFrame:
    """One row per element of an array of structs, repeating the parent columns.

    An empty or NULL array gives no row.
    """
    parents = parents if parents is not None else [c for c in df.columns if c != array_column]
    return df.select(*parents, F.inline(array_column))


def flatten_structs(df: DataFrame, columns: list[str], prefix: str | None = None) -> DataFrame:
    """Replaces struct columns by their fields, one level deep, appended last.

    Absent columns are ignored. A NULL struct gives NULL fields. A field whose
    name collides with an existing column raises unless ``prefix`` is given.
    """
    present = [c for c in columns if c in df.columns]
    kept = [c for c in df.columns if c not in present]
    taken = set(kept)
    added = []
    for name in present:
        dtype = df.schema[name].dataType
        if not isinstance(dtype, T.StructType):
            raise TypeError(f"column {name!r} is not a struct")
        for field in dtype.fields:
            out = f"{prefix}{field.name}" if prefix else field.name
            if out in taken:
                raise ValueError(f"flattened field {out!r} of {name!r} collides with an existing column")
            taken.add(out)
            added.append(F.col(name).getField(field.name).alias(out))
    return df.select(*kept, *added)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Renames columns by ``mapping``; names that are absent are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns and old != new}
    return df.withColumnsRenamed(present) if present else df


def select_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Keeps ``keep`` (in that order), else drops ``drop``, else returns the table unchanged."""
    if keep:
        missing = [c for c in keep if c not in df.columns]
        if missing:
            raise ValueError(f"columns to keep are absent: {missing}")
        return df.select(*keep)
    if drop:
        return df.drop(*drop)
    return df


def select_existing(df: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Keeps whichever wanted columns exist, in the table's own column order."""
    wanted = set(wanted)
    return df.select(*[c for c in df.columns if c in wanted])


def filter_years(df: DataFrame, column: str, years: Iterable[int]) -> DataFrame:
    """Keeps rows whose column, read as an integer, is one of ``years``; NULL goes."""
    years = [int(y) for y in years]
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return df.where(F.col(column).isin(*years))
    return df.where(lenient_int(df, column).isin(*years))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keeps rows whose column equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def drop_missing_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drops rows where any listed column is missing (NULL, NaN, 'None' or 'nan')."""
    keep = None
    for c in columns:
        test = ~is_missing(df, c)
        keep = test if keep is None else keep & test
    return df if keep is None else df.where(keep)
