"""Schema-agnostic cleaning: duplicates, missing-value profiles, sparse columns, imputation.

Every function takes and returns a DataFrame and works on any schema. Only
per-column statistics (one row per column) ever reach the driver, so the
operators scale with the data rather than with the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.functions.casts import lenient_int
from parcela.functions.digest import row_digest
from parcela.functions.missing import is_missing

DIGEST = "__row_digest"


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def _comparable(df: DataFrame, name: str) -> Column:
    """A form of the column that Spark can group by; maps become sorted entry arrays."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(df[name]))
    return df[name]


def stringify_columns(df: DataFrame, enabled: bool = True) -> DataFrame:
    """Booleans become 'True'/'False', nested values JSON text; NULL stays NULL.

    Text, numbers and timestamps are unchanged. With ``enabled=False`` the
    table is returned as it is (the cleaner's default).
    """
    if not enabled:
        return df
    cols = []
    for field in df.schema.fields:
        c = df[field.name]
        if isinstance(field.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Removes exact duplicate rows; NULL equals NULL, NaN equals NaN, 0.0 equals -0.0.

    Rows are grouped by a SHA-256 digest of all columns, so the shuffle carries
    the digest and only the columns that later steps read (Catalyst prunes the
    rest), not whole rows.
    """
    return df.withColumn(DIGEST, row_digest(df)).dropDuplicates([DIGEST]).drop(DIGEST)


def missing_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: ``column, missing, rows, share`` computed in a single pass.

    ``share`` is NULL for an empty table.
    """
    columns = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(columns)],
    )
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"__m{i}").alias("missing"))
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.inline(per_column), F.col("__rows").alias("rows")).select(
        "column",
        "missing",
        "rows",
        F.when(F.col("rows") > 0, F.col("missing") / F.col("rows")).alias("share"),
    )


def distinct_missing_profile(df: DataFrame) -> DataFrame:
    """``missing_profile`` over the distinct rows, without shuffling the rows themselves.

    Each row is reduced to its digest and one missing flag per column; only
    those are deduplicated and counted, so the shuffle carries a few bytes per
    row whatever the width of the table.
    """
    flags = df.select(
        row_digest(df).alias(DIGEST),
        *[is_missing(df, c).alias(f"__f{i}") for i, c in enumerate(df.columns)],
    ).dropDuplicates([DIGEST])
    counts = flags.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"__f{i}")).alias(f"__m{i}") for i in range(len(df.columns))],
    )
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"__m{i}").alias("missing")) for i, c in enumerate(df.columns)
    ])
    return counts.select(F.inline(per_column), F.col("__rows").alias("rows")).select(
        "column", "missing", "rows",
        F.when(F.col("rows") > 0, F.col("missing") / F.col("rows")).alias("share"),
    )


def sparse_columns(df: DataFrame, threshold: float = 0.8, distinct: bool = False) -> list[str]:
    """Names of the columns whose missing share is strictly above ``threshold``.

    With ``distinct`` the shares are taken over the distinct rows.
    """
    if not df.columns:
        return []
    profile = distinct_missing_profile(df) if distinct else missing_profile(df)
    return [r["column"] for r in profile.where(F.col("share") > F.lit(threshold)).select("column").collect()]


def drop_sparse_columns(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Drops columns whose missing share is strictly above ``threshold``; empty tables keep all."""
    drop = sparse_columns(df, threshold)
    return df.drop(*drop) if drop else df


def duplicate_key_check(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: ``rows``, ``distinct_keys`` (a NULL part counts as a value), ``repeated``."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[df[k] for k in keys])).alias("distinct_keys"),
    ).withColumn("repeated", F.col("rows") - F.col("distinct_keys"))


def dedup_by_key(df: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """Keeps one whole row per key, the same one whatever the partitioning.

    The survivor is the row with the smallest ``order`` values, then the
    smallest remaining columns. It is found with a ``min`` over a struct, a
    declarative aggregate that Spark combines map-side, so a key holding a
    large share of the rows never lands whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).dropDuplicates()
    ranking = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order or [])],
        *[_comparable(df, c).alias(f"__c{i}") for i, c in enumerate(others)],
    )
    payload = F.struct(*[df[c] for c in others])
    if all(_orderable(df.schema[c].dataType) for c in others) and not order:
        chosen = df.groupBy(*keys).agg(F.min(payload).alias("__row"))
    else:
        chosen = df.groupBy(*keys).agg(F.min_by(payload, ranking).alias("__row"))
    return chosen.select(*[F.col(k) if k in keys else F.col(f"__row.{k}").alias(k) for k in df.columns])


def impute_mean(df: DataFrame, column: str) -> DataFrame:
    """Parses ``column`` as a lenient integer and fills NULLs with the truncated mean.

    The mean is a scalar subquery over the same rows, so the plan stays lazy
    and Spark can reuse the shared exchange. If every value is NULL, all stay NULL.
    """
    parsed = df.withColumn(column, lenient_int(df, column))
    mean = parsed.agg(F.avg(column)).scalar()
    return parsed.withColumn(column, F.coalesce(F.col(column), mean.try_cast("int")))


def recode_values(df: DataFrame, mappings: dict[str, dict[str, str]]) -> DataFrame:
    """Replaces listed values by codes, as text; other values pass unchanged, NULL stays NULL.

    For a boolean column the mapping keys are the texts 'True' and 'False'.
    """
    out = df
    for name, mapping in mappings.items():
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, T.BooleanType):
            expr = F.when(c, F.lit(mapping.get("True", "True"))).when(~c, F.lit(mapping.get("False", "False")))
        else:
            text = c.cast("string")
            expr = None
            for old, new in mapping.items():
                expr = (F.when(text == F.lit(old), F.lit(new)) if expr is None
                        else expr.when(text == F.lit(old), F.lit(new)))
            expr = text if expr is None else expr.otherwise(text)
        out = out.withColumn(name, expr)
    return out


def clean_table(
    df: DataFrame,
    key: str = "_id",
    threshold: float = 0.8,
    stringify: bool = False,
) -> DataFrame:
    """Cleans a table of unknown schema.

    Steps, in order: optional text conversion, exact-duplicate removal, removal of
    columns whose missing share over the distinct rows is above ``threshold``,
    then one row per ``key`` if that column exists. Rows are not deduplicated a
    second time after columns go.
    """
    text = stringify_columns(df, stringify)
    drop = sparse_columns(text, threshold, distinct=True)
    out = dedup_rows(text).drop(*drop)
    if key in out.columns:
        out = dedup_by_key(out, [key])
    return out
