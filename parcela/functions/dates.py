"""Snapshot folder names, their dates and period shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Snapshot folders start with their crawl date in this form.
SNAPSHOT_DATE_FORMAT = "yyyy_MM_dd"


def snapshot_date(name: Column | str) -> Column:
    """The date in the first ten characters of a folder name, else NULL."""
    c = F.col(name) if isinstance(name, str) else name
    return F.try_to_date(F.substring(c, 1, 10), SNAPSHOT_DATE_FORMAT)


def snapshot_columns(df: DataFrame, folder: str = "snapshot") -> DataFrame:
    """Adds ``name`` (the folder) and ``date``; rows without a dated folder are left out."""
    return (
        df.withColumn("name", F.col(folder))
        .withColumn("date", snapshot_date(folder))
        .where(F.col("date").isNotNull())
    )


def date_parts(df: DataFrame, date: str = "date") -> DataFrame:
    """Adds ``month`` and ``year`` of a date column."""
    return df.withColumn("month", F.month(date)).withColumn("year", F.year(date))


def shift_period(df: DataFrame, column: str = "year", offset: int = 0) -> DataFrame:
    """Adds a fixed offset to a period column, keeping its type; NULL stays NULL."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, (F.col(column) + F.lit(offset)).cast(dtype))
