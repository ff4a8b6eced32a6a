"""Zones: named folders of collections, written and read by Spark's file writers.

A collection is one table stored at ``<root>/<zone>/<collection>`` in Parquet
(the default) or JSON Lines. Writes replace the collection unless appending
is asked for, so a rerun never duplicates rows; a failed write raises.
Executors write their own partitions; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("parquet", "json")
# JSON Lines are compressed; such a file is read by one task, so it holds at most so many rows.
JSON_FILE_ROWS = 200_000
# Column that document stores add to every record.
DOCUMENT_ID = "_id"


def collection_path(root: str, zone: str, collection: str) -> str:
    return f"{root.rstrip('/')}/{zone}/{collection}"


def zone_write(
    df: DataFrame,
    root: str,
    zone: str,
    collection: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> str:
    """Writes ``df`` as a collection and returns its path. ``mode`` is 'overwrite' or 'append'."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported write mode {mode!r}")
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    path = collection_path(root, zone, collection)
    writer = df.write.mode(mode).format(fmt)
    if fmt == "json":
        writer = writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        writer = writer.option("compression", "gzip").option("maxRecordsPerFile", JSON_FILE_ROWS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def zone_read(
    spark: SparkSession,
    root: str,
    zone: str,
    collection: str,
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
    drop_id: bool = True,
) -> DataFrame:
    """Reads a whole collection, without the store's document id column."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "json":
        reader = reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    df = reader.load(collection_path(root, zone, collection))
    if drop_id and DOCUMENT_ID in df.columns:
        df = df.drop(DOCUMENT_ID)
    return df


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there; other errors propagate."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def files_state(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when files below ``paths`` are added, removed or rewritten; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    state = files.agg(
        F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    ).first()
    return f"{state[0]}_{state[1] or 0}".replace("-", "m")
