"""Shared pieces of the streaming jobs.

Both jobs use ``foreachBatch`` with a write that is idempotent per batch id:
each micro-batch writes its output into partitions named by its batch id with
dynamic partition overwrite, and it compares its rows only with rows of
earlier batches. If a batch is retried after a failure or a restart, it
rewrites exactly the same partitions, so no row is lost or stored twice.
Source progress is kept in the query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions.digest import row_digest
from parcela.sources.zones import stored_table

BATCH = "batch_id"
ROW_KEY = "__row_key"


def row_key(df: DataFrame) -> Column:
    """A SHA-256 digest of every column; equal rows (NULL = NULL, 0.0 = -0.0) get equal keys."""
    return row_digest(df)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Writes one batch's rows under ``batch_id=<id>``, replacing only that batch's partitions."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, *(partition_by or []))
        .parquet(path)
    )


def earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None if nothing was written yet."""
    df = stored_table(spark, path)
    return None if df is None else df.where(F.col(BATCH) < batch_id)


def new_rows(spark: SparkSession, rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Distinct rows of the batch not stored by an earlier batch, with their key.

    Rows are compared by their key alone, which covers every column, so the one
    shuffle that finds repeats within the batch also serves the comparison with
    earlier batches, of which only the keys are read.
    """
    keyed = rows.withColumn(ROW_KEY, row_key(rows)).dropDuplicates([ROW_KEY])
    prior = earlier(spark, path, batch_id)
    return keyed if prior is None else keyed.join(prior.select(ROW_KEY), ROW_KEY, "left_anti").select(keyed.columns)


def run_available(writer, checkpoint: str):
    """Starts a streaming write that processes everything available, then waits for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
