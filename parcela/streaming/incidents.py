"""Streaming yearly incident totals per neighbourhood over arriving CSV lines.

Every line is parsed by its own file's header. The lines of a file may arrive in
several batches: its header is stored for later ones, and lines that come before
their header wait for it in a table of their own. Per batch:
malformed lines are quarantined; distinct parsed rows not stored by an
earlier batch are appended to the row store (partitioned by year; the
duplicate check reads only the keys of its rows); and a new totals snapshot is
written as the previous snapshot plus the sums of the new rows. Only the
totals and the new rows are touched; the state grows with distinct rows,
never with repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.functions.casts import lenient_int
from parcela.plans import formatting as FMT
from parcela.sources.zones import stored_table
from parcela.streaming.common import BATCH, earlier, new_rows, run_available, write_batch

TOTAL_KEYS = ["Nom_barri", "NK_Any"]


def _previous_totals(spark: SparkSession, totals: str, batch_id: int) -> DataFrame | None:
    df = stored_table(spark, totals)
    if df is None:
        return None
    last = df.where(F.col(BATCH) < batch_id).agg(F.max(BATCH)).first()[0]
    if last is None:
        return None
    return df.where(F.col(BATCH) == last).drop(BATCH)


def lines_with_headers(spark: SparkSession, batch: DataFrame, batch_id: int, headers: str, waiting: str) -> DataFrame:
    """The lines that can be parsed now, with the header of each one's file.

    These are the batch's lines whose file has a header in this or an earlier
    batch, and earlier lines whose header is in this one. Lines without a file
    name have no header to wait for and stay among the result. The tables at
    ``headers`` and ``waiting`` keep what later batches need.
    """
    arrived = batch.where("line_no = 0")
    stored, early = earlier(spark, headers, batch_id), earlier(spark, waiting, batch_id)
    known = (arrived if stored is None else arrived.unionByName(stored.select(batch.columns))).distinct()
    lines = batch.where("line_no > 0")
    if early is not None:
        lines = lines.unionByName(early.select(batch.columns).join(arrived, "file_name", "left_semi").select(batch.columns))
    named = lines.where(F.col("file_name").isNotNull())
    write_batch(arrived, headers, batch_id)
    write_batch(named.join(known, "file_name", "left_anti"), waiting, batch_id)
    ready = named.join(known, "file_name", "left_semi").select(batch.columns)
    files = ready.select("file_name").distinct()  # a name per line would be sent to the driver if joined by broadcast
    return known.join(files, "file_name", "left_semi").select(batch.columns).unionByName(ready).unionByName(
        lines.where(F.col("file_name").isNull())
    )


def maintain_totals(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    rows_path: str,
    totals: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Processes every incident line file available under ``source`` and stops.

    Headers, and lines that still wait for one, are kept next to ``rows_path``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = lines_with_headers(spark, batch, batch_id, f"{rows_path}_headers", f"{rows_path}_waiting")
        rows, rejected = FMT.incident_rows(lines)
        write_batch(rejected, quarantine, batch_id)
        fresh = new_rows(spark, rows, rows_path, batch_id).persist()
        write_batch(fresh, rows_path, batch_id, partition_by=["NK_Any"])
        delta = fresh.groupBy(*TOTAL_KEYS).agg(
            F.sum(lenient_int(fresh, "Numero_incidents_GUB")).alias("nof_incidents")
        )
        previous = _previous_totals(spark, totals, batch_id)
        merged = delta if previous is None else previous.unionByName(delta)
        snapshot = merged.groupBy(*TOTAL_KEYS).agg(F.sum("nof_incidents").alias("nof_incidents"))
        write_batch(snapshot, totals, batch_id)
        fresh.unpersist()

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    run_available(reader.parquet(source).writeStream.foreachBatch(handle), checkpoint)


def current_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The latest totals snapshot."""
    df = spark.read.parquet(totals)
    last = df.agg(F.max(BATCH)).first()[0]
    return df.where(F.col(BATCH) == last).select(
        "Nom_barri", F.col("NK_Any").cast("int"), F.col("nof_incidents").cast("bigint")
    )
