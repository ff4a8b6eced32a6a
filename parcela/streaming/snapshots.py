"""Streaming ingest of listing snapshot files into the formatted listings table.

Files are read as they land (oldest first, any lateness accepted). Each
micro-batch: undated folders go to the load report; dated rows get their
folder fields and flattened structs, rows already stored by an earlier batch
are skipped (exact duplicates count once over the whole stream), the rest get
their neighbourhood from the polygon layer and are appended. The table is
partitioned by batch and snapshot folder; the duplicate check reads only the
keys of its rows, and whole rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.operators.spatial import nearest_polygon_join
from parcela.plans import formatting as FMT
from parcela.streaming.common import BATCH, ROW_KEY, new_rows, run_available, write_batch


def ingest_snapshots(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    boundaries: DataFrame,
    table: str,
    report: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Processes every snapshot file available under ``source`` and stops.

    Run it again later (or after a stop) with the same ``checkpoint`` to pick up
    newer files; the stored table then equals one run over all files.
    """
    layer = FMT.neighbourhood_layer(boundaries).persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, undated = FMT.dated_listings(batch)
        write_batch(undated, report, batch_id)
        fresh = new_rows(spark, FMT.listing_frame(batch), table, batch_id)
        placed = nearest_polygon_join(fresh, layer, x="longitude", y="latitude", id_out=None, name_out="neighborhood")
        write_batch(placed, table, batch_id, partition_by=["name"])

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    run_available(stream.writeStream.foreachBatch(handle), checkpoint)
    layer.unpersist()


def stored_listings(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The ingested table without its bookkeeping columns, in the formatted column order."""
    df = spark.read.parquet(table).drop(BATCH, ROW_KEY)
    return df.select(*columns)

