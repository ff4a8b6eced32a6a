"""Changes of asking prices as a stream over arriving crawl files, corrected when files come late.

The log has an entry for every listing and crawl: the price there, and the crawl
before with its price if that was another. Each batch is joined with the earlier
entries of its listings, and an entry is appended where the price, or the change
that leads to it, is new, different or holds no longer. The latest entry per
listing and crawl counts, so a file may arrive at any time. Only these few
columns are kept and read again, however often or wide a listing's rows are.

Progress is kept in the checkpoint folder; a stream that stops goes on where it
was, without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.functions.dates import snapshot_date
from parcela.streaming.common import BATCH, earlier, run_available, write_batch

KEY = ["propertyCode", "crawl"]
ENTRY = f"propertyCode string, crawl date, loaded string, price double, previous_crawl date, previous_price double, holds boolean, {BATCH} long"


def crawl_prices(listings: DataFrame) -> DataFrame:
    """``propertyCode, crawl, seen`` of the listing rows; ``seen`` holds the time of loading and the price."""
    # Texts of the time of loading sort as the times do, in any time zone.
    loaded, price = F.col("loaded_at").cast("string"), F.col("price").cast("double")
    known = F.when(~F.isnan(price), price)
    rows = listings.select("propertyCode", snapshot_date("snapshot").alias("crawl"), F.struct(loaded.alias("loaded"), known.alias("price")).alias("seen"))
    return rows.where(F.col("crawl").isNotNull() & F.col("propertyCode").isNotNull() & F.col("seen.loaded").isNotNull())


def price_change(seen: str) -> Column:
    """The crawl before that had the listing and its price, where the price differs; an unknown price is no change."""
    before = Window.partitionBy("propertyCode").orderBy("crawl").rowsBetween(Window.unboundedPreceding, -1)
    there = F.when(F.col(seen).isNotNull(), F.struct(F.col("crawl").alias("previous_crawl"), F.col(f"{seen}.price").alias("previous_price")))
    last = F.last(there, ignorenulls=True).over(before)
    return F.when(last["previous_price"] != F.col(f"{seen}.price"), last)


def new_entries(rows: DataFrame, held: DataFrame | None) -> DataFrame:
    """The log entries that follow from new rows of ``crawl_prices``, given the entries so far."""
    rows = rows.groupBy(KEY).agg(F.max("seen").alias("seen")).withColumn("held", F.lit(False))
    if held is not None:
        known = held.join(rows.select("propertyCode"), "propertyCode", "left_semi")
        rows = rows.unionByName(known.select(*KEY, F.struct("loaded", "price").alias("seen"), F.lit(True).alias("held")))
    prices = rows.groupBy(KEY).agg(F.max(F.when(F.col("held"), F.col("seen"))).alias("old"), F.max("seen").alias("new"))
    changes = prices.withColumns({"old_change": price_change("old"), "new_change": price_change("new")})
    same = F.col("old").eqNullSafe(F.col("new")) & F.col("old_change").eqNullSafe(F.col("new_change"))
    return changes.where(~same).select(*KEY, "new.*", "new_change.*", F.col("new_change").isNotNull().alias("holds"))


def follow_prices(spark: SparkSession, source: str, schema: T.StructType, log: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Processes every listing file available under ``source``, appends to the log and stops."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_entries(crawl_prices(batch), earlier(spark, log, batch_id)), log, batch_id)

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    run_available(reader.parquet(source).writeStream.foreachBatch(handle), checkpoint)


def current_changes(spark: SparkSession, log: str) -> DataFrame:
    """The price changes that hold after all files so far."""
    entries = spark.read.schema(ENTRY).parquet(log)
    latest = entries.groupBy(KEY).agg(F.max_by(F.struct("previous_crawl", "previous_price", "price", "holds"), BATCH).alias("last"))
    return latest.where("last.holds").select(*KEY, "last.previous_crawl", "last.previous_price", "last.price")
