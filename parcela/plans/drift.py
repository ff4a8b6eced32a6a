"""Drift of the numeric model features from crawl to crawl, from stored summaries.

Every crawl is summarised once per feature: the number of values and a quantile
sketch of some 35 kB, whatever the size of the crawl. Crawls are compared by
their sketches, so a new crawl never needs the rows of older ones again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcela.functions.casts import lenient_int
from parcela.functions.dates import snapshot_date
from parcela.operators.clean import dedup_rows
from parcela.plans import presets as P
from parcela.sources.zones import collection_path, stored_table

FEATURES = ["bathrooms", "distance", "floor", "numPhotos", "price", "rooms", "size"]
COLLECTION = "crawl_summaries"
# Values that a sketch keeps: its ranks are off by about a thousandth.
SKETCH_VALUES = 2000
# A crawl is compared by so many quantiles, each standing for an equal share of its values.
QUANTILES = 500


def summarise_crawls(listings: DataFrame) -> DataFrame:
    """``feature, crawl, value_count, sketch`` over the distinct rows of every dated crawl."""
    rows = dedup_rows(listings).withColumn("crawl", snapshot_date("snapshot")).where("crawl IS NOT NULL")
    values = F.array(*[F.struct(F.lit(name).alias("feature"), lenient_int(listings, name).cast("long").alias("value")) for name in FEATURES])
    sketch = F.kll_sketch_agg_bigint("value", F.lit(SKETCH_VALUES)).alias("sketch")
    return rows.select("crawl", F.inline(values)).groupBy("feature", "crawl").agg(F.count("value").alias("value_count"), sketch)


def refresh_summaries(spark: SparkSession, listings: DataFrame, root: str) -> list[str]:
    """Summarises the crawls whose number of rows differs from when they were stored; returns their snapshot names.

    Only those crawls' rows are read, apart from the column of snapshot names.
    """
    path = collection_path(root, P.REPORT_ZONE, COLLECTION)
    crawl = snapshot_date("snapshot")
    found = listings.groupBy("snapshot", crawl.alias("crawl")).agg(F.count("*").alias("rows")).where("crawl IS NOT NULL")
    totals = found.groupBy("crawl").agg(F.sum("rows").alias("crawl_rows"))
    changed, stored = totals, stored_table(spark, path)
    if stored is not None:
        known = stored.select(F.col("crawl").cast("date").alias("crawl"), "crawl_rows").distinct()
        changed = totals.join(known, ["crawl", "crawl_rows"], "left_anti")
    names = sorted(row.snapshot for row in found.join(changed, "crawl").select("snapshot").collect())  # one row per crawl folder
    if names:
        summaries = summarise_crawls(listings.where(F.col("snapshot").isin(names))).join(totals, "crawl")
        writer = summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("crawl").parquet(path)
    return names


def drift_frame(summaries: DataFrame) -> DataFrame:
    """``feature, crawl, value_count, median, shift``; the shift is the largest gap between the shares of both crawls."""
    steps = F.array(*[F.lit((i + 0.5) / QUANTILES) for i in range(QUANTILES)])
    some = F.col("value_count") > 0
    rows = summaries.select(
        "feature", "crawl", "value_count",
        F.when(some, F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5))).cast("double").alias("median"),
        F.when(some, F.kll_sketch_get_quantile_bigint("sketch", steps)).alias("spread"),
    )
    before = F.lag("spread").over(Window.partitionBy("feature").orderBy("crawl"))
    rows = rows.withColumn("before", before)

    def signed(side: str, sign: int) -> Column:
        return F.transform(side, lambda value: F.struct(value.alias("value"), F.lit(sign).alias("sign")))

    points = rows.select("feature", "crawl", F.inline(F.concat(signed("spread", 1), signed("before", -1)))).groupBy("feature", "crawl", "value").agg(F.sum("sign").alias("step"))
    gap = F.abs(F.sum("step").over(Window.partitionBy("feature", "crawl").orderBy("value"))) / QUANTILES
    shifts = points.withColumn("gap", gap).groupBy("feature", "crawl").agg(F.max("gap").alias("shift"))
    return rows.join(shifts, ["feature", "crawl"], "left").select("feature", "crawl", "value_count", "median", "shift")


def feature_drift(spark: SparkSession, landing: str) -> DataFrame:
    """Summarises new crawls, then compares every crawl with the one before."""
    root = P.zones(spark, landing)
    listings = P.read(spark, landing, P.LISTINGS)
    refresh_summaries(spark, listings, root)
    stored = stored_table(spark, collection_path(root, P.REPORT_ZONE, COLLECTION))
    summaries = summarise_crawls(listings) if stored is None else stored.withColumn("crawl", F.col("crawl").cast("date"))
    return drift_frame(summaries)
