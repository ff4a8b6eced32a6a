"""Incremental refresh of the stored feature table as new listing snapshots arrive.

The refresh keeps two small states next to the feature table:

* the formatted city listings of the feature years *before* imputation
  (``pre``), keyed by a row digest, so new rows are compared with stored rows
  instead of formatting everything again; only new rows go through the
  format plan and the polygon join;
* one entry per refresh with the running sum and count of parsed floors, from
  which the global mean is derived.

If the truncated mean floor is unchanged, only the new rows are joined and
appended. If it moved, every imputed row changes, so a new edition of the table
is written from the stored ``pre`` rows (narrow, already formatted). Either way
the result equals a full rebuild, and a rerun with the same rows changes nothing.

Every refresh is a numbered step that writes only folders of its own number. Its
entry in the step table comes last, and readers ignore what has no entry. A
refresh that stops between any two writes is therefore done again as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions.casts import cast_all_except, lenient_int
from parcela.operators.clean import dedup_rows, recode_values
from parcela.operators.reshape import drop_missing_rows, filter_years, select_existing
from parcela.operators.spatial import nearest_polygon_join
from parcela.plans import features as FE
from parcela.plans import formatting as FMT
from parcela.plans import presets as P
from parcela.sources.zones import stored_table
from parcela.streaming.common import ROW_KEY, row_key

PRE = "pre"
STEPS = "steps"
TABLE = "features"


def _pre_rows(listings: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Formatted (not sparse-pruned) listing rows reduced to the model columns, with a row digest."""
    rows = dedup_rows(FMT.listing_frame(listings))
    rows = rows.withColumn(ROW_KEY, row_key(rows))
    rows = nearest_polygon_join(rows, FMT.neighbourhood_layer(boundaries), x="longitude", y="latitude",
                                id_out=None, name_out="neighborhood")
    city = FE.city_listings(rows)
    kept = city.select(ROW_KEY, P.ID, *select_existing(city, P.MODEL_COLUMNS).columns)
    return kept.withColumn("floor", lenient_int(kept, "floor"))


def _finish(pre: DataFrame, mean_floor: int | None, income: DataFrame, incidents: DataFrame) -> DataFrame:
    rows = pre.drop(ROW_KEY).withColumn("floor", F.coalesce(F.col("floor"), F.lit(mean_floor).cast("int")))
    rows = drop_missing_rows(rows, ["hasLift", "status"])
    rows = FE.enrich_with_aggregate(rows, FE.incident_totals(incidents, P.FEATURE_YEARS))
    rows = FE.enrich_with_dimension(rows, filter_years(income, "year", P.FEATURE_YEARS))
    rows = recode_values(rows, {"status": P.STATUS_CODES, "hasLift": P.LIFT_CODES})
    return cast_all_except(rows, [P.ID, *P.TEXT_FEATURES]).select(*FE.FEATURE_COLUMNS)


def _mean(floor_sum: int, floor_count: int) -> int | None:
    return int(floor_sum / floor_count) if floor_count else None


def stored_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table as the last finished refresh left it."""
    last = spark.read.parquet(f"{root}/{STEPS}").orderBy(F.desc("step")).first()
    return spark.read.parquet(f"{root}/{TABLE}/{last['edition']}").where(F.col("step") <= last["step"]).drop("step")


def refresh_features(
    spark: SparkSession,
    new_listings: DataFrame,
    boundaries: DataFrame,
    income: DataFrame,
    incidents: DataFrame,
    root: str,
) -> DataFrame:
    """Merges newly arrived listing rows into the stored feature table under ``root`` and returns it."""
    steps = stored_table(spark, f"{root}/{STEPS}")
    last = steps.orderBy(F.desc("step")).first() if steps is not None else None
    step = last["step"] + 1 if last else 0
    fresh = _pre_rows(new_listings, boundaries).dropDuplicates([ROW_KEY])
    if last:
        known = spark.read.parquet(f"{root}/{PRE}").where(F.col("step") < step)
        fresh = fresh.join(known.select(ROW_KEY), ROW_KEY, "left_anti")
    fresh.write.mode("overwrite").parquet(f"{root}/{PRE}/step={step}")
    fresh = spark.read.parquet(f"{root}/{PRE}/step={step}")
    added = fresh.agg(F.coalesce(F.sum("floor"), F.lit(0)), F.count("floor"), F.count("*")).first()
    if last and not added[2]:
        return stored_features(spark, root)
    before = (last["floor_sum"], last["floor_count"]) if last else (0, 0)
    after = (before[0] + added[0], before[1] + added[1])
    same = last is not None and _mean(*before) == _mean(*after)
    edition = last["edition"] if same else step
    rows = fresh if same else spark.read.parquet(f"{root}/{PRE}").where(F.col("step") <= step).drop("step")
    _finish(rows, _mean(*after), income, incidents).write.mode("overwrite").parquet(f"{root}/{TABLE}/{edition}/step={step}")
    entry = spark.createDataFrame([(step, edition, *after)], "step int, edition int, floor_sum bigint, floor_count bigint")
    entry.write.mode("append").parquet(f"{root}/{STEPS}")
    return stored_features(spark, root)
