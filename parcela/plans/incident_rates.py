"""Incidents per neighbourhood month by month, with yearly running totals per inhabitant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcela.plans import formatting as FMT
from parcela.plans import presets as P
from parcela.plans.geography import reconcile_frame
from parcela.plans.market import income_as_of_frame
from parcela.sources.zones import zone_write

LEFT_OUT = "incident_rates_left_out"


def dated_incidents(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Distinct incident rows with ``neighborhood`` (its canonical name), ``month`` and the ``reason`` to leave a row out."""
    rows = rows.dropDuplicates()
    names = rows.select(F.lit("incidents").alias("source"), F.col("Nom_barri").alias("source_name")).where("source_name IS NOT NULL")
    known = reconcile_frame(names.distinct(), lookups).select("source_name", F.col("canonical").alias("neighborhood"))
    named = rows.join(known, rows["Nom_barri"] == known["source_name"], "left")
    dated = F.col("NK_Any").isNotNull() & F.coalesce(F.col("Mes_any").between(1, 12), F.lit(False))
    reason = F.when(F.col("neighborhood").isNull(), "unknown_neighborhood").when(~dated, "no_month")
    month = F.when(dated, F.make_date("NK_Any", "Mes_any", F.lit(1)))
    return named.select("neighborhood", month.alias("month"), F.col("Numero_incidents_GUB").alias("incidents"), reason.alias("reason"))


def monthly_rates(incidents: DataFrame, income: DataFrame) -> DataFrame:
    """``neighborhood, month, incidents, last_12_months, per_1000`` for every neighbourhood and month of the whole span.

    Months without incidents have a row with 0, so the running total always
    covers twelve months. Inhabitants are the latest known in the month's year.
    """
    monthly = incidents.groupBy("neighborhood", "month").agg(F.coalesce(F.sum("incidents"), F.lit(0)).cast("bigint").alias("incidents"))
    first, last = (monthly.agg(end("month")).scalar() for end in (F.min, F.max))
    names = monthly.select("neighborhood").distinct().withColumn("first", first).withColumn("last", last)
    calendar = names.select("neighborhood", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    filled = calendar.join(monthly, ["neighborhood", "month"], "left").withColumn("incidents", F.coalesce("incidents", F.lit(0)).cast("bigint"))
    so_far = Window.partitionBy("neighborhood").orderBy("month")
    year = so_far.rowsBetween(-11, 0)
    running = filled.withColumn("last_12_months", F.when(F.count("*").over(year) == 12, F.sum("incidents").over(year)))
    people = income_as_of_frame(running.withColumn("year", F.year("month")), income)
    rate = 1000 * F.col("last_12_months") / F.nullif(F.col("pop"), F.lit(0))
    return people.select("neighborhood", "month", "incidents", "last_12_months", rate.cast("double").alias("per_1000"))


def monthly_incident_rates(spark: SparkSession, landing: str) -> DataFrame:
    """Monthly incident rates; how many rows were left out, and why, is stored in the report zone."""
    rows, _ = FMT.incident_rows(P.read(spark, landing, P.INCIDENT_LINES))
    incidents = dated_incidents(rows, FMT.lookup_rows(P.read(spark, landing, P.LOOKUPS)))
    left_out = incidents.where("reason IS NOT NULL").groupBy("reason").agg(F.count("*").alias("rows"))
    zone_write(left_out, P.zones(spark, landing), P.REPORT_ZONE, LEFT_OUT)
    return monthly_rates(incidents.where("reason IS NULL"), FMT.income_rows(P.read(spark, landing, P.INCOME)))
