"""The exploitation stage: formatted tables to the model-ready feature table.

For each city listing of the chosen years: lenient integer features, the
floor imputed with the truncated mean, incomplete rows dropped, then the
neighbourhood-year incident total and the income figures added by inner
equi-joins. Both right-hand sides are aggregates keyed by neighbourhood and
year, so they are small; adaptive execution broadcasts them at run time
(measured, not guessed) and otherwise falls back to a shuffle join whose skew
handling splits a hot neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions.casts import cast_all_except, lenient_int
from parcela.operators.clean import impute_mean, missing_profile, recode_values
from parcela.operators.reshape import drop_missing_rows, filter_equals, filter_years, select_existing
from parcela.plans import formatting as FMT
from parcela.plans import presets as P
from parcela.sources.zones import zone_read, zone_write

EXPLOITATION_ZONE = "exploitation"
FEATURE_COLLECTION = "features"
FEATURE_COLUMNS = [P.ID, *P.MODEL_COLUMNS, "nof_incidents", "pop", "RFD"]


def city_listings(listings: DataFrame, years=P.FEATURE_YEARS, city=P.CITY) -> DataFrame:
    """Formatted listings of the city and years."""
    return filter_equals(filter_years(listings, "year", years), "municipality", city)


def incident_totals(incidents: DataFrame, years=None) -> DataFrame:
    """One total per neighbourhood and year from formatted incidents; counts as lenient ints."""
    rows = incidents if years is None else filter_years(incidents, "NK_Any", years)
    return rows.groupBy("Nom_barri", "NK_Any").agg(
        F.sum(lenient_int(rows, "Numero_incidents_GUB")).alias("nof_incidents")
    )


def listing_features(listings: DataFrame, years=P.FEATURE_YEARS) -> DataFrame:
    """City listings of the years with model columns, imputed floor and no missing lift or status."""
    rows = city_listings(listings, years)
    rows = rows.select(P.ID, *[c for c in select_existing(rows, P.MODEL_COLUMNS).columns])
    rows = impute_mean(rows, "floor")
    return drop_missing_rows(rows, ["hasLift", "status"])


def enrich_with_aggregate(left: DataFrame, totals: DataFrame) -> DataFrame:
    """Inner join on neighbourhood and year adding ``nof_incidents``; unmatched listings drop."""
    cond = (left["neighborhood"] == totals["Nom_barri"]) & (left["year"] == totals["NK_Any"])
    return left.join(totals, cond, "inner").select(left["*"], totals["nof_incidents"])


def enrich_with_dimension(left: DataFrame, income: DataFrame) -> DataFrame:
    """Inner join on neighbourhood and year adding ``pop`` and ``RFD``; a repeated key repeats rows."""
    cond = (left["neighborhood"] == income["neigh_name"]) & (left["year"] == income["year"])
    return left.join(income, cond, "inner").select(left["*"], income["pop"], income["RFD"])


def feature_frame(listings: DataFrame, income: DataFrame, incidents: DataFrame, years=P.FEATURE_YEARS) -> DataFrame:
    """The feature table of the years from the three formatted tables, as one lazy plan."""
    rows = listing_features(listings, years)
    rows = enrich_with_aggregate(rows, incident_totals(incidents, years))
    rows = enrich_with_dimension(rows, filter_years(income, "year", years))
    rows = recode_values(rows, {"status": P.STATUS_CODES, "hasLift": P.LIFT_CODES})
    rows = cast_all_except(rows, [P.ID, *P.TEXT_FEATURES])
    return rows.select(*FEATURE_COLUMNS)


def formatted_listings(spark: SparkSession, landing: str, city_years: bool = True, years=P.FEATURE_YEARS) -> DataFrame:
    """Formatted listings, only those of the city and feature years by default."""
    wanted = F.col("year").isin(*years) & (F.col("municipality") == F.lit(P.CITY)) if city_years else None
    return FMT.format_listings_frame(
        P.read(spark, landing, P.LISTINGS), P.read(spark, landing, P.BOUNDARIES), where=wanted
    )


def formatted_inputs(
    spark: SparkSession, landing: str, years=P.FEATURE_YEARS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Formatted listings of the city and feature years, income and incidents."""
    listings = formatted_listings(spark, landing, years=years)
    income = FMT.format_income_frame(P.read(spark, landing, P.INCOME))
    incidents = FMT.format_incidents_frame(P.read(spark, landing, P.INCIDENT_LINES))
    return listings, income, incidents


def build_feature_table(spark: SparkSession, landing: str, years=P.FEATURE_YEARS) -> DataFrame:
    return feature_frame(*formatted_inputs(spark, landing, years=years), years)


def store_features(spark: SparkSession, features: DataFrame, root: str) -> DataFrame:
    zone_write(features, root, EXPLOITATION_ZONE, FEATURE_COLLECTION, mode="overwrite")
    return zone_read(spark, root, EXPLOITATION_ZONE, FEATURE_COLLECTION)


def features_from_zone(spark: SparkSession, root: str) -> DataFrame:
    """The feature table of the formatted tables stored under ``root``, written to its exploitation zone.

    Landing tables are not read, so rows that landed since the last format run
    change nothing. A stored table that is missing is an error.
    """
    listings, income, incidents = (zone_read(spark, root, FMT.FORMATTED_ZONE, name) for name in ("listings", "income", "incidents"))
    return store_features(spark, feature_frame(listings, income, incidents), root)


# ---------------------------------------------------------------------- jobs

def feature_table(spark: SparkSession, landing: str) -> DataFrame:
    """The feature table, written to the exploitation zone and read back."""
    return store_features(spark, build_feature_table(spark, landing), P.zones(spark, landing))


def preview_rows(spark: SparkSession, landing: str, n: int = 20) -> DataFrame:
    """The first ``n`` feature rows sorted by every column, NULL first (a top-k report)."""
    features = build_feature_table(spark, landing)
    return features.orderBy(*[F.col(c).asc_nulls_first() for c in features.columns]).limit(n)


def feature_missing_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Missing shares of the model columns of city listings before imputation."""
    listings = formatted_listings(spark, landing)
    rows = select_existing(city_listings(listings), P.MODEL_COLUMNS)
    return missing_profile(rows)


def enrich_with_aggregate_query(spark: SparkSession, landing: str) -> DataFrame:
    """Formatted listings with their neighbourhood-year incident total (all years)."""
    listings = formatted_listings(spark, landing, city_years=False)
    incidents = FMT.format_incidents_frame(P.read(spark, landing, P.INCIDENT_LINES))
    return enrich_with_aggregate(listings, incident_totals(incidents))


def enrich_with_dimension_query(spark: SparkSession, landing: str) -> DataFrame:
    """Formatted listings with their neighbourhood-year population and income index."""
    listings = formatted_listings(spark, landing, city_years=False)
    income = FMT.format_income_frame(P.read(spark, landing, P.INCOME))
    return enrich_with_dimension(listings, income)


def reaggregate_totals(spark: SparkSession, landing: str) -> DataFrame:
    """Formatted incident totals summed again per neighbourhood and year."""
    incidents = FMT.format_incidents_frame(P.read(spark, landing, P.INCIDENT_LINES))
    return incident_totals(incidents)


def unmatched_listings_report(spark: SparkSession, landing: str) -> DataFrame:
    """Listings the feature joins drop, per neighbourhood, year and reason."""
    listings, income, incidents = formatted_inputs(spark, landing)
    rows = listing_features(listings).select("neighborhood", "year")
    totals = incident_totals(incidents, P.FEATURE_YEARS).select(
        F.col("Nom_barri").alias("__n"), F.col("NK_Any").alias("__y")
    )
    inc_keys = filter_years(income, "year", P.FEATURE_YEARS).select(
        F.col("neigh_name").alias("__in"), F.col("year").alias("__iy")
    ).dropDuplicates()
    checked = rows.join(
        totals, (rows["neighborhood"] == totals["__n"]) & (rows["year"] == totals["__y"]), "left"
    ).join(inc_keys, (rows["neighborhood"] == inc_keys["__in"]) & (rows["year"] == inc_keys["__iy"]), "left")
    reason = F.when(F.col("__n").isNull(), F.lit("no_incidents")).when(F.col("__in").isNull(), F.lit("no_income"))
    return (
        checked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("neighborhood", "year", "reason")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def neighborhood_year_context(spark: SparkSession, landing: str) -> DataFrame:
    """Full outer join of incident totals and income per neighbourhood and year."""
    totals = incident_totals(FMT.format_incidents_frame(P.read(spark, landing, P.INCIDENT_LINES)))
    income = FMT.format_income_frame(P.read(spark, landing, P.INCOME))
    t = totals.select(F.col("Nom_barri").alias("tn"), F.col("NK_Any").alias("ty"), "nof_incidents",
                      F.lit(True).alias("in_incidents"))
    i = income.select(F.col("neigh_name").alias("inn"), F.col("year").alias("iy"), "pop", "RFD",
                      F.lit(True).alias("in_income"))
    joined = t.join(i, (t["tn"] == i["inn"]) & (t["ty"] == i["iy"]), "full_outer")
    return joined.select(
        F.coalesce("tn", "inn").alias("neighborhood"),
        F.coalesce(F.col("ty"), F.col("iy")).cast("int").alias("year"),
        "nof_incidents",
        "pop",
        "RFD",
        F.coalesce("in_incidents", F.lit(False)).alias("in_incidents"),
        F.coalesce("in_income", F.lit(False)).alias("in_income"),
    )


# Prices this many times above or below their neighbourhood's median count as outliers.
OUTLIER_FACTOR = 20.0


def price_outliers_frame(listings: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Listings whose price is not positive or ``factor`` times off their neighbourhood median.

    Medians come from ``percentile_approx``, a mergeable sketch combined
    map-side, so a neighbourhood holding a large share of the rows is never
    gathered in one task; the per-neighbourhood table is small and joined back.
    """
    medians = listings.where(F.col("price") > 0).groupBy("neighborhood").agg(
        F.percentile_approx("price", 0.5, 10000).alias("median_price")
    )
    joined = listings.join(medians, listings["neighborhood"].eqNullSafe(medians["neighborhood"]), "left").select(
        listings["*"], medians["median_price"]
    )
    reason = (
        F.when(F.coalesce(F.col("price") <= 0, F.lit(True)), F.lit("not_positive"))
        .when(F.col("price") >= F.col("median_price") * factor, F.lit("too_high"))
        .when(F.col("price") * factor <= F.col("median_price"), F.lit("too_low"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "propertyCode", "name", "neighborhood", "price", "median_price", "reason"
    )


def price_outliers(spark: SparkSession, landing: str) -> DataFrame:
    """Formatted listings with suspicious prices, with their neighbourhood median and the reason."""
    listings = formatted_listings(spark, landing, city_years=False)
    return price_outliers_frame(listings)


def neighbourhood_districts(boundaries: DataFrame) -> DataFrame:
    """``neighborhood, district`` from the boundary layer: each neighbourhood's district name."""
    kind, value = P.NEIGHBOURHOOD_TYPE
    barri = boundaries.where(F.col(kind) == value).select(
        F.col("NOM").alias("__nb"), F.col("DISTRICTE").alias("__code")).dropDuplicates()
    names = boundaries.where(F.col(kind) == "DISTRICTE").select(
        F.col("DISTRICTE").alias("__dcode"), F.col("NOM").alias("district")).dropDuplicates(["__dcode"])
    return barri.join(names, barri["__code"] == names["__dcode"], "left").select(
        F.col("__nb").alias("neighborhood"), F.coalesce("district", "__code").alias("district"))


def district_year_summary_frame(features: DataFrame, districts: DataFrame) -> DataFrame:
    """Per district and year: listings, median price, mean incident total and income index."""
    joined = features.join(districts, "neighborhood", "left")
    return joined.groupBy("district", "year").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("price", 0.5, 10000).cast("double").alias("median_price"),
        F.avg("nof_incidents").alias("mean_incidents"),
        F.avg("RFD").alias("mean_income_index"),
    )


def district_year_summary(spark: SparkSession, landing: str) -> DataFrame:
    """The feature table rolled up per district and year, for monitoring the exploitation zone."""
    districts = neighbourhood_districts(P.read(spark, landing, P.BOUNDARIES))
    return district_year_summary_frame(build_feature_table(spark, landing), districts)
