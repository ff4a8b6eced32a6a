"""Neighbourhood assignment from coordinates, and place-name reconciliation."""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.operators.borders import shared_borders
from parcela.operators.reshape import rename_columns
from parcela.operators.similar_texts import similar_texts
from parcela.operators.spatial import nearest_polygon_join as assign_polygons
from parcela.plans import formatting as FMT
from parcela.plans import presets as P
from parcela.sources.zones import zone_read, zone_write

# Latin letters that are written as one character with their accent, and their plain forms in matching positions.
LETTERS = {chr(code): unicodedata.normalize("NFD", chr(code))[0] for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))}
ACCENTED, UNACCENTED = map("".join, zip(*((letter, plain) for letter, plain in LETTERS.items() if letter != plain)))


def _listing_points(spark: SparkSession, landing: str) -> DataFrame:
    return P.read(spark, landing, P.LISTINGS)


def _layer(spark: SparkSession, landing: str) -> DataFrame:
    return FMT.neighbourhood_layer(P.read(spark, landing, P.BOUNDARIES))


def nearest_polygon_join(spark: SparkSession, landing: str) -> DataFrame:
    """Each listing row with the id and name of the polygon containing it, else the nearest."""
    points = _listing_points(spark, landing).select("propertyCode", "snapshot", "longitude", "latitude")
    joined = assign_polygons(points, _layer(spark, landing), x="longitude", y="latitude")
    return joined.select("propertyCode", "snapshot", "feature_id", "neighborhood")


def missing_name(c: Column) -> Column:
    """A site neighbourhood that needs filling: NULL, blank, or the texts 'None'/'nan'."""
    return c.isNull() | (F.trim(c) == "") | c.isin("None", "nan")


def fill_missing_neighborhood(spark: SparkSession, landing: str) -> DataFrame:
    """Fills only missing neighbourhood names from coordinates; others stay as the site wrote them."""
    rows = _listing_points(spark, landing).select("propertyCode", "snapshot", "neighborhood", "longitude", "latitude")
    need = missing_name(F.col("neighborhood"))
    joined = assign_polygons(
        rows, _layer(spark, landing), x="longitude", y="latitude",
        id_out=None, name_out="__polygon_name", where=need,
    )
    return joined.select(
        "propertyCode",
        "snapshot",
        F.when(need, F.col("__polygon_name")).otherwise(F.col("neighborhood")).alias("neighborhood"),
        need.alias("filled"),
    )


def point_polygon_distance(spark: SparkSession, landing: str) -> DataFrame:
    """Distance in degrees from each listing point to the nearest neighbourhood polygon."""
    points = _listing_points(spark, landing).select("propertyCode", "snapshot", "longitude", "latitude")
    joined = assign_polygons(points, _layer(spark, landing), x="longitude", y="latitude",
                             id_out=None, name_out=None, distance_out="distance")
    return joined.select("propertyCode", "snapshot", "distance")


def polygon_assignment_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Per polygon: rows inside it and rows assigned to it as nearest; plus rows without coordinates."""
    layer = _layer(spark, landing)
    points = _listing_points(spark, landing).select("longitude", "latitude")
    joined = assign_polygons(points, layer, x="longitude", y="latitude", distance_out="distance")
    per_polygon = joined.groupBy("feature_id").agg(
        F.count_if(F.col("distance") == 0).alias("inside"),
        F.count_if(F.col("distance") > 0).alias("nearest"),
        F.count_if(F.col("feature_id").isNull()).alias("no_coordinates"),
    )
    polygons = layer.select(F.col("id").alias("feature_id"), F.col("name").alias("neighborhood"))
    assigned = polygons.join(per_polygon, "feature_id", "left").select(
        "feature_id",
        "neighborhood",
        F.coalesce("inside", F.lit(0)).cast("bigint").alias("inside"),
        F.coalesce("nearest", F.lit(0)).cast("bigint").alias("nearest"),
        F.lit(0).cast("bigint").alias("no_coordinates"),
    )
    nulls = per_polygon.agg(
        F.coalesce(F.sum(F.when(F.col("feature_id").isNull(), F.col("no_coordinates"))), F.lit(0)).alias("no_coordinates")
    ).select(
        F.lit(None).cast(polygons.schema["feature_id"].dataType).alias("feature_id"),
        F.lit(None).cast("string").alias("neighborhood"),
        F.lit(0).cast("bigint").alias("inside"),
        F.lit(0).cast("bigint").alias("nearest"),
        F.col("no_coordinates").cast("bigint"),
    )
    return assigned.unionByName(nulls)


# -------------------------------------------------------------- name matching

def normal_form(c: Column) -> Column:
    """Lower case, accents removed, hyphens and apostrophes as spaces, spaces collapsed and trimmed."""
    plain = F.regexp_replace(F.translate(c, ACCENTED, UNACCENTED), r"\p{M}+", "")
    spaced = F.regexp_replace(F.lower(plain), r"[-'’]", " ")
    return F.trim(F.regexp_replace(spaced, r"\s+", " "))


def source_names(spark: SparkSession, landing: str, listings: DataFrame | None = None) -> DataFrame:
    """Distinct ``(source, source_name)`` of income, incidents and listings (those of the landing folder by default)."""
    docs = rename_columns(P.read(spark, landing, P.INCOME), P.INCOME_NAME_ALIASES)
    income = docs.select(F.lit("income").alias("source"), F.col("neigh_name").alias("source_name"))
    rows, _ = FMT.incident_rows(P.read(spark, landing, P.INCIDENT_LINES))
    incidents = rows.select(F.lit("incidents").alias("source"), F.col("Nom_barri").alias("source_name"))
    listings = (listings or _listing_points(spark, landing)).select(
        F.lit("listings").alias("source"), F.col("neighborhood").alias("source_name"))
    names = reduce(DataFrame.unionByName, [income, incidents, listings])
    return names.where(F.col("source_name").isNotNull()).dropDuplicates()


def lookup_names(lookups: DataFrame) -> DataFrame:
    """``form, _id`` of every normalised name in the lookup records."""
    forms = [
        lookups.select(F.col(key).alias("form"), "_id").where(F.col("form").isNotNull())
        for key in ("neighborhood_name", "ne_n")
        if key in lookups.columns
    ]
    return reduce(DataFrame.unionByName, forms).dropDuplicates()


def canonical_names(lookups: DataFrame) -> DataFrame:
    """``_id, canonical``: one canonical name per lookup id."""
    present = [c for c in ("neighborhood_reconciled", "ne_re") if c in lookups.columns]
    names = lookups.groupBy("_id").agg(*[F.max(c).alias(c) for c in present])
    return names.select("_id", F.coalesce(*present).alias("canonical"))


def reconcile_frame(names: DataFrame, lookups: DataFrame) -> DataFrame:
    """Matches names to lookup ids by normal form; unmatched names are kept and flagged."""
    keyed = names.withColumn("form", normal_form(F.col("source_name")))
    matched = keyed.join(lookup_names(lookups), "form", "left").groupBy("source", "source_name").agg(F.min("_id").alias("_id"))
    return matched.join(canonical_names(lookups), "_id", "left").select(
        "source", "source_name", "_id", "canonical", F.col("_id").isNotNull().alias("matched")
    )


def reconcile_names(spark: SparkSession, landing: str) -> DataFrame:
    """Each source's neighbourhood spellings translated to canonical names through the lookup ids."""
    lookups = FMT.lookup_rows(P.read(spark, landing, P.LOOKUPS))
    return reconcile_frame(source_names(spark, landing), lookups)


def without_article(form: Column) -> Column:
    """A normalised name without its leading article, if more words follow."""
    return F.regexp_replace(form, f"^({'|'.join(P.ARTICLES)}) (?=.)", "")


def fuzzy_reconcile_frame(names: DataFrame, lookups: DataFrame, most_edits: int = 2) -> DataFrame:
    """The names that ``reconcile_frame`` leaves unmatched, with the lookup name that needs the fewest edits.

    ``edits`` counts inserted, deleted and replaced characters between both
    names in normal form without article. Names further than ``most_edits`` from
    every lookup name, and names of which nothing is left, get NULLs. On a tie
    the smallest ``_id`` wins.
    """
    unmatched = reconcile_frame(names, lookups).where(~F.col("matched")).select("source", "source_name")
    keyed = unmatched.withColumn("form", without_article(normal_form(F.col("source_name"))))
    known = lookup_names(lookups).select(without_article(normal_form(F.col("form"))).alias("known"), "_id")
    near = similar_texts(keyed.select("form"), known.select("known"), "form", "known", most_edits)
    best = near.join(known, "known").groupBy("form").agg(F.min(F.struct("edits", "_id")).alias("best"))
    found = keyed.join(best, "form", "left").select("source", "source_name", F.col("best._id").alias("_id"), F.col("best.edits").alias("edits"))
    return found.join(canonical_names(lookups), "_id", "left").select("source", "source_name", "_id", "canonical", "edits")


def fuzzy_reconcile_names(spark: SparkSession, landing: str, listings: DataFrame | None = None) -> DataFrame:
    """Canonical names for the neighbourhood names that exact reconciliation leaves unmatched."""
    return fuzzy_reconcile_frame(source_names(spark, landing, listings), FMT.lookup_rows(P.read(spark, landing, P.LOOKUPS)))


def adjacency_frame(boundaries: DataFrame) -> DataFrame:
    """Neighbourhoods that share a border, lower id first, with its length in the layer's metres."""
    kind, value = P.NEIGHBOURHOOD_TYPE
    features = FMT.scan_polygons_frame(boundaries.where(F.col(kind) == value)).dropDuplicates(["feature_id"])
    names = features.select("feature_id", "NOM")
    borders = shared_borders(features, "feature_id", "polygons")
    first, second = (names.toDF(key, name) for key, name in (("feature_id", "neighborhood"), ("neighbor_id", "neighbor")))
    return borders.toDF("feature_id", "neighbor_id", "border_m").join(first, "feature_id").join(second, "neighbor_id").select(
        "feature_id", "neighbor_id", "neighborhood", "neighbor", "border_m")


def neighborhood_adjacency(spark: SparkSession, landing: str) -> DataFrame:
    """Which neighbourhoods border each other, and for how many metres."""
    return adjacency_frame(P.read(spark, landing, P.BOUNDARIES))


def neighborhood_mismatch_report(spark: SparkSession, landing: str) -> DataFrame:
    """Per listing row the site's neighbourhood beside the one its coordinates give, and whether they differ.

    The site's name is first reconciled to its canonical form; a name that matches
    no lookup record, or a row without coordinates, is undecided (NULL), not wrong.
    The share of wrong names over the decided rows is stored as ``neighborhood_mismatch_share`` in the report zone.
    """
    points = _listing_points(spark, landing).select(
        "propertyCode", "snapshot", F.col("neighborhood").alias("site_neighborhood"), "longitude", "latitude")
    placed = assign_polygons(points, _layer(spark, landing), x="longitude", y="latitude",
                             id_out=None, name_out="polygon_neighborhood")
    root, name = P.zones(spark, landing), "neighborhood_mismatches"
    zone_write(mismatches(placed, FMT.lookup_rows(P.read(spark, landing, P.LOOKUPS))), root, P.REPORT_ZONE, name)
    rows = zone_read(spark, root, P.REPORT_ZONE, name)
    zone_write(wrong_share(rows), root, P.REPORT_ZONE, "neighborhood_mismatch_share")
    return rows


def wrong_share(rows: DataFrame) -> DataFrame:
    """One row: ``decided, wrong, share`` of the mismatch report; the share is NULL if no row is decided."""
    counts = rows.agg(F.count("site_wrong").alias("decided"), F.count_if("site_wrong").alias("wrong"))
    return counts.withColumn("share", F.col("wrong") / F.nullif(F.col("decided"), F.lit(0)))


def mismatches(placed: DataFrame, lookups: DataFrame) -> DataFrame:
    """Reconciles ``site_neighborhood`` and compares it with ``polygon_neighborhood``, both in normal form."""
    names = placed.select(F.lit("listings").alias("source"), F.col("site_neighborhood").alias("source_name"))
    known = reconcile_frame(names.where(F.col("source_name").isNotNull()).dropDuplicates(), lookups)
    joined = placed.join(known, placed["site_neighborhood"] == known["source_name"], "left")
    wrong = normal_form(F.col("canonical")) != normal_form(F.col("polygon_neighborhood"))
    return joined.select(
        "propertyCode", "snapshot", "site_neighborhood", "polygon_neighborhood", "canonical", wrong.alias("site_wrong"))
