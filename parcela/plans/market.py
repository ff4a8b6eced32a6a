"""Market reports over the listings: income by year, comparable listings, relisted flats and prices by area."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions.dates import snapshot_date
from parcela.functions.missing import is_missing
from parcela.operators.as_of import latest_as_of
from parcela.operators.nearby import cells_within, ground_distance, nearest_neighbours, own_cell, space_point
from parcela.operators.spatial import nearest_polygon_join
from parcela.plans import formatting as FMT
from parcela.plans import presets as P
from parcela.plans.geography import normal_form
from parcela.plans.landing import listing_lifecycle_frame

COMPARABLES = 5
# A relisted flat lies within this many metres of the earlier listing, with a centimetre's leeway.
SAME_PLACE_M = 30.0
# Values that must agree exactly, how close the sizes must be, and how many of all five must agree.
EXACT_VALUES = ["rooms", "bathrooms", "floor", "address"]
SIZE_SHARE = 0.05
LEAST_AGREEING = 4


# ------------------------------------------------------------------- incomes

def income_as_of_frame(placed: DataFrame, income: DataFrame) -> DataFrame:
    """Adds ``income_year, pop, RFD`` of the latest record not after the row's year.

    ``placed`` has ``neighborhood`` and ``year``; ``income`` has ``neigh_name,
    year, pop, RFD``. Names meet in normal form. Incomplete records don't count;
    of several for one year, the one with the highest RFD, then population, does.
    """
    complete = reduce(Column.__and__, [~is_missing(income, name) for name in ("year", "pop", "RFD")])
    records = income.where(complete).select(
        normal_form(F.col("neigh_name")).alias("place_form"), F.col("year").cast("int").alias("income_year"), "RFD", "pop"
    )
    keyed = placed.withColumn("place_form", normal_form(F.col("neighborhood")))
    return latest_as_of(keyed, records, "place_form", "year", "income_year", ["RFD", "pop"]).drop("place_form")


def income_as_of(spark: SparkSession, landing: str) -> DataFrame:
    """The latest income figures known for each dated listing row's neighbourhood in its year."""
    dated, _ = FMT.dated_listings(P.read(spark, landing, P.LISTINGS))
    points = dated.select("propertyCode", "snapshot", F.year("__date").alias("year"), "longitude", "latitude")
    layer = FMT.neighbourhood_layer(P.read(spark, landing, P.BOUNDARIES))
    placed = nearest_polygon_join(points, layer, x="longitude", y="latitude", id_out=None)
    found = income_as_of_frame(placed, FMT.income_rows(P.read(spark, landing, P.INCOME)))
    return found.select("propertyCode", "snapshot", "year", "neighborhood", "income_year", F.col("pop").cast("bigint"), "RFD")


# --------------------------------------------------------------- comparables

def latest_listings(listings: DataFrame) -> DataFrame:
    """One row per listing with its price and values in the last crawl that holds it."""
    dated = listings.withColumn("crawl", snapshot_date("snapshot")).where("crawl IS NOT NULL")
    values = ["propertyType", "rooms", "latitude", "longitude"]
    per_crawl = dated.groupBy("propertyCode", "crawl").agg(
        F.max(F.struct("loaded_at", "price"))["price"].alias("price"), *[F.max(name).alias(name) for name in values]
    )
    last = per_crawl.groupBy("propertyCode").agg(F.max_by(F.struct("price", *values), "crawl").alias("last"))
    return last.select("propertyCode", "last.*")


def has_point(latitude: Column, longitude: Column) -> Column:
    """Whether a row has a usable position; 0, 0 stands for none."""
    known = latitude.isNotNull() & longitude.isNotNull() & ~F.isnan(latitude) & ~F.isnan(longitude)
    return known & ((latitude != 0) | (longitude != 0))


def comparable_listings_frame(listings: DataFrame, count: int = COMPARABLES) -> DataFrame:
    """The nearest listings of the same type and number of rooms, for every listing with a price and a point."""
    latest = latest_listings(listings)
    usable = latest.where(
        F.col("rooms").isNotNull() & F.col("propertyType").isNotNull() & (F.col("price") > 0) & has_point(F.col("latitude"), F.col("longitude"))
    )
    near = nearest_neighbours(usable, "propertyCode", ["propertyType", "rooms"], "latitude", "longitude", count)
    prices = usable.select(F.col("propertyCode").alias("comparable_code"), F.col("price").alias("comparable_price"))
    named = near.withColumnRenamed("neighbour", "comparable_code")
    return named.join(prices, "comparable_code").select("propertyCode", "rank", "comparable_code", "distance_m", "comparable_price")


def comparable_listings(spark: SparkSession, landing: str) -> DataFrame:
    """Every listing's five nearest similar listings with their prices."""
    return comparable_listings_frame(P.read(spark, landing, P.LISTINGS))


# ----------------------------------------------------------------- relisting

def listing_profiles(listings: DataFrame) -> DataFrame:
    """One row per listing: when it was seen at what price, and its greatest known values over all dated rows."""
    dated = listings.where(snapshot_date("snapshot").isNotNull()).withColumn("address", F.trim("address"))
    names = ["propertyType", *EXACT_VALUES, "size", "latitude", "longitude"]
    known = [F.max(F.when(~is_missing(dated, name), F.col(name))).alias(name) for name in names]
    seen = listing_lifecycle_frame(listings).select("propertyCode", "first_seen", "last_seen", "first_price", "last_price")
    return dated.groupBy("propertyCode").agg(*known).join(seen, "propertyCode")


def relisted_frame(listings: DataFrame) -> DataFrame:
    """Listings that look like an earlier one which had left the market, with the best such earlier listing.

    Two listings can only agree in four of five values if three of the four
    exact ones agree. So candidates meet by equality: on a grid cell, the type
    and three such values. Listings that are alike in everything, as in a block
    of new flats, are compared once for all of them and each crawl.
    """
    profiles = listing_profiles(listings).where(has_point(F.col("latitude"), F.col("longitude")))
    point = space_point(F.col("latitude"), F.col("longitude"))
    values = ["propertyType", *EXACT_VALUES, "size", "latitude", "longitude"]
    triples = F.array(*[
        F.when(reduce(Column.__and__, [F.col(name).isNotNull() for name in names]), F.to_json(F.struct(*names)))
        for names in combinations(EXACT_VALUES, 3)
    ])
    alike = F.struct(*values)
    triples = F.explode(F.array_compact(triples)).alias("triple")

    earlier = profiles.groupBy(*values, "last_seen").agg(F.min(F.struct("propertyCode", "last_price")).alias("listing"))
    earlier = earlier.select(alike.alias("old"), "last_seen", "listing", F.col("propertyType").alias("type"), *[
        cell.alias(axis) for axis, cell in zip(point, own_cell(point, SAME_PLACE_M + 1))], triples)
    later = profiles.select(*values, "first_seen").distinct()
    later = later.select(alike.alias("new"), "first_seen", F.col("propertyType").alias("type"), *[
        cells.alias(axis) for axis, cells in zip(point, cells_within(point, SAME_PLACE_M + 1))], triples)
    for axis in point:
        later = later.withColumn(axis, F.explode(axis))

    pairs = later.join(earlier, ["type", "triple", *point]).where(F.col("last_seen") < F.col("first_seen"))
    agree = [F.col(f"old.{name}") == F.col(f"new.{name}") for name in EXACT_VALUES]
    sizes = F.col("old.size"), F.col("new.size")
    agree.append(F.abs(sizes[0] - sizes[1]) <= SIZE_SHARE * F.greatest(*sizes))
    agreeing = sum((F.coalesce(same, F.lit(False)).cast("int") for same in agree), F.lit(0))
    apart = ground_distance(*[F.col(f"{side}.{name}") for side in ("old", "new") for name in ("latitude", "longitude")])
    pairs = pairs.withColumn("agreeing", agreeing).where((F.col("agreeing") >= LEAST_AGREEING) & (apart <= SAME_PLACE_M))
    best = F.struct((-F.col("agreeing")).alias("fewer"), (-F.unix_date("last_seen")).alias("sooner"), F.col("listing.propertyCode").alias("code"),
                    F.col("listing.last_price").alias("price"), "last_seen")
    chosen = pairs.groupBy("new", F.col("first_seen").alias("since")).agg(F.min(best).alias("best"))
    own = profiles.withColumn("own", alike)
    found = own.join(chosen, own["own"].eqNullSafe(chosen["new"]) & (own["first_seen"] == chosen["since"]))
    return found.select(
        "propertyCode",
        F.col("best.code").alias("previous_code"),
        (-F.col("best.fewer")).cast("int").alias("agreeing"),
        F.date_diff("first_seen", "best.last_seen").alias("days_off_market"),
        (F.col("first_price") - F.col("best.price")).alias("price_change"),
    )


# ---------------------------------------------------------------- price cube

def price_cube_frame(listings: DataFrame) -> DataFrame:
    """Listings and median price for every combination of district, year and type, and all subtotals.

    ``listings`` has ``district_code, year, propertyType, propertyCode, price``.
    Prices are counted per combination first; the medians of all subtotals are
    then taken over distinct prices with their counts, not over rows.
    """
    sides = ["district_code", "year", "propertyType"]
    taken = F.grouping_id(*sides).alias("taken")
    counts = listings.groupBy(*sides, "price").agg(F.count("*").alias("rows"))
    medians = counts.cube(*sides).agg(F.percentile("price", 0.5, F.col("rows")).alias("median_price"), taken)
    codes = listings.select(*sides, "propertyCode").distinct().cube(*sides).agg(F.count_distinct("propertyCode").alias("listings"), taken)
    names = [*sides, "taken"]
    same = reduce(Column.__and__, [medians[name].eqNullSafe(codes[name]) for name in names])
    # The first of the three columns has the highest bit.
    return codes.join(medians, same).select(
        (codes["taken"] >= 4).alias("all_districts"), *[codes[name] for name in sides], "listings", "median_price"
    )


def price_cube(spark: SparkSession, landing: str) -> DataFrame:
    """Listings and median prices by district, year and property type, with every subtotal."""
    boundaries = P.read(spark, landing, P.BOUNDARIES)
    listings = FMT.format_listings_frame(P.read(spark, landing, P.LISTINGS), boundaries, id_out="feature_id")
    kind, value = P.NEIGHBOURHOOD_TYPE
    districts = boundaries.where(F.col(kind) == value).select("feature_id", "district_code").distinct()
    return price_cube_frame(listings.join(districts, "feature_id", "left"))
