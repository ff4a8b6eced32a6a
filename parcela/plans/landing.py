"""Jobs over the landing tables: parsing, cleaning, profiling and conversions.

Each public function takes ``(spark, landing)`` where ``landing`` is the folder
holding the landing tables, and returns a lazy DataFrame over the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.functions.casts import cast_all_except as cast_columns
from parcela.functions.casts import lenient_int as lenient
from parcela.functions.dates import date_parts as add_date_parts
from parcela.functions.dates import shift_period as shift
from parcela.functions.dates import snapshot_columns as add_snapshot_columns
from parcela.functions.dates import snapshot_date
from parcela.functions.missing import missing_flags
from parcela.operators import clean as C
from parcela.operators import reshape as R
from parcela.plans import formatting as FMT
from parcela.plans import presets as P

VALUE_COUNT_COLUMNS = ["municipality", "propertyType", "status", "floor", "distance", "numPhotos", "topNewDevelopment"]
TOP_VALUE_COLUMNS = ["distance", "numPhotos"]
APPROX_TOP_COLUMNS = ["numPhotos", "distance"]
TOP_K = 20
# Shares for the one-pass frequent-value report: values above the first must
# appear, values below the second must not.
FREQUENT_SHARE = 0.01
RARE_SHARE = 0.005


def _listings(spark: SparkSession, landing: str) -> DataFrame:
    return P.read(spark, landing, P.LISTINGS)


def _formatted_listings(spark: SparkSession, landing: str) -> DataFrame:
    return FMT.format_listings_frame(_listings(spark, landing), P.read(spark, landing, P.BOUNDARIES))


# ------------------------------------------------------------------ cleaning

def stringify_columns(spark: SparkSession, landing: str) -> DataFrame:
    return C.stringify_columns(_listings(spark, landing), enabled=True)


def dedup_rows(spark: SparkSession, landing: str) -> DataFrame:
    return C.dedup_rows(_listings(spark, landing))


def missing_profile(spark: SparkSession, landing: str) -> DataFrame:
    return C.missing_profile(_listings(spark, landing))


def drop_sparse_columns(spark: SparkSession, landing: str) -> DataFrame:
    return C.drop_sparse_columns(FMT.lookup_rows(P.read(spark, landing, P.LOOKUPS)), 0.8)


def duplicate_key_check(spark: SparkSession, landing: str) -> DataFrame:
    return C.duplicate_key_check(_listings(spark, landing), P.LISTING_KEY)


def dedup_by_key(spark: SparkSession, landing: str) -> DataFrame:
    return C.dedup_by_key(_listings(spark, landing), P.LISTING_KEY)


def impute_mean(spark: SparkSession, landing: str) -> DataFrame:
    rows = _listings(spark, landing).select("propertyCode", "snapshot", "floor")
    return C.impute_mean(rows, "floor")


def recode_values(spark: SparkSession, landing: str) -> DataFrame:
    rows = _listings(spark, landing).select("propertyCode", "snapshot", "status", "hasLift")
    return C.recode_values(rows, {"status": P.STATUS_CODES, "hasLift": P.LIFT_CODES})


def clean_table(spark: SparkSession, landing: str) -> DataFrame:
    rows, _ = FMT.incident_rows(P.read(spark, landing, P.INCIDENT_LINES))
    return C.clean_table(rows)


def missing_flag(spark: SparkSession, landing: str) -> DataFrame:
    return missing_flags(
        _listings(spark, landing),
        ["floor", "status", "latitude", "hasLift", "detailedType"],
        keep=["propertyCode", "snapshot"],
    )


# ----------------------------------------------------------------- profiling

def global_mean(spark: SparkSession, landing: str) -> DataFrame:
    rows = _listings(spark, landing)
    floor = lenient(rows, "floor")
    return rows.agg(F.avg(floor).alias("avg_floor"), F.count(floor).alias("counted"))


def table_shape(spark: SparkSession, landing: str) -> DataFrame:
    shapes = []
    for name in P.LANDING_TABLES:
        df = P.read(spark, landing, name)
        shapes.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns")
            )
        )
    return reduce(DataFrame.unionByName, shapes)


def _as_text(df: DataFrame, name: str):
    return df[name].cast("string")


def value_counts_frame(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, value, count`` for several columns in one pass (one row per column value)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), _as_text(df, c).alias("value")) for c in columns])
    return df.select(F.inline(pairs)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def value_counts(spark: SparkSession, landing: str) -> DataFrame:
    return value_counts_frame(_listings(spark, landing), VALUE_COUNT_COLUMNS)


def top_values(spark: SparkSession, landing: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most and least frequent values per column.

    Each list is an ordered ``limit`` (a per-partition top-k merged once), so
    no task ever holds all distinct values of a column.
    """
    counts = value_counts_frame(_listings(spark, landing), TOP_VALUE_COLUMNS)
    parts = []
    for column in TOP_VALUE_COLUMNS:
        for order, count_order in (("most", F.col("count").desc()), ("least", F.col("count").asc())):
            key = [count_order, F.col("value").asc_nulls_first()]
            top = counts.where(F.col("column") == column).orderBy(*key).limit(k)
            ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*key)).cast("int"))
            parts.append(ranked.select("column", F.lit(order).alias("order"), "rank", "value", "count"))
    return reduce(DataFrame.unionByName, parts)


def approx_top_values(spark: SparkSession, landing: str) -> DataFrame:
    """Frequent values in one sketching pass, then exact counts for the few candidates.

    ``freqItems`` (a mergeable frequent-items summary) returns every value above
    the support share plus some false positives, at most about 1/support per
    column. The candidates are counted exactly with a semi-join against that
    bounded list, and values under the rare share are dropped.
    """
    rows = _listings(spark, landing)
    text = rows.select(*[_as_text(rows, c).alias(c) for c in APPROX_TOP_COLUMNS])
    candidates = [  # each over its column's own values, so that NULLs don't lower a value's share
        text.where(F.col(c).isNotNull()).stat.freqItems([c], support=FREQUENT_SHARE * 0.5)
        .select(F.lit(c).alias("column"), F.explode(f"{c}_freqItems").alias("value"))
        for c in APPROX_TOP_COLUMNS
    ]
    cand = reduce(DataFrame.unionByName, candidates)
    pairs = text.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in APPROX_TOP_COLUMNS
    ]))).where(F.col("value").isNotNull())
    totals = pairs.groupBy("column").agg(F.count(F.lit(1)).alias("__n"))
    counted = (
        pairs.join(F.broadcast(cand), ["column", "value"], "left_semi")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).cast("double").alias("count"))
    )
    return (
        counted.join(F.broadcast(totals), "column")
        .where(F.col("count") >= F.col("__n") * F.lit(RARE_SHARE))
        .select("column", "value", "count")
    )


def approx_distinct_listings(spark: SparkSession, landing: str) -> DataFrame:
    """HyperLogLog++ distinct listing counts per neighbourhood and year (about 1% error)."""
    return (
        _formatted_listings(spark, landing)
        .groupBy("neighborhood", "year")
        .agg(F.approx_count_distinct("propertyCode", rsd=0.01).cast("double").alias("distinct_listings"))
    )


# ---------------------------------------------------------------- reshaping

def explode_records(spark: SparkSession, landing: str) -> DataFrame:
    return FMT.income_rows(P.read(spark, landing, P.INCOME))


def flatten_structs(spark: SparkSession, landing: str) -> DataFrame:
    return R.flatten_structs(_listings(spark, landing), P.LISTING_STRUCTS)


def rename_columns(spark: SparkSession, landing: str) -> DataFrame:
    from parcela.sources.csv_lines import header_fields

    return header_fields(P.read(spark, landing, P.INCIDENT_LINES), {**P.INCIDENT_HEADER_ALIASES, **P.INCOME_NAME_ALIASES})


def select_columns(spark: SparkSession, landing: str) -> DataFrame:
    return R.select_columns(explode_records(spark, landing), keep=["neigh_name", "year", "pop", "RFD"], drop=["district_id"])


def select_existing(spark: SparkSession, landing: str) -> DataFrame:
    return R.select_existing(_listings(spark, landing), P.MODEL_COLUMNS)


def filter_years(spark: SparkSession, landing: str) -> DataFrame:
    return R.filter_years(_formatted_listings(spark, landing), "year", P.FEATURE_YEARS)


def filter_equals(spark: SparkSession, landing: str) -> DataFrame:
    return R.filter_equals(_formatted_listings(spark, landing), "municipality", P.CITY)


def drop_missing_rows(spark: SparkSession, landing: str) -> DataFrame:
    return R.drop_missing_rows(_formatted_listings(spark, landing), ["hasLift", "status"])


def snapshot_columns(spark: SparkSession, landing: str) -> DataFrame:
    return add_snapshot_columns(_listings(spark, landing)).select("propertyCode", "snapshot", "name", "date")


def date_parts(spark: SparkSession, landing: str) -> DataFrame:
    dated = add_snapshot_columns(_listings(spark, landing))
    return add_date_parts(dated).select("propertyCode", "snapshot", "month", "year")


def shift_period(spark: SparkSession, landing: str) -> DataFrame:
    return shift(explode_records(spark, landing), "year", P.INCOME_YEAR_SHIFT)


def lenient_int(spark: SparkSession, landing: str) -> DataFrame:
    rows = _listings(spark, landing)
    return rows.select(
        "propertyCode", "snapshot", *[lenient(rows, c).alias(c) for c in ["floor", "distance", "price", "hasLift"]]
    )


def cast_all_except(spark: SparkSession, landing: str) -> DataFrame:
    rows = R.select_existing(_listings(spark, landing), P.MODEL_COLUMNS)
    cast = cast_columns(rows, P.TEXT_FEATURES)
    return cast.select(*[c for c in P.MODEL_COLUMNS if c in cast.columns])


# ------------------------------------------------------------------ sources

def scan_csv_drift(spark: SparkSession, landing: str) -> DataFrame:
    rows, _ = FMT.incident_rows(P.read(spark, landing, P.INCIDENT_LINES))
    return rows


def scan_json_records(spark: SparkSession, landing: str) -> DataFrame:
    return FMT.lookup_rows(P.read(spark, landing, P.LOOKUPS))


def scan_skip_corrupt(spark: SparkSession, landing: str) -> DataFrame:
    return FMT.load_report(_listings(spark, landing), P.read(spark, landing, P.INCIDENT_LINES))


def scan_polygons(spark: SparkSession, landing: str) -> DataFrame:
    return FMT.scan_polygons_frame(P.read(spark, landing, P.BOUNDARIES))


def reproject_coordinates(spark: SparkSession, landing: str) -> DataFrame:
    return FMT.vertices_lonlat(P.read(spark, landing, P.BOUNDARIES), P.BOUNDARY_CRS)


def rows_to_json_frame(df: DataFrame) -> DataFrame:
    """Each row as a JSON document without NULL members, and the document parsed back."""
    schema: T.StructType = df.schema
    docs = df.select(F.to_json(F.struct(*df.columns)).alias("doc"))
    parsed = docs.select("doc", F.from_json("doc", schema).alias("__row"))
    return parsed.select("doc", *[F.col(f"__row.{c}").alias(c) for c in df.columns])


def rows_to_json(spark: SparkSession, landing: str) -> DataFrame:
    return rows_to_json_frame(P.read(spark, landing, P.INCOME))


def sum_by_keys(spark: SparkSession, landing: str) -> DataFrame:
    rows, _ = FMT.incident_rows(P.read(spark, landing, P.INCIDENT_LINES))
    return FMT.sum_incidents(rows)


def listing_lifecycle_frame(listings: DataFrame) -> DataFrame:
    """When each listing was on the market over the crawls, and how its price moved.

    A crawl's price is that of the row loaded last, on a tie the highest. Rows
    are first reduced to one per listing and crawl, so what is gathered for a
    listing is bounded by the number of crawls, however often its rows repeat.
    """
    dated = listings.select("propertyCode", snapshot_date("snapshot").alias("crawl"), "loaded_at", "price")
    prices = (
        dated.where(F.col("crawl").isNotNull())
        .groupBy("propertyCode", "crawl")
        .agg(F.max(F.struct("loaded_at", "price"))["price"].alias("price"))
    )
    latest = prices.agg(F.max("crawl")).scalar()
    history = prices.groupBy("propertyCode").agg(F.array_sort(F.collect_list(F.struct("crawl", "price"))).alias("seen"))

    def moves(lower: bool) -> Column:
        def moved(now: Column, i: Column) -> Column:
            before = F.get(F.col("seen"), i - 1)["price"]
            return F.coalesce(now["price"] < before if lower else now["price"] > before, F.lit(False))

        return F.size(F.filter("seen", moved)).cast("bigint")

    first, last = F.get("seen", F.lit(0)), F.element_at("seen", -1)
    return history.select(
        "propertyCode",
        first["crawl"].alias("first_seen"),
        last["crawl"].alias("last_seen"),
        F.size("seen").cast("bigint").alias("crawls"),
        first["price"].alias("first_price"),
        last["price"].alias("last_price"),
        moves(lower=True).alias("price_cuts"),
        moves(lower=False).alias("price_rises"),
        (last["crawl"] == latest).alias("on_market"),
    )


def listing_lifecycle(spark: SparkSession, landing: str) -> DataFrame:
    return listing_lifecycle_frame(_listings(spark, landing))
