"""The format stage: landing tables to the formatted zone.

Four jobs, one per source, each a single lazy plan ending in a file write:

* listings: dated snapshot rows only, folder name and year, flattened
  structs, cleaned, neighbourhood replaced by the polygon containing (else
  nearest to) the listing's coordinates;
* income: one row per neighbourhood document and yearly record, years shifted;
* incidents: CSV lines parsed by each file's header, cleaned, summed per
  code, description, neighbourhood and year;
* lookups: JSON records merged by key, cleaned, one row per place id.

Rows that cannot be loaded (undated folders, malformed CSV lines) are written
to a report collection next to the tables instead of being dropped silently.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions.dates import snapshot_date
from parcela.functions.geo import parse_geometry, reproject_polygons, utm_zone
from parcela.operators.clean import clean_table, dedup_by_key, dedup_rows, sparse_columns
from parcela.operators.reshape import (
    explode_records,
    filter_equals,
    flatten_structs,
    rename_columns,
    select_columns,
)
from parcela.operators.spatial import nearest_polygon_join, polygon_layer
from parcela.plans import presets as P
from parcela.sources.csv_lines import parse_csv_lines
from parcela.sources.json_records import parse_json_records
from parcela.sources.landing_files import read_csv_lines, read_json_arrays, read_snapshot_rows
from parcela.sources.zones import zone_read, zone_write

FORMATTED_ZONE = "formatted"
REPORT_COLLECTION = "load_report"
REPORT_SCHEMA = "source string, entry string, line_no bigint, reason string, rows bigint"

# Coordinate systems whose coordinates already are longitude and latitude.
LONLAT_CRS = ("urn:ogc:def:crs:OGC:1.3:CRS84", "urn:ogc:def:crs:EPSG::4326", "EPSG:4326")


# ---------------------------------------------------------------- boundaries

def scan_polygons_frame(boundaries: DataFrame) -> DataFrame:
    """Boundary features with their geometry parsed into parts, rings and vertices."""
    return boundaries.select(
        "feature_id",
        "TIPUS_UA",
        "NOM",
        "district_code",
        "crs",
        parse_geometry(F.col("geometry_type"), F.col("coordinates")).alias("polygons"),
    )


def to_lonlat(polygons: DataFrame) -> DataFrame:
    """Polygons converted to longitude/latitude degrees; an unsupported ``crs`` raises."""
    staged = polygons.withColumn("__zone", utm_zone(F.col("crs")))
    zone = F.col("__zone")
    lonlat = F.col("crs").isin(*LONLAT_CRS)
    converted = (
        F.when(lonlat, F.col("polygons"))
        .when(zone.isNotNull(), reproject_polygons(F.col("polygons"), zone))
        .otherwise(F.raise_error(F.concat(F.lit("unsupported coordinate system: "), F.col("crs"))))
    )
    return staged.withColumn("polygons", converted).drop("__zone")


def neighbourhood_polygons(boundaries: DataFrame) -> DataFrame:
    """Distinct neighbourhood features in degrees."""
    kind, value = P.NEIGHBOURHOOD_TYPE
    features = filter_equals(dedup_rows(boundaries), kind, value)
    return to_lonlat(scan_polygons_frame(features))


def neighbourhood_layer(boundaries: DataFrame) -> DataFrame:
    """The polygon layer used to assign listings to neighbourhoods."""
    return polygon_layer(neighbourhood_polygons(boundaries), "feature_id", "NOM", "polygons")


def require_crs(features: DataFrame, crs: str) -> DataFrame:
    """The features; one in any other coordinate system than ``crs``, or in an unknown one, raises."""
    message = F.concat(F.lit(f"coordinates must be in {crs}, not in "), F.coalesce("crs", F.lit("an unknown system")))
    return features.withColumn("crs", F.when(F.col("crs") == crs, F.col("crs")).otherwise(F.raise_error(message)))


def vertices_lonlat(boundaries: DataFrame, crs: str | None = None) -> DataFrame:
    """One row per vertex of each distinct feature, converted to degrees; with ``crs`` no other system is accepted."""
    features = dedup_rows(boundaries)
    polys = to_lonlat(scan_polygons_frame(require_crs(features, crs) if crs else features))
    parts = polys.select("feature_id", F.posexplode("polygons").alias("part", "rings"))
    rings = parts.select("feature_id", "part", F.posexplode("rings").alias("ring", "vertices"))
    verts = rings.select("feature_id", "part", "ring", F.posexplode("vertices").alias("vertex", "v"))
    return verts.select(
        "feature_id",
        F.col("part").cast("int"),
        F.col("ring").cast("int"),
        F.col("vertex").cast("int"),
        F.col("v.x").alias("lon"),
        F.col("v.y").alias("lat"),
    )


# ------------------------------------------------------------------ listings

def dated_listings(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits listing rows into dated rows (with ``__date``) and a report of undated folders."""
    dated = listings.withColumn("__date", snapshot_date("snapshot"))
    undated = (
        dated.where(F.col("__date").isNull())
        .groupBy(F.col("snapshot").alias("entry"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit("listings").alias("source"),
            "entry",
            F.lit(None).cast("bigint").alias("line_no"),
            F.lit("undated_folder").alias("reason"),
            "rows",
        )
    )
    return dated.where(F.col("__date").isNotNull()), undated


def listing_frame(listings: DataFrame) -> DataFrame:
    """Dated rows with ``snapshot`` as ``name``, structs flattened and ``year`` last."""
    dated, _ = dated_listings(listings)
    renamed = dated.select(
        *[F.col(c).alias("name") if c == "snapshot" else F.col(c) for c in listings.columns],
        "__date",
    )
    flat = flatten_structs(renamed, P.LISTING_STRUCTS)
    cols = [c for c in flat.columns if c != "__date"]
    return flat.select(*cols, F.year("__date").alias("year"))


def format_listings_frame(
    listings: DataFrame,
    boundaries: DataFrame,
    drop_sparse: bool = True,
    where: Column | None = None,
    id_out: str | None = None,
) -> DataFrame:
    """The formatted listings table as a lazy plan (one data-dependent profile job).

    Cleaning follows ``clean_table``: exact duplicates collapse, then columns
    whose missing share over the distinct rows is above 0.8 go. ``where`` keeps
    only some rows; it is applied before deduplication (a row filter commutes
    with it), so the shuffle carries only wanted rows, while the sparse-column
    decision still sees every row. It must not use ``neighborhood``, which is
    replaced afterwards. ``id_out`` names a column for the polygon's id.
    """
    rows = listing_frame(listings)
    drop = sparse_columns(rows, 0.8, distinct=True) if drop_sparse else []
    if where is not None:
        rows = rows.where(where)
    cleaned = dedup_rows(rows).drop(*drop)
    if "_id" in cleaned.columns:
        cleaned = dedup_by_key(cleaned, ["_id"])
    return nearest_polygon_join(
        cleaned, neighbourhood_layer(boundaries), x="longitude", y="latitude",
        id_out=id_out, name_out="neighborhood",
    )


# -------------------------------------------------------------------- income

def income_rows(income: DataFrame) -> DataFrame:
    """Income documents exploded to one row per yearly record, names canonical, no shift."""
    docs = rename_columns(income, P.INCOME_NAME_ALIASES)
    parents = [c for c in docs.columns if c != "info"]
    return explode_records(docs, "info", parents)


def format_income_frame(income: DataFrame, shift: int = P.INCOME_YEAR_SHIFT) -> DataFrame:
    rows = income_rows(income).drop("file_name")
    rows = rows.withColumn("year", (F.col("year") + F.lit(shift)).cast(rows.schema["year"].dataType))
    cleaned = clean_table(rows, threshold=0.8)
    return select_columns(cleaned, keep=["neigh_name", "year", "pop", "RFD"])


# ----------------------------------------------------------------- incidents

def incident_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed incident rows by each file's header, and the report of malformed lines."""
    rows, rejected = parse_csv_lines(lines, P.INCIDENT_COLUMNS, P.INCIDENT_HEADER_ALIASES)
    report = rejected.select(
        F.lit("incidents").alias("source"),
        F.col("file_name").alias("entry"),
        F.col("line_no").cast("bigint"),
        F.lit("field_count").alias("reason"),
        F.lit(1).cast("bigint").alias("rows"),
    )
    return rows, report


def sum_incidents(rows: DataFrame) -> DataFrame:
    """Counts summed per code, description, neighbourhood and year."""
    return rows.groupBy(*P.INCIDENT_KEYS).agg(F.sum("Numero_incidents_GUB").alias("Numero_incidents_GUB"))


def format_incidents_frame(lines: DataFrame) -> DataFrame:
    rows, _ = incident_rows(lines)
    cleaned = clean_table(rows, threshold=0.8)
    kept = select_columns(cleaned, keep=[*P.INCIDENT_KEYS, "Numero_incidents_GUB"])
    return sum_incidents(kept)


# ------------------------------------------------------------------- lookups

def lookup_rows(lookups: DataFrame, keep_file: bool = True) -> DataFrame:
    """Lookup records parsed into one column per key, merged across files."""
    parsed = parse_json_records(lookups, "record", keep=["file_name"], preferred=P.LOOKUP_KEYS)
    return parsed if keep_file else parsed.drop("file_name")


def format_lookups_frame(lookups: DataFrame) -> DataFrame:
    return clean_table(lookup_rows(lookups, keep_file=False), key="_id", threshold=0.8)


# --------------------------------------------------------------- zone writes

def load_report(listings: DataFrame, lines: DataFrame) -> DataFrame:
    """Undated snapshot folders and malformed incident lines, as one report."""
    _, undated = dated_listings(listings)
    _, malformed = incident_rows(lines)
    return undated.unionByName(malformed)


def _store(spark: SparkSession, df: DataFrame, root: str, collection: str) -> DataFrame:
    zone_write(df, root, FORMATTED_ZONE, collection, mode="overwrite")
    return zone_read(spark, root, FORMATTED_ZONE, collection, drop_id=False)


def _write_report(spark: SparkSession, report: DataFrame, root: str, name: str) -> None:
    zone_write(report, root, FORMATTED_ZONE, f"{REPORT_COLLECTION}/{name}", mode="overwrite")


def store_listings(spark: SparkSession, listings: DataFrame, boundaries: DataFrame, root: str) -> DataFrame:
    """Formats listing rows, writes them and the report of undated folders, and reads the table back."""
    _write_report(spark, dated_listings(listings)[1], root, "listings")
    return _store(spark, format_listings_frame(listings, boundaries), root, "listings")


def store_incidents(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Formats incident lines, writes the totals and the report of malformed lines, and reads the totals back."""
    _write_report(spark, incident_rows(lines)[1], root, "incidents")
    return _store(spark, format_incidents_frame(lines), root, "incidents")


def run_format_listings(spark: SparkSession, landing: str, root: str) -> DataFrame:
    return store_listings(spark, P.read(spark, landing, P.LISTINGS), P.read(spark, landing, P.BOUNDARIES), root)


def run_format_income(spark: SparkSession, landing: str, root: str) -> DataFrame:
    return _store(spark, format_income_frame(P.read(spark, landing, P.INCOME)), root, "income")


def run_format_incidents(spark: SparkSession, landing: str, root: str) -> DataFrame:
    return store_incidents(spark, P.read(spark, landing, P.INCIDENT_LINES), root)


def run_format_lookups(spark: SparkSession, landing: str, root: str) -> DataFrame:
    return _store(spark, format_lookups_frame(P.read(spark, landing, P.LOOKUPS)), root, "lookups")


def format_landing_files(spark: SparkSession, folder: str, boundaries: DataFrame, root: str) -> DataFrame:
    """Formats a landing folder of files and accounts for every record found there.

    ``folder`` holds ``listings`` (Parquet files in dated folders), ``income``
    and ``lookups`` (files of one JSON array each) and ``incidents`` (CSV
    files). Returns ``table, records_read, rejected, rows_written``. Rejected
    are listings of undated folders, JSON records that are no objects, and
    lines that do not fit their file's header or have none. Unreadable Parquet
    files are reported next to the tables and the rest is loaded.
    """
    listings, unreadable = read_snapshot_rows(spark, f"{folder}/listings")
    _write_report(spark, unreadable, root, "unreadable_files")
    income = read_json_arrays(spark, f"{folder}/income").withColumn("doc", F.from_json("record", P.INCOME_SCHEMA))
    lookups = read_json_arrays(spark, f"{folder}/lookups")
    lines = read_csv_lines(spark, f"{folder}/incidents", {name for name, _ in P.INCIDENT_COLUMNS} | set(P.INCIDENT_HEADER_ALIASES))
    is_object = F.ltrim("record").startswith("{")

    written = {
        "listings": store_listings(spark, listings, boundaries, root),
        "income": _store(spark, format_income_frame(income.where(is_object).select("doc.*")), root, "income"),
        "incidents": store_incidents(spark, lines, root),
        "lookups": _store(spark, format_lookups_frame(lookups.where(is_object)), root, "lookups"),
    }
    undated, malformed = (
        zone_read(spark, root, FORMATTED_ZONE, f"{REPORT_COLLECTION}/{name}").agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        for name in ("listings", "incidents")
    )
    bad_income, bad_lookups = (table.where(~F.coalesce(is_object, F.lit(False))).count() for table in (income, lookups))
    counts = [
        ("listings", listings.count(), undated),
        ("income", income.count(), bad_income),
        ("incidents", lines.where("line_no > 0").count(), malformed),
        ("lookups", lookups.count(), bad_lookups),
    ]
    return spark.createDataFrame(
        [(name, read, rejected, written[name].count()) for name, read, rejected in counts],
        "table string, records_read bigint, rejected bigint, rows_written bigint",
    )


# ---------------------------------------------------------------------- jobs

def format_listings(spark: SparkSession, landing: str) -> DataFrame:
    """Formatted listings: written to the formatted zone and read back."""
    return run_format_listings(spark, landing, P.zones(spark, landing))


def format_income(spark: SparkSession, landing: str) -> DataFrame:
    """Formatted income: written to the formatted zone and read back."""
    return run_format_income(spark, landing, P.zones(spark, landing))


def format_incidents(spark: SparkSession, landing: str) -> DataFrame:
    """Formatted incidents: written to the formatted zone and read back."""
    return run_format_incidents(spark, landing, P.zones(spark, landing))


def format_lookups(spark: SparkSession, landing: str) -> DataFrame:
    """Formatted lookups: written to the formatted zone and read back."""
    return run_format_lookups(spark, landing, P.zones(spark, landing))


def format_zone(spark: SparkSession, landing: str) -> DataFrame:
    """Runs the whole format stage and returns ``table, rows`` per table written.

    The four jobs read only landing tables, so they are submitted together from
    separate threads and Spark schedules their tasks side by side. A failure in
    any of them propagates.
    """
    root = P.zones(spark, landing)
    stages = [
        ("listings", run_format_listings),
        ("income", run_format_income),
        ("incidents", run_format_incidents),
        ("lookups", run_format_lookups),
    ]
    with ThreadPool(len(stages)) as pool:
        counts = pool.map(lambda item: (item[0], item[1](spark, landing, root).count()), stages)
    return spark.createDataFrame(counts, "table string, rows bigint")
