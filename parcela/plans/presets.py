"""Names and constants of the property-sale workload.

The operators know nothing about listings; this module holds the dataset
names, column lists and recodings that tie them to the landing tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from parcela.session import workspace
from parcela.sources.zones import files_state

# Landing tables, one Parquet file each under the landing folder.
LISTINGS = "listing_snapshots"
INCOME = "income_records"
INCIDENT_LINES = "incident_csv_lines"
BOUNDARIES = "boundary_features"
LOOKUPS = "lookup_records"
LANDING_TABLES = [LISTINGS, INCOME, INCIDENT_LINES, BOUNDARIES, LOOKUPS]

# Incident CSV headers written with spaces or accents, and the canonical name of each.
INCIDENT_HEADER_ALIASES = {
    "Codi Incident": "Codi_Incident",
    "Descripció Incident": "Descripcio_Incident",
    "Codi districte": "Codi_districte",
    "Nom districte": "Nom_districte",
    "Codi barri": "Codi_barri",
    "Nom barri": "Nom_barri",
    "NK Any": "NK_Any",
    "Mes de any": "Mes_any",
    "Nom mes": "Nom_mes",
    "Número d'incidents GUB": "Numero_incidents_GUB",
}
# The income documents' name key carries a trailing space in some files.
INCOME_NAME_ALIASES = {"neigh_name ": "neigh_name"}

INCOME_SCHEMA = (
    "neigh_name string, district_id bigint, district_name string, info array<struct<year: bigint, pop: bigint, RFD: double>>"
)

# Canonical incident columns and their types.
INCIDENT_COLUMNS = [
    ("Codi_Incident", "string"),
    ("Descripcio_Incident", "string"),
    ("Codi_districte", "int"),
    ("Nom_districte", "string"),
    ("Codi_barri", "int"),
    ("Nom_barri", "string"),
    ("NK_Any", "int"),
    ("Mes_any", "int"),
    ("Nom_mes", "string"),
    ("Numero_incidents_GUB", "int"),
]
INCIDENT_KEYS = ["Codi_Incident", "Descripcio_Incident", "Nom_barri", "NK_Any"]

# Listing struct columns flattened by the format stage.
LISTING_STRUCTS = ["detailedType", "suggestedTexts"]
LISTING_KEY = ["propertyCode", "snapshot"]

# Keys of the four lookup files, in the column order of the merged lookup table.
LOOKUP_KEYS = [
    "_id", "neighborhood", "neighborhood_name", "neighborhood_reconciled", "ne", "ne_n", "ne_re",
    "district", "district_name", "district_reconciled", "neighborhood_id", "di", "di_n", "di_re", "ne_id",
]

# The coordinate system of the city's boundary layer: UTM zone 31N.
BOUNDARY_CRS = "urn:ogc:def:crs:EPSG::25831"
# Leading articles of Catalan place names, in normal form.
ARTICLES = ["el", "la", "els", "les", "l"]

# Where reports keep their tables.
REPORT_ZONE = "reports"

# Boundary features that are neighbourhoods.
NEIGHBOURHOOD_TYPE = ("TIPUS_UA", "BARRI")

# Income years are shifted by this many years so that they overlap the listings.
INCOME_YEAR_SHIFT = 5

# The feature table: city, years and the model columns kept from the listings.
CITY = "Barcelona"
FEATURE_YEARS = [2020, 2021]
# Listings of these years are scored, never trained on.
NEW_YEARS = [2022]
MODEL_COLUMNS = [
    "bathrooms", "distance", "exterior", "floor", "hasLift", "hasPlan", "hasVideo",
    "neighborhood", "numPhotos", "price", "propertyType", "rooms", "size", "status", "year",
]
TEXT_FEATURES = ["neighborhood", "propertyType"]
# Codes for listing status and lift, as text before the integer cast.
STATUS_CODES = {"newdevelopment": "1", "renew": "2", "good": "3"}
LIFT_CODES = {"True": "1", "False": "0"}

# Model inputs: numeric features in vector order, then the indexed categorical ones.
NUMERIC_FEATURES = [
    "bathrooms", "distance", "floor", "hasLift", "hasPlan", "hasVideo", "numPhotos",
    "rooms", "size", "year", "nof_incidents", "pop", "RFD",
]
CATEGORICAL_FEATURES = ["exterior", "neighborhood", "propertyType", "status"]
LABEL = "price"
ID = "propertyCode"

# Repeatable split: seed text, training share (percent) and number of folds.
SPLIT_SEED = 42
TRAIN_PERCENT = 70
FOLDS = 5
# Search grids.
FOREST_TREES = [10, 20]
FOREST_DEPTHS = [5, 10]
TREE_DEPTHS = [5, 10]
MIN_BINS = 53
MODEL_NAME = "sale_price"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landing table from ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def zones(spark: SparkSession, landing: str) -> str:
    """The folder of the zones made from one landing folder, so that jobs over different ones never share tables."""
    return workspace(spark, "zones", hashlib.sha256(landing.rstrip("/").encode()).hexdigest()[:16])


def landing_state(spark: SparkSession, landing: str) -> str:
    """A text that changes with the landing folder or any file of its tables."""
    root = landing.rstrip("/")
    state = f"{root} {files_state(spark, f'{root}/{{{",".join(LANDING_TABLES)}}}.parquet')}"
    return hashlib.sha256(state.encode()).hexdigest()[:32]
