"""Readers for landing folders of files: dated Parquet snapshots, JSON arrays, CSV files.

Files change their columns and types over time. Parquet files are therefore
grouped by the schema that each declares, every group is read with its own
schema, and the groups are merged by column name, so no file is left out or
loses a column because it differs from another. Only file names and footers
reach the driver, as in Spark's own listing of a folder.

JSON and CSV readers accept a file or a folder of parts under the file's name.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.functions.dates import snapshot_date
from parcela.operators.union import union_by_name
from parcela.sources.csv_lines import header_fields, parse_csv_lines
from parcela.sources.json_records import parse_json_records

FOOTER_READS = 16
REPORT_COLUMNS = "source string, entry string, line_no bigint, reason string, rows bigint"


def _decoded(name: Column) -> Column:
    """A part of a file's URL as it was written; a plus is a plus there."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _folder_name(path: Column) -> Column:
    """The folder that holds a file; of a partition folder (``key=value``) the value."""
    return F.regexp_replace(_decoded(F.regexp_extract(path, r"/([^/]+)/[^/]+$", 1)), "^[^=]*=", "")


def _base_name(path: Column) -> Column:
    return _decoded(F.regexp_extract(path, r"/([^/]+)$", 1))


def file_schemas(spark: SparkSession, root: str) -> dict[str, T.StructType | None]:
    """The schema that each Parquet file below ``root`` declares, None where the footer cannot be read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
    paths = sorted(row.path for row in files.load(root).select("path").collect())

    def declared(path: str) -> T.StructType | None:
        try:
            return spark.read.parquet(path).schema
        except (PySparkException, Py4JJavaError):
            return None

    with ThreadPool(FOOTER_READS) as pool:
        return dict(zip(paths, pool.map(declared, paths)))


def _by_schema(schemas: dict[str, T.StructType | None]) -> list[tuple[T.StructType, list[str]]]:
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for path, schema in schemas.items():
        if schema is not None:
            groups.setdefault(schema.json(), (schema, []))[1].append(path)
    return list(groups.values())


def _read_groups(spark: SparkSession, schemas: dict[str, T.StructType | None], root: str) -> DataFrame:
    """All rows of the readable files, clashing types widened, with their file's path as ``source_file``."""
    frames = [
        spark.read.schema(schema).parquet(*paths).withColumn("source_file", F.col("_metadata.file_path"))
        for schema, paths in _by_schema(schemas)
    ]
    if not frames:
        raise FileNotFoundError(f"no readable Parquet files under {root}")
    return union_by_name(frames)


def read_snapshot_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the Parquet files in the folders below ``root``, and a report of unreadable files.

    The folder's name becomes ``snapshot``, the second column. Files of other
    kinds are ignored; undated folders are read like others.
    """
    schemas = file_schemas(spark, root)
    rows = _read_groups(spark, schemas, root)
    first, *others = [name for name in rows.columns if name != "source_file"]
    unreadable = [("listings", path, None, "unreadable_file", 0) for path, schema in schemas.items() if schema is None]
    return (
        rows.select(first, _folder_name(F.col("source_file")).alias("snapshot"), *others),
        spark.createDataFrame(unreadable, REPORT_COLUMNS),
    )


def read_snapshot_folders(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Rows of dated snapshot folders, with folder ``name``, ``date``, ``month``, ``year``, and a report.

    The report has one row per folder without a valid date and per file that
    could not be read (truncated or damaged).
    """
    raw, unreadable = read_snapshot_rows(spark, root)
    named = raw.withColumn("name", F.col("snapshot")).drop("snapshot").withColumn("date", snapshot_date("name"))
    undated = (
        named.where(F.col("date").isNull())
        .groupBy(F.col("name").alias("entry"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("listings").alias("source"), "entry", F.lit(None).cast("bigint").alias("line_no"),
                F.lit("undated_folder").alias("reason"), "rows")
    )
    rows = named.where(F.col("date").isNotNull()).withColumns({"month": F.month("date"), "year": F.year("date")})
    return rows, undated.unionByName(unreadable)


def snapshot_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """The columns and types that the files of each snapshot folder declare.

    One row per folder, column found in any folder, and type ('absent' for files
    without the column), with the folder's rows in such files. ``drifted`` tells
    whether the column's type differs between any two files. Files whose footer
    cannot be read declare nothing and are left to the load report.
    """
    groups = _by_schema(file_schemas(spark, root))
    if not groups:
        raise FileNotFoundError(f"no readable Parquet files under {root}")
    declared = [{field.name: field.dataType.simpleString() for field in schema} for schema, _ in groups]
    names = list(dict.fromkeys(name for types in declared for name in types))
    seen = {name: {types.get(name, "absent") for types in declared} for name in names}
    columns = spark.createDataFrame(
        [(i, name, types.get(name, "absent"), len(seen[name]) > 1) for i, types in enumerate(declared) for name in names],
        "kind int, column string, type string, drifted boolean",
    )
    counts = union_by_name([
        spark.read.schema(schema).parquet(*paths)
        .select(F.lit(i).alias("kind"), _folder_name(F.col("_metadata.file_path")).alias("snapshot"))
        .groupBy("kind", "snapshot").agg(F.count("*").alias("rows"))
        for i, (schema, paths) in enumerate(groups)
    ])
    return counts.join(columns, "kind").groupBy("snapshot", "column", "type").agg(
        F.sum("rows").alias("rows"), F.first("drifted").alias("drifted")
    )


def read_json_documents(spark: SparkSession, root: str, schema: T.StructType | str, file_col: str = "file_name") -> DataFrame:
    """JSON files (each a document or an array of documents) under a declared schema, with their file name."""
    df = spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", False).json(root)
    if file_col not in df.columns:
        df = df.withColumn(file_col, _base_name(F.col("_metadata.file_path")))
    return df


def read_json_arrays(spark: SparkSession, root: str) -> DataFrame:
    """The elements of JSON files that hold one array (or object) each, as text: ``file_name, record``.

    A file that is not valid JSON gives one null record. A file is one row at
    first, since an array cannot be split, so it must fit into a task's memory.
    """
    files = spark.read.text(f"{root}/*.json", wholetext=True)
    one = F.ltrim("value").startswith("{")
    array = F.when(one, F.concat(F.lit("["), "value", F.lit("]"))).otherwise(F.col("value"))
    return files.select(
        F.col("_metadata.file_path").alias("file_name"), F.explode_outer(F.from_json(array, "array<string>")).alias("record")
    )


def read_csv_lines(spark: SparkSession, root: str, header_names: set[str] | None = None) -> DataFrame:
    """CSV files as ``file_name, line_no, line`` with the header as line 0.

    The header of a file is the first line of its first split; with
    ``header_names`` only if it has one of these names, else the file has no
    header and its first line is data. Data lines are numbered in file order
    within their split (numbers restart per split of very large files, which
    only affects the numbers in reject reports).
    """
    rows = spark.read.text(f"{root}/*.csv").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__id"),
        F.col("value").alias("line"),
    )
    first = rows.where(F.col("__start") == 0).groupBy("file_name").agg(F.min("__id").alias("__hid"))
    place = F.col("__id") - F.coalesce("__hid", F.lit(-1))
    if header_names is None:
        headless = F.lit(False)
    else:
        fields = F.transform(F.split("line", ","), lambda field: F.btrim(field, F.lit(' "')))
        headless = ~F.arrays_overlap(fields, F.array(*map(F.lit, sorted(header_names))))
    number = F.when((place == 0) & ~headless, 0).otherwise(F.greatest(place, F.lit(1)))
    return rows.join(first, "file_name", "left").select("file_name", number.cast("bigint").alias("line_no"), "line")


def _found(read) -> DataFrame | None:
    """What ``read`` gives, None if there are no such files."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_source(
    spark: SparkSession,
    root: str,
    csv_columns: list[tuple[str, str]] | None = None,
    csv_aliases: dict[str, str] | None = None,
) -> DataFrame:
    """All files of a landing folder, read by extension and merged by column name.

    CSV columns are those of all headers, as text, unless ``csv_columns`` names
    them with their types. ``csv_aliases`` maps header spellings to one name.
    """
    parts = []
    schemas = file_schemas(spark, root)
    if schemas:
        parts.append(_read_groups(spark, schemas, root))
    records = _found(lambda: read_json_arrays(spark, root))
    if records is not None:
        parts.append(parse_json_records(records, "record", keep=["file_name"]).withColumnRenamed("file_name", "source_file"))
    lines = _found(lambda: read_csv_lines(spark, root))
    if lines is not None:
        if csv_columns is None:
            headers = header_fields(lines, csv_aliases or {"": ""}).groupBy("canonical_header").agg(F.min("position").alias("at"))
            csv_columns = [(row[0], "string") for row in headers.orderBy("at", "canonical_header").collect()]
        parts.append(parse_csv_lines(lines, csv_columns, csv_aliases or {"": ""})[0])
    if not parts:
        raise FileNotFoundError(f"no Parquet, JSON or CSV files under {root}")
    return union_by_name(parts)
