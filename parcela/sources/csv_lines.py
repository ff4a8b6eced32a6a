"""CSV text held as one row per line, parsed by each file's own header.

Landing CSV files change their header spelling and column order between
years. A single ``spark.read.csv`` over all of them would align columns by
position and silently mix fields. Here every file is parsed by its own header
line (line 0), header names are mapped to canonical names, and each value goes
to the column its file's header names. Lines whose field count differs from
the header's are set aside for the corruption report instead of being loaded.

The header table has one row per file. It is joined to the data lines on the
file name; Spark broadcasts it when it is small and otherwise shuffles both
sides, with adaptive execution splitting a file that holds most of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A double-quoted CSV field; one with "" inside it counts as two fields that touch.
_QUOTED_FIELD = r'"[^"]*"'

CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


def field_count(line: Column) -> Column:
    """Number of comma-separated fields in a line, commas inside quotes not counted."""
    return F.size(F.split(F.regexp_replace(line, _QUOTED_FIELD, ""), ",", -1))


def _fields(line: Column, width: int) -> Column:
    schema = ", ".join(f"f{i} STRING" for i in range(width))
    parsed = F.from_csv(line, schema, CSV_OPTIONS)
    return F.array(*[parsed.getField(f"f{i}") for i in range(width)])


def _header_width(lines: DataFrame, file_col: str, no_col: str, line_col: str) -> int:
    width = lines.where(F.col(no_col) == 0).agg(F.max(field_count(F.col(line_col)))).first()[0]
    return int(width or 1)


def parse_csv_lines(
    lines: DataFrame,
    columns: list[tuple[str, str]],
    header_names: dict[str, str],
    file_col: str = "file_name",
    no_col: str = "line_no",
    line_col: str = "line",
) -> tuple[DataFrame, DataFrame]:
    """Parses CSV lines by their file's header.

    ``columns`` lists the canonical output columns with their types (``string``
    or ``int``); ``header_names`` maps alternative header spellings to canonical
    names. Returns ``(rows, rejected)``: the parsed rows, and the data lines
    whose field count differs from their header's (``file_name, line_no,
    fields, expected``); lines of a file without a header have NULL expected. Text is kept as written; integer fields are trimmed and
    read leniently; an empty field is NULL.
    """
    width = _header_width(lines, file_col, no_col, line_col)
    alias = F.create_map(*[F.lit(x) for pair in header_names.items() for x in pair])
    headers = lines.where(F.col(no_col) == 0).select(
        F.col(file_col).alias("__file"),
        F.transform(_fields(F.col(line_col), width), lambda h: F.coalesce(alias[h], h)).alias("__header"),
        field_count(F.col(line_col)).alias("__expected"),
    )
    data = lines.where(F.col(no_col) > 0).join(headers, F.col(file_col) == F.col("__file"), "left")
    data = data.withColumn("__n", field_count(F.col(line_col)))
    rejected = data.where(~F.col("__n").eqNullSafe(F.col("__expected"))).select(
        F.col(file_col).alias("file_name"),
        F.col(no_col).alias("line_no"),
        F.col("__n").alias("fields"),
        F.col("__expected").alias("expected"),
    )
    good = data.where(F.col("__n") == F.col("__expected")).withColumn(
        "__fields", _fields(F.col(line_col), width)
    )
    out = []
    for name, kind in columns:
        pos = F.array_position(F.col("__header"), F.lit(name)).cast("int")
        value = F.when(pos > 0, F.try_element_at(F.col("__fields"), pos))
        if kind == "int":
            value = F.trim(value).try_cast("int")
        out.append(value.alias(name))
    return good.select(*out), rejected


def header_fields(
    lines: DataFrame,
    header_names: dict[str, str],
    file_col: str = "file_name",
    no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """One row per header field of each file: position, the text as written, the canonical name."""
    width = _header_width(lines, file_col, no_col, line_col)
    alias = F.create_map(*[F.lit(x) for pair in header_names.items() for x in pair])
    heads = lines.where(F.col(no_col) == 0).select(
        F.col(file_col).alias("file_name"),
        F.slice(_fields(F.col(line_col), width), 1, field_count(F.col(line_col))).alias("__h"),
    )
    return heads.select("file_name", F.posexplode("__h").alias("__p", "source_header")).select(
        "file_name",
        (F.col("__p") + 1).cast("int").alias("position"),
        "source_header",
        F.coalesce(alias[F.col("source_header")], F.col("source_header")).alias("canonical_header"),
    )
