"""Each query with a SQL statement of its result gives the same rows in DuckDB.

Rows are compared as bags after rounding floating-point values.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest
from parcela.plans import landing as L
from parcela.plans import formatting as FMT
from parcela.plans import presets as P
from parcela.plans.statements import QUERY_SQL, statement

QUERIES = {
    "missing_profile": L.missing_profile,
    "duplicate_key_check": L.duplicate_key_check,
    "dedup_rows": L.dedup_rows,
    "global_mean": L.global_mean,
    "impute_mean": L.impute_mean,
    "recode_values": L.recode_values,
    "table_shape": L.table_shape,
    "value_counts": L.value_counts,
    "top_values": L.top_values,
    "explode_records": L.explode_records,
    "shift_period": L.shift_period,
    "select_columns": L.select_columns,
    "format_income": lambda spark, d: FMT.format_income_frame(P.read(spark, d, P.INCOME)),
    "snapshot_columns": L.snapshot_columns,
    "date_parts": L.date_parts,
    "lenient_int": L.lenient_int,
    "cast_all_except": L.cast_all_except,
    "select_existing": L.select_existing,
    "missing_flag": L.missing_flag,
    "flatten_structs": L.flatten_structs,
    "scan_json_records": L.scan_json_records,
    "drop_sparse_columns": L.drop_sparse_columns,
    "scan_csv_drift": L.scan_csv_drift,
    "rename_columns": L.rename_columns,
    "scan_skip_corrupt": L.scan_skip_corrupt,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in P.LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_query_matches_sql(spark, medium, name):
    df = QUERIES[name](spark, medium)
    cols, expected = _duck(medium, statement(name))
    assert df.columns == cols
    got = Counter(_norm(tuple(r)) for r in df.collect())
    want = Counter(_norm(r) for r in expected)
    assert got == want
