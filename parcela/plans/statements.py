"""SQL statements of query results, one ``.sql`` file per result beside the query code.

Each statement reads the landing tables as views named after them and states
what the query returns, so a second engine can check the Spark job.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent / "sql"

# Query name -> SQL file (named for what it computes).
QUERY_SQL = {
    "missing_profile": "listing_missing_shares.sql",
    "duplicate_key_check": "listing_key_repeats.sql",
    "dedup_rows": "listing_distinct_rows.sql",
    "global_mean": "listing_floor_mean.sql",
    "impute_mean": "listing_floor_imputed.sql",
    "recode_values": "listing_recoded_status_lift.sql",
    "table_shape": "landing_table_shapes.sql",
    "value_counts": "listing_value_frequencies.sql",
    "top_values": "listing_top_and_bottom_values.sql",
    "explode_records": "income_yearly_records.sql",
    "shift_period": "income_yearly_records_shifted.sql",
    "select_columns": "income_selected_columns.sql",
    "format_income": "income_formatted.sql",
    "snapshot_columns": "listing_snapshot_dates.sql",
    "date_parts": "listing_snapshot_month_year.sql",
    "lenient_int": "listing_lenient_integers.sql",
    "cast_all_except": "listing_model_columns_as_integers.sql",
    "select_existing": "listing_model_columns.sql",
    "missing_flag": "listing_missing_flags.sql",
    "flatten_structs": "listing_flattened.sql",
    "scan_json_records": "lookup_records_by_key.sql",
    "drop_sparse_columns": "lookup_records_dense_keys.sql",
    "scan_csv_drift": "incident_rows_by_header.sql",
    "rename_columns": "incident_header_fields.sql",
    "scan_skip_corrupt": "load_rejects.sql",
}


def statement(query: str) -> str:
    return (HERE / QUERY_SQL[query]).read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    return {q: statement(q) for q in QUERY_SQL}
