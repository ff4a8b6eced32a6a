-- Row and column counts of the landing tables.
SELECT 'listing_snapshots' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(37 AS INTEGER) AS columns FROM listing_snapshots
UNION ALL
SELECT 'income_records' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(5 AS INTEGER) AS columns FROM income_records
UNION ALL
SELECT 'incident_csv_lines' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(3 AS INTEGER) AS columns FROM incident_csv_lines
UNION ALL
SELECT 'boundary_features' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(9 AS INTEGER) AS columns FROM boundary_features
UNION ALL
SELECT 'lookup_records' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(2 AS INTEGER) AS columns FROM lookup_records
