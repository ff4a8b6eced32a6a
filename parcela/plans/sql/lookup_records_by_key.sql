-- Lookup records with one column per key.
SELECT file_name, json_extract_string(record, '$._id') AS _id, json_extract_string(record, '$.neighborhood') AS neighborhood, json_extract_string(record, '$.neighborhood_name') AS neighborhood_name, json_extract_string(record, '$.neighborhood_reconciled') AS neighborhood_reconciled, json_extract_string(record, '$.ne') AS ne, json_extract_string(record, '$.ne_n') AS ne_n, json_extract_string(record, '$.ne_re') AS ne_re, json_extract_string(record, '$.district') AS district, json_extract_string(record, '$.district_name') AS district_name, json_extract_string(record, '$.district_reconciled') AS district_reconciled, CAST(json_extract(record, '$.neighborhood_id') AS VARCHAR[]) AS neighborhood_id, json_extract_string(record, '$.di') AS di, json_extract_string(record, '$.di_n') AS di_n, json_extract_string(record, '$.di_re') AS di_re, CAST(json_extract(record, '$.ne_id') AS VARCHAR[]) AS ne_id FROM lookup_records
