-- Lookup records with only the neighbourhood keys (the sparse district keys and arrays dropped).
SELECT file_name, json_extract_string(record, '$._id') AS _id, json_extract_string(record, '$.neighborhood') AS neighborhood, json_extract_string(record, '$.neighborhood_name') AS neighborhood_name, json_extract_string(record, '$.neighborhood_reconciled') AS neighborhood_reconciled, json_extract_string(record, '$.ne') AS ne, json_extract_string(record, '$.ne_n') AS ne_n, json_extract_string(record, '$.ne_re') AS ne_re FROM lookup_records
