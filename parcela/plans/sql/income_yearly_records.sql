-- One row per yearly income record with the document's fields.
SELECT neigh_name, district_id, district_name, file_name, i.year AS year, i.pop AS pop, i.RFD AS RFD FROM (SELECT neigh_name, district_id, district_name, file_name, UNNEST(info) AS i FROM income_records)
