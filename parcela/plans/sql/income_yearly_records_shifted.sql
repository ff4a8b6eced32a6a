-- Yearly income records with years shifted by five.
SELECT neigh_name, district_id, district_name, file_name, i.year + 5 AS year, i.pop AS pop, i.RFD AS RFD FROM (SELECT neigh_name, district_id, district_name, file_name, UNNEST(info) AS i FROM income_records)
