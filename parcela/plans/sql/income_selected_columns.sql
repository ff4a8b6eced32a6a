-- Yearly income records reduced to name, year, population and income index.
SELECT neigh_name, i.year AS year, i.pop AS pop, i.RFD AS RFD FROM (SELECT neigh_name, district_id, district_name, file_name, UNNEST(info) AS i FROM income_records)
