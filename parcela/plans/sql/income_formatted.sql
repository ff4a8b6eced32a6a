-- Formatted income: distinct records (file name excluded), years shifted by five, four columns kept.
SELECT neigh_name, year, pop, RFD FROM (
  SELECT DISTINCT neigh_name, district_id, district_name, i.year + 5 AS year, i.pop AS pop, i.RFD AS RFD FROM (SELECT neigh_name, district_id, district_name, file_name, UNNEST(info) AS i FROM income_records)
)
