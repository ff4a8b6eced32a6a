-- Header fields of each incident file with their position and canonical name.
WITH split AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM incident_csv_lines
)
SELECT file_name, CAST(p AS INTEGER) AS position, fields[p] AS source_header,
       CASE fields[p] WHEN 'Codi Incident' THEN 'Codi_Incident' WHEN 'Descripció Incident' THEN 'Descripcio_Incident' WHEN 'Codi districte' THEN 'Codi_districte' WHEN 'Nom districte' THEN 'Nom_districte' WHEN 'Codi barri' THEN 'Codi_barri' WHEN 'Nom barri' THEN 'Nom_barri' WHEN 'NK Any' THEN 'NK_Any' WHEN 'Mes de any' THEN 'Mes_any' WHEN 'Nom mes' THEN 'Nom_mes' WHEN 'Número d''incidents GUB' THEN 'Numero_incidents_GUB' WHEN 'neigh_name ' THEN 'neigh_name' ELSE fields[p] END AS canonical_header
FROM (SELECT file_name, fields, generate_subscripts(fields, 1) AS p FROM split WHERE line_no = 0)
