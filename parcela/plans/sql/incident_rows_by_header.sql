-- Incident CSV lines parsed by each file's own header; malformed lines left out.
WITH split AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM incident_csv_lines
),
headers AS (
  SELECT file_name, list_transform(fields, lambda h: CASE h WHEN 'Codi Incident' THEN 'Codi_Incident' WHEN 'Descripció Incident' THEN 'Descripcio_Incident' WHEN 'Codi districte' THEN 'Codi_districte' WHEN 'Nom districte' THEN 'Nom_districte' WHEN 'Codi barri' THEN 'Codi_barri' WHEN 'Nom barri' THEN 'Nom_barri' WHEN 'NK Any' THEN 'NK_Any' WHEN 'Mes de any' THEN 'Mes_any' WHEN 'Nom mes' THEN 'Nom_mes' WHEN 'Número d''incidents GUB' THEN 'Numero_incidents_GUB' ELSE h END) AS hdr, len(fields) AS n FROM split WHERE line_no = 0
),
parsed AS (
  SELECT NULLIF(fields[list_position(hdr, 'Codi_Incident')], '') AS Codi_Incident,
         NULLIF(fields[list_position(hdr, 'Descripcio_Incident')], '') AS Descripcio_Incident,
         CASE WHEN regexp_full_match(trim(fields[list_position(hdr, 'Codi_districte')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(fields[list_position(hdr, 'Codi_districte')]) AS INTEGER) END AS Codi_districte,
         NULLIF(fields[list_position(hdr, 'Nom_districte')], '') AS Nom_districte,
         CASE WHEN regexp_full_match(trim(fields[list_position(hdr, 'Codi_barri')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(fields[list_position(hdr, 'Codi_barri')]) AS INTEGER) END AS Codi_barri,
         NULLIF(fields[list_position(hdr, 'Nom_barri')], '') AS Nom_barri,
         CASE WHEN regexp_full_match(trim(fields[list_position(hdr, 'NK_Any')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(fields[list_position(hdr, 'NK_Any')]) AS INTEGER) END AS NK_Any,
         CASE WHEN regexp_full_match(trim(fields[list_position(hdr, 'Mes_any')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(fields[list_position(hdr, 'Mes_any')]) AS INTEGER) END AS Mes_any,
         NULLIF(fields[list_position(hdr, 'Nom_mes')], '') AS Nom_mes,
         CASE WHEN regexp_full_match(trim(fields[list_position(hdr, 'Numero_incidents_GUB')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(fields[list_position(hdr, 'Numero_incidents_GUB')]) AS INTEGER) END AS Numero_incidents_GUB
  FROM split JOIN headers USING (file_name)
  WHERE split.line_no > 0 AND len(split.fields) = headers.n
)
SELECT * FROM parsed
