-- Undated listing folders and incident lines whose field count differs from their header's.
WITH split AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM incident_csv_lines
),
headers AS (
  SELECT file_name, list_transform(fields, lambda h: CASE h WHEN 'Codi Incident' THEN 'Codi_Incident' WHEN 'Descripció Incident' THEN 'Descripcio_Incident' WHEN 'Codi districte' THEN 'Codi_districte' WHEN 'Nom districte' THEN 'Nom_districte' WHEN 'Codi barri' THEN 'Codi_barri' WHEN 'Nom barri' THEN 'Nom_barri' WHEN 'NK Any' THEN 'NK_Any' WHEN 'Mes de any' THEN 'Mes_any' WHEN 'Nom mes' THEN 'Nom_mes' WHEN 'Número d''incidents GUB' THEN 'Numero_incidents_GUB' ELSE h END) AS hdr, len(fields) AS n FROM split WHERE line_no = 0
)
SELECT 'listings' AS source, snapshot AS entry, CAST(NULL AS BIGINT) AS line_no, 'undated_folder' AS reason, CAST(count(*) AS BIGINT) AS rows
FROM listing_snapshots WHERE try_strptime(substr(snapshot, 1, 10), '%Y_%m_%d') IS NULL GROUP BY snapshot
UNION ALL
SELECT 'incidents', split.file_name, split.line_no, 'field_count', CAST(1 AS BIGINT)
FROM split JOIN headers USING (file_name) WHERE split.line_no > 0 AND len(split.fields) <> headers.n
