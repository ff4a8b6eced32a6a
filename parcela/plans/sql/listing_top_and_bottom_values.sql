-- The 20 most and 20 least frequent values of distance and numPhotos.
WITH counts AS (
  SELECT 'distance' AS "column", CAST(distance AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count FROM listing_snapshots GROUP BY 2
  UNION ALL
  SELECT 'numPhotos', CAST(numPhotos AS VARCHAR), CAST(count(*) AS BIGINT) FROM listing_snapshots GROUP BY 2
), ranked AS (
  SELECT "column", 'most' AS "order", CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value ASC NULLS FIRST) AS INTEGER) AS rank, value, count FROM counts
  UNION ALL
  SELECT "column", 'least', CAST(row_number() OVER (PARTITION BY "column" ORDER BY count ASC, value ASC NULLS FIRST) AS INTEGER), value, count FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
