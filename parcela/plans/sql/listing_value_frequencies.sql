-- Frequency of each value of several listing columns; NULL is its own value.
SELECT 'municipality' AS "column", CAST(municipality AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count FROM listing_snapshots GROUP BY 2
UNION ALL
SELECT 'propertyType' AS "column", CAST(propertyType AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count FROM listing_snapshots GROUP BY 2
UNION ALL
SELECT 'status' AS "column", CAST(status AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count FROM listing_snapshots GROUP BY 2
UNION ALL
SELECT 'floor' AS "column", CAST(floor AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count FROM listing_snapshots GROUP BY 2
UNION ALL
SELECT 'distance' AS "column", CAST(distance AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count FROM listing_snapshots GROUP BY 2
UNION ALL
SELECT 'numPhotos' AS "column", CAST(numPhotos AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count FROM listing_snapshots GROUP BY 2
UNION ALL
SELECT 'topNewDevelopment' AS "column", CAST(topNewDevelopment AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count FROM listing_snapshots GROUP BY 2
