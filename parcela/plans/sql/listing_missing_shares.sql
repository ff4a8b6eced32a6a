-- Missing values per listing column: NULL, NaN for doubles, 'None'/'nan' for text.
SELECT 'propertyCode' AS "column", CAST(count(*) FILTER (WHERE (propertyCode IS NULL OR propertyCode IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (propertyCode IS NULL OR propertyCode IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'snapshot' AS "column", CAST(count(*) FILTER (WHERE (snapshot IS NULL OR snapshot IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (snapshot IS NULL OR snapshot IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'loaded_at' AS "column", CAST(count(*) FILTER (WHERE (loaded_at IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (loaded_at IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'thumbnail' AS "column", CAST(count(*) FILTER (WHERE (thumbnail IS NULL OR thumbnail IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (thumbnail IS NULL OR thumbnail IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'numPhotos' AS "column", CAST(count(*) FILTER (WHERE (numPhotos IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (numPhotos IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'floor' AS "column", CAST(count(*) FILTER (WHERE (floor IS NULL OR floor IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (floor IS NULL OR floor IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'price' AS "column", CAST(count(*) FILTER (WHERE (price IS NULL OR isnan(price))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (price IS NULL OR isnan(price))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'propertyType' AS "column", CAST(count(*) FILTER (WHERE (propertyType IS NULL OR propertyType IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (propertyType IS NULL OR propertyType IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'operation' AS "column", CAST(count(*) FILTER (WHERE (operation IS NULL OR operation IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (operation IS NULL OR operation IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'size' AS "column", CAST(count(*) FILTER (WHERE (size IS NULL OR isnan(size))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (size IS NULL OR isnan(size))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'exterior' AS "column", CAST(count(*) FILTER (WHERE (exterior IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (exterior IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'rooms' AS "column", CAST(count(*) FILTER (WHERE (rooms IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (rooms IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'bathrooms' AS "column", CAST(count(*) FILTER (WHERE (bathrooms IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (bathrooms IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'address' AS "column", CAST(count(*) FILTER (WHERE (address IS NULL OR address IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (address IS NULL OR address IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'province' AS "column", CAST(count(*) FILTER (WHERE (province IS NULL OR province IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (province IS NULL OR province IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'municipality' AS "column", CAST(count(*) FILTER (WHERE (municipality IS NULL OR municipality IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (municipality IS NULL OR municipality IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'district' AS "column", CAST(count(*) FILTER (WHERE (district IS NULL OR district IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (district IS NULL OR district IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'country' AS "column", CAST(count(*) FILTER (WHERE (country IS NULL OR country IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (country IS NULL OR country IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'neighborhood' AS "column", CAST(count(*) FILTER (WHERE (neighborhood IS NULL OR neighborhood IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (neighborhood IS NULL OR neighborhood IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'latitude' AS "column", CAST(count(*) FILTER (WHERE (latitude IS NULL OR isnan(latitude))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (latitude IS NULL OR isnan(latitude))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'longitude' AS "column", CAST(count(*) FILTER (WHERE (longitude IS NULL OR isnan(longitude))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (longitude IS NULL OR isnan(longitude))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'showAddress' AS "column", CAST(count(*) FILTER (WHERE (showAddress IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (showAddress IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'url' AS "column", CAST(count(*) FILTER (WHERE (url IS NULL OR url IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (url IS NULL OR url IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'distance' AS "column", CAST(count(*) FILTER (WHERE (distance IS NULL OR distance IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (distance IS NULL OR distance IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'hasVideo' AS "column", CAST(count(*) FILTER (WHERE (hasVideo IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (hasVideo IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'status' AS "column", CAST(count(*) FILTER (WHERE (status IS NULL OR status IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (status IS NULL OR status IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'newDevelopment' AS "column", CAST(count(*) FILTER (WHERE (newDevelopment IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (newDevelopment IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'hasLift' AS "column", CAST(count(*) FILTER (WHERE (hasLift IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (hasLift IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'priceByArea' AS "column", CAST(count(*) FILTER (WHERE (priceByArea IS NULL OR isnan(priceByArea))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (priceByArea IS NULL OR isnan(priceByArea))) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'detailedType' AS "column", CAST(count(*) FILTER (WHERE (detailedType IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (detailedType IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'suggestedTexts' AS "column", CAST(count(*) FILTER (WHERE (suggestedTexts IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (suggestedTexts IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'hasPlan' AS "column", CAST(count(*) FILTER (WHERE (hasPlan IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (hasPlan IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'has3DTour' AS "column", CAST(count(*) FILTER (WHERE (has3DTour IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (has3DTour IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'has360' AS "column", CAST(count(*) FILTER (WHERE (has360 IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (has360 IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'hasStaging' AS "column", CAST(count(*) FILTER (WHERE (hasStaging IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (hasStaging IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'topNewDevelopment' AS "column", CAST(count(*) FILTER (WHERE (topNewDevelopment IS NULL)) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (topNewDevelopment IS NULL)) / count(*) END AS share FROM listing_snapshots
UNION ALL
SELECT 'description' AS "column", CAST(count(*) FILTER (WHERE (description IS NULL OR description IN ('None', 'nan'))) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (description IS NULL OR description IN ('None', 'nan'))) / count(*) END AS share FROM listing_snapshots
