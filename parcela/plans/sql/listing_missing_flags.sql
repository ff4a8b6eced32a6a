-- Whether floor, status, latitude, hasLift and detailedType are missing.
SELECT propertyCode, snapshot, (floor IS NULL OR floor IN ('None', 'nan')) AS floor, (status IS NULL OR status IN ('None', 'nan')) AS status, (latitude IS NULL OR isnan(latitude)) AS latitude, (hasLift IS NULL) AS hasLift, (detailedType IS NULL) AS detailedType FROM listing_snapshots
