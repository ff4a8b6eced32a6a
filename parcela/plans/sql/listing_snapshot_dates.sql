-- Folder name and date of each dated listing row.
SELECT propertyCode, snapshot, snapshot AS name, CAST(try_strptime(substr(snapshot, 1, 10), '%Y_%m_%d') AS DATE) AS date FROM listing_snapshots WHERE try_strptime(substr(snapshot, 1, 10), '%Y_%m_%d') IS NOT NULL
