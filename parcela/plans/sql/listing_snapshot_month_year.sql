-- Month and year of each dated listing row.
SELECT propertyCode, snapshot, CAST(month(try_strptime(substr(snapshot, 1, 10), '%Y_%m_%d')) AS INTEGER) AS month, CAST(year(try_strptime(substr(snapshot, 1, 10), '%Y_%m_%d')) AS INTEGER) AS year FROM listing_snapshots WHERE try_strptime(substr(snapshot, 1, 10), '%Y_%m_%d') IS NOT NULL
