-- Lenient integers of floor, distance, price and hasLift.
SELECT propertyCode, snapshot, CASE WHEN regexp_full_match(trim(floor), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(floor) AS DOUBLE)) AS INTEGER) END AS floor, CASE WHEN regexp_full_match(trim(distance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(distance) AS DOUBLE)) AS INTEGER) END AS distance, CASE WHEN isfinite(price) AND abs(price) < 2147483648 THEN CAST(trunc(price) AS INTEGER) END AS price, CAST(hasLift AS INTEGER) AS hasLift FROM listing_snapshots
