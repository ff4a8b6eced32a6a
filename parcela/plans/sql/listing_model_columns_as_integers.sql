-- Model columns of the listings as lenient integers, names and property types kept as text.
SELECT TRY_CAST(bathrooms AS INTEGER) AS bathrooms, CASE WHEN regexp_full_match(trim(distance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(distance) AS DOUBLE)) AS INTEGER) END AS distance, CAST(exterior AS INTEGER) AS exterior, CASE WHEN regexp_full_match(trim(floor), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(floor) AS DOUBLE)) AS INTEGER) END AS floor, CAST(hasLift AS INTEGER) AS hasLift, CAST(hasPlan AS INTEGER) AS hasPlan, CAST(hasVideo AS INTEGER) AS hasVideo, neighborhood, TRY_CAST(numPhotos AS INTEGER) AS numPhotos, CASE WHEN isfinite(price) AND abs(price) < 2147483648 THEN CAST(trunc(price) AS INTEGER) END AS price, propertyType, TRY_CAST(rooms AS INTEGER) AS rooms, CASE WHEN isfinite(size) AND abs(size) < 2147483648 THEN CAST(trunc(size) AS INTEGER) END AS size, CASE WHEN regexp_full_match(trim(status), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(status) AS DOUBLE)) AS INTEGER) END AS status FROM listing_snapshots
