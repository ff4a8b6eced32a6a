-- Lenient integer floor with gaps filled by the truncated mean floor.
WITH p AS (SELECT propertyCode, snapshot, CASE WHEN regexp_full_match(trim(floor), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(floor) AS DOUBLE)) AS INTEGER) END AS f FROM listing_snapshots)
SELECT propertyCode, snapshot, CAST(coalesce(f, CAST(trunc((SELECT avg(f) FROM p)) AS INTEGER)) AS INTEGER) AS floor FROM p
