-- Mean of the lenient integer floor over rows where it parses.
SELECT avg(f) AS avg_floor, CAST(count(f) AS BIGINT) AS counted
FROM (SELECT CASE WHEN regexp_full_match(trim(floor), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(floor) AS DOUBLE)) AS INTEGER) END AS f FROM listing_snapshots)
