-- Row count against distinct (propertyCode, snapshot) keys; NULL parts count as values.
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT propertyCode, snapshot FROM listing_snapshots)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT propertyCode, snapshot FROM listing_snapshots)) AS BIGINT) AS repeated
FROM listing_snapshots
