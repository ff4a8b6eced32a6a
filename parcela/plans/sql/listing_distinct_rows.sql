-- Distinct listing rows.
SELECT DISTINCT * FROM listing_snapshots
