-- Status and lift recoded to numeric text codes; other values unchanged.
SELECT propertyCode, snapshot,
       CASE status WHEN 'newdevelopment' THEN '1' WHEN 'renew' THEN '2' WHEN 'good' THEN '3' ELSE status END AS status,
       CASE WHEN hasLift THEN '1' WHEN NOT hasLift THEN '0' END AS hasLift
FROM listing_snapshots
