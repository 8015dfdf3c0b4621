-- Total tips per drop-off zone name of green trips picked up in November 2022
-- (both ends included) whose two zone ids are in the lookup.
SELECT d.Zone, SUM(g.tip_amount) AS tips
FROM green_trips g
JOIN taxi_zones p ON g.PULocationID = p.LocationID
JOIN taxi_zones d ON g.DOLocationID = d.LocationID
WHERE g.lpep_pickup_datetime BETWEEN TIMESTAMP '2022-11-01 00:00:00' AND TIMESTAMP '2022-12-01 00:00:00'
GROUP BY d.Zone
