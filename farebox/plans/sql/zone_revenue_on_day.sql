-- Total amount per pickup zone name of green trips picked up on 2022-11-18.
SELECT z.Zone, SUM(g.total_amount) AS total_amount
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID
WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2022-11-18'
GROUP BY z.Zone
