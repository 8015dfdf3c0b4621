-- Yellow pickups per zone name; trips without a zone vanish.
SELECT z.Zone, COUNT(*) AS count
FROM yellow_trips y JOIN taxi_zones z ON y.PULocationID = z.LocationID
GROUP BY z.Zone
