-- Green and yellow hourly revenue side by side, zones in the lookup only.
WITH hourly AS (
    SELECT 'green' AS service_type, date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone,
           SUM(total_amount) AS amount, COUNT(*) AS number_records
    FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'yellow', date_trunc('hour', tpep_pickup_datetime), PULocationID,
           SUM(total_amount), COUNT(*)
    FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2, 3
),
g AS (SELECT * FROM hourly WHERE service_type = 'green'),
y AS (SELECT * FROM hourly WHERE service_type = 'yellow')
SELECT COALESCE(g.hour, y.hour) AS hour, COALESCE(g.zone, y.zone) AS location_id,
       g.amount AS green_amount, g.number_records AS green_number_records,
       y.amount AS yellow_amount, y.number_records AS yellow_number_records,
       z.Borough, z.Zone, z.service_zone
FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone
JOIN taxi_zones z ON COALESCE(g.zone, y.zone) = z.LocationID
