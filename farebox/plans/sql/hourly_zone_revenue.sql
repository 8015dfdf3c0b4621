-- Hourly revenue and trips per pickup zone id for each service from 2020 on.
SELECT 'green' AS service_type, date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone,
           SUM(total_amount) AS amount, COUNT(*) AS number_records
    FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'yellow', date_trunc('hour', tpep_pickup_datetime), PULocationID,
           SUM(total_amount), COUNT(*)
    FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2, 3
