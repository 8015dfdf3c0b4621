-- Longest yellow trip in hours from whole epoch seconds.
SELECT MAX((epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 3600.0) AS max_hours
FROM yellow_trips
