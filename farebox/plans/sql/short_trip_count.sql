-- Green trips of at most one mile picked up from 2022-11-01 to 2022-12-01, both included.
SELECT COUNT(*) AS trips FROM green_trips
WHERE trip_distance <= 1.0
  AND lpep_pickup_datetime BETWEEN TIMESTAMP '2022-11-01 00:00:00' AND TIMESTAMP '2022-12-01 00:00:00'
