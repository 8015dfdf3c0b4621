-- Yellow pickups on 2023-11-15.
SELECT COUNT(*) AS trips FROM yellow_trips WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2023-11-15'
