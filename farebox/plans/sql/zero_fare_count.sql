-- Yellow trips with a fare of exactly zero.
SELECT COUNT(*) AS trips FROM yellow_trips WHERE fare_amount = 0
