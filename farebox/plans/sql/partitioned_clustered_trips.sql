-- Yellow trips with their drop-off date.
SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM yellow_trips
