-- Green hourly revenue and trip count per pickup zone id from 2020 on.
SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone,
       SUM(total_amount) AS revenue, COUNT(*) AS count
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2
