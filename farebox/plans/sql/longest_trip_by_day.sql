-- Largest green trip distance under 100 miles per pickup day.
SELECT strftime(lpep_pickup_datetime, '%Y-%m-%d') AS pickup_day, MAX(trip_distance) AS max_distance
FROM green_trips WHERE trip_distance < 100 GROUP BY 1
