-- Green trips with a predicted duration of five minutes per mile.
SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, trip_distance,
       trip_distance * 5 AS predicted_duration
FROM green_trips
