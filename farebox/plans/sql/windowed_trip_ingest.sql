-- Yellow and green monthly files of 2022, snake-cased and tagged.
WITH ingested AS (
    SELECT CAST(VendorID AS INTEGER) AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(NULL AS TIMESTAMP) AS lpep_pickup_datetime, CAST(NULL AS TIMESTAMP) AS lpep_dropoff_datetime,
           passenger_count, trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag,
           PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type, fare_amount,
           extra, mta_tax, tip_amount, tolls_amount, CAST(NULL AS DOUBLE) AS ehail_fee,
           improvement_surcharge, total_amount, CAST(NULL AS INTEGER) AS trip_type,
           congestion_surcharge, 'yellow' AS taxi_type
    FROM yellow_trips WHERE file_name LIKE 'yellow_tripdata_2022-%'
    UNION ALL
    SELECT CAST(VendorID AS INTEGER), NULL, NULL, lpep_pickup_datetime, lpep_dropoff_datetime,
           passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID,
           DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           ehail_fee, improvement_surcharge, total_amount, trip_type, congestion_surcharge, 'green'
    FROM green_trips WHERE file_name LIKE 'green_tripdata_2022-%'
)
SELECT * FROM ingested
