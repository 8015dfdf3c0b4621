-- Staged green trips: 19 canonical columns, rows without a vendor dropped.
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance, trip_type,
       CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount, CAST(extra AS DECIMAL(18,3)) AS extra,
       CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount, CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,3)) AS total_amount, payment_type
FROM green_trips WHERE VendorID IS NOT NULL
