-- Daily trips and fares per taxi type and payment name for 2022.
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
),
lookup AS (
    SELECT * FROM (VALUES (0, 'flex_fare'), (1, 'credit_card'), (2, 'cash'), (3, 'no_charge'),
                          (4, 'dispute'), (5, 'unknown'), (6, 'voided_trip')) AS t(payment_type_id, payment_type_name)
),
staged AS (
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, fare_amount,
           taxi_type, payment_type_name FROM (
        SELECT i.tpep_pickup_datetime, i.tpep_dropoff_datetime, i.pu_location_id, i.do_location_id,
               i.fare_amount, i.taxi_type, l.payment_type_name,
               row_number() OVER (PARTITION BY i.tpep_pickup_datetime, i.tpep_dropoff_datetime,
                                  i.pu_location_id, i.do_location_id, i.fare_amount
                                  ORDER BY i.taxi_type NULLS LAST, l.payment_type_name NULLS LAST) AS rn
        FROM ingested i LEFT JOIN lookup l ON i.payment_type = l.payment_type_id
        WHERE i.tpep_pickup_datetime >= TIMESTAMP '2022-01-01 00:00:00' AND i.tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00')
    WHERE rn = 1
)
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name AS payment_type,
       COUNT(*) AS trip_count, SUM(fare_amount) AS total_fare, AVG(fare_amount) AS avg_fare
FROM staged GROUP BY 1, 2, 3
