-- Yellow files merged on a binary digest of five fields, partitioned by pickup date.
WITH stamped AS (
    SELECT unhex(md5(concat(COALESCE(CAST(VendorID AS VARCHAR), ''), COALESCE(CAST(tpep_pickup_datetime AS VARCHAR), ''),
                COALESCE(CAST(tpep_dropoff_datetime AS VARCHAR), ''), COALESCE(CAST(PULocationID AS VARCHAR), ''),
                COALESCE(CAST(DOLocationID AS VARCHAR), '')))) AS unique_row_id,
           file_name AS filename, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance, RatecodeID, store_and_fwd_flag,
           PULocationID, DOLocationID, payment_type, CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
           CAST(extra AS DECIMAL(38,9)) AS extra, CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
           CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount, CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
           CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
           CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
           CAST(congestion_surcharge AS DECIMAL(38,9)) AS congestion_surcharge,
           CAST(tpep_pickup_datetime AS DATE) AS pickup_date
    FROM yellow_trips
),
first_file AS (SELECT unique_row_id, MIN(filename) AS ff FROM stamped GROUP BY 1)
SELECT s.* FROM stamped s JOIN first_file f ON s.unique_row_id = f.unique_row_id AND s.filename = f.ff
