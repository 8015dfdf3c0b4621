-- Backfill of every yellow month: the same rows as loading month by month.
WITH stamped AS (
    SELECT md5(concat(COALESCE(CAST(VendorID AS VARCHAR), ''), COALESCE(CAST(tpep_pickup_datetime AS VARCHAR), ''),
                COALESCE(CAST(tpep_dropoff_datetime AS VARCHAR), ''), COALESCE(CAST(PULocationID AS VARCHAR), ''),
                COALESCE(CAST(DOLocationID AS VARCHAR), ''), COALESCE(CAST(fare_amount AS VARCHAR), ''),
                COALESCE(CAST(trip_distance AS VARCHAR), ''))) AS unique_row_id, file_name AS filename, CAST(VendorID AS VARCHAR) AS VendorID,
           tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           CAST(RatecodeID AS VARCHAR) AS RatecodeID, store_and_fwd_flag,
           CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID,
           payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge
    FROM yellow_trips
),
first_file AS (SELECT unique_row_id, MIN(filename) AS ff FROM stamped GROUP BY 1)
SELECT s.* FROM stamped s JOIN first_file f ON s.unique_row_id = f.unique_row_id AND s.filename = f.ff
