-- Fate of each file's rows: without a vendor, surviving as the trip of its key, or a duplicate of it.
WITH trips AS (
    SELECT 'Green' AS service_type, file_name, VendorID, PULocationID, lpep_pickup_datetime AS pickup,
           lpep_dropoff_datetime AS dropoff FROM green_trips
    UNION ALL
    SELECT 'Yellow', file_name, VendorID, PULocationID, tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY service_type, VendorID, pickup, PULocationID
                                 ORDER BY dropoff ASC NULLS LAST, file_name) AS place FROM trips
)
SELECT service_type, file_name, count(*) AS raw_rows, count(*) FILTER (VendorID IS NULL) AS no_vendor_rows,
       count(*) FILTER (VendorID IS NOT NULL AND place > 1) AS duplicate_rows,
       count(*) FILTER (VendorID IS NOT NULL AND place = 1) AS fact_trips
FROM ranked GROUP BY ALL
