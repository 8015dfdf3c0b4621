-- Best month per zone for green trips in 2022.
WITH unioned AS (
    SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
           PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
           lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
           store_and_fwd_flag, passenger_count, CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
           trip_type, CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount,
           CAST(extra AS DECIMAL(18,3)) AS extra, CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax,
           CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
           CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
           CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee,
           CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
           CAST(total_amount AS DECIMAL(18,3)) AS total_amount, payment_type,
           'Green' AS service_type
    FROM green_trips WHERE VendorID IS NOT NULL
    UNION ALL
    SELECT CAST(VendorID AS INTEGER), CAST(RatecodeID AS INTEGER), PULocationID, DOLocationID,
           tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, passenger_count,
           CAST(trip_distance AS DECIMAL(18,3)), 1, CAST(fare_amount AS DECIMAL(18,3)),
           CAST(extra AS DECIMAL(18,3)), CAST(mta_tax AS DECIMAL(18,3)),
           CAST(tip_amount AS DECIMAL(18,3)), CAST(tolls_amount AS DECIMAL(18,3)),
           CAST(0 AS DECIMAL(18,3)), CAST(improvement_surcharge AS DECIMAL(18,3)),
           CAST(total_amount AS DECIMAL(18,3)), payment_type, 'Yellow'
    FROM yellow_trips WHERE VendorID IS NOT NULL
),
labelled AS (
    SELECT md5(concat_ws('-', COALESCE(CAST(vendor_id AS VARCHAR), '_null_'),
                         COALESCE(CAST(pickup_datetime AS VARCHAR), '_null_'),
                         COALESCE(CAST(pickup_location_id AS VARCHAR), '_null_'),
                         COALESCE(service_type, '_null_'))) AS trip_id,
           * REPLACE (COALESCE(payment_type, 0) AS payment_type),
           CASE COALESCE(payment_type, 0) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
                WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
                WHEN 6 THEN 'Voided' ELSE 'Unknown' END AS payment_type_description
    FROM unioned
),
clean AS (
    SELECT trip_id, vendor_id, service_type, rate_code_id, pickup_location_id,
           dropoff_location_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag,
           passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type,
           payment_type_description
    FROM (SELECT *, row_number() OVER (
              PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
              ORDER BY dropoff_datetime ASC NULLS LAST, rate_code_id ASC NULLS LAST,
                       dropoff_location_id ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
                       passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
                       trip_type ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST,
                       mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST,
                       tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST,
                       improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST,
                       payment_type ASC NULLS LAST) AS rn
          FROM labelled)
    WHERE rn = 1
),
fact AS (
    SELECT c.trip_id, c.vendor_id, c.service_type, c.rate_code_id, c.pickup_location_id,
           pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, c.dropoff_location_id,
           dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, c.pickup_datetime,
           c.dropoff_datetime, c.store_and_fwd_flag, c.passenger_count, c.trip_distance,
           c.trip_type,
           date_diff('minute', date_trunc('minute', c.pickup_datetime),
                     date_trunc('minute', c.dropoff_datetime)) AS trip_duration_minutes,
           c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee,
           c.improvement_surcharge, c.total_amount, c.payment_type, c.payment_type_description
    FROM clean c
    LEFT JOIN taxi_zones pz ON c.pickup_location_id = pz.LocationID
    LEFT JOIN taxi_zones dz ON c.dropoff_location_id = dz.LocationID
),
mart AS (
    SELECT COALESCE(pickup_zone, 'Unknown Zone') AS pickup_zone,
           CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
           SUM(fare_amount) AS revenue_monthly_fare, SUM(extra) AS revenue_monthly_extra,
           SUM(mta_tax) AS revenue_monthly_mta_tax, SUM(tip_amount) AS revenue_monthly_tip_amount,
           SUM(tolls_amount) AS revenue_monthly_tolls_amount,
           SUM(ehail_fee) AS revenue_monthly_ehail_fee,
           SUM(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
           SUM(total_amount) AS revenue_monthly_total_amount, COUNT(*) AS total_monthly_trips,
           AVG(passenger_count) AS avg_monthly_passenger_count,
           AVG(CAST(trip_distance AS DOUBLE)) AS avg_monthly_trip_distance
    FROM fact GROUP BY 1, 2, 3
)
SELECT CAST(year(revenue_month) AS INTEGER) AS revenue_year, pickup_zone, service_type,
       MAX(revenue_monthly_total_amount) AS max_monthly_total
FROM mart WHERE service_type = 'Green' AND revenue_month BETWEEN DATE '2022-01-01' AND DATE '2022-12-01'
GROUP BY 1, 2, 3
