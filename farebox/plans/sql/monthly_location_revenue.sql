-- Monthly revenue per pickup zone id and service from the raw trips.
WITH trips AS (
    SELECT PULocationID, lpep_pickup_datetime AS pickup_datetime, fare_amount, extra, mta_tax,
           tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           passenger_count, trip_distance, 'green' AS service_type
    FROM green_trips
    UNION ALL
    SELECT PULocationID, tpep_pickup_datetime, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           passenger_count, trip_distance, 'yellow'
    FROM yellow_trips
)
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month,
       service_type,
       SUM(fare_amount) AS revenue_monthly_fare, SUM(extra) AS revenue_monthly_extra,
       SUM(mta_tax) AS revenue_monthly_mta_tax, SUM(tip_amount) AS revenue_monthly_tip_amount,
       SUM(tolls_amount) AS revenue_monthly_tolls_amount,
       SUM(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       SUM(total_amount) AS revenue_monthly_total_amount,
       SUM(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       AVG(passenger_count) AS avg_monthly_passenger_count,
       AVG(trip_distance) AS avg_monthly_trip_distance
FROM trips GROUP BY 1, 2, 3
