-- Distinct vendors with drop-offs from 2023-03-01 to 2023-03-15.
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2023-03-01' AND DATE '2023-03-15'
