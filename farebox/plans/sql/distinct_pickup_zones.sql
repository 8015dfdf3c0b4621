-- Distinct pickup zone ids of yellow trips.
SELECT DISTINCT PULocationID FROM yellow_trips
