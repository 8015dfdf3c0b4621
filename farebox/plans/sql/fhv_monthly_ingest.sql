-- Every for-hire row, values unchanged.
SELECT * FROM fhv_trips
