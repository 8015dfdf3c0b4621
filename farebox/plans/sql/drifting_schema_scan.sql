-- Every for-hire row aligned by column name; the 2022 files carry no SR_Flag.
SELECT * REPLACE (CASE WHEN file_name LIKE 'fhv_tripdata_2022-%' THEN NULL ELSE SR_Flag END AS SR_Flag)
FROM fhv_trips
