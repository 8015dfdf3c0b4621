-- Yellow trips with year and month taken from their monthly file name.
SELECT * EXCLUDE (file_name),
       CAST(substr(file_name, 17, 4) AS INTEGER) AS year, CAST(substr(file_name, 22, 2) AS INTEGER) AS month
FROM yellow_trips
