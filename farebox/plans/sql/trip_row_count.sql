-- Rows of each raw trip table.
SELECT 'yellow_trips' AS source, COUNT(*) AS row_count FROM yellow_trips
UNION ALL SELECT 'green_trips', COUNT(*) FROM green_trips
UNION ALL SELECT 'fhv_trips', COUNT(*) FROM fhv_trips
