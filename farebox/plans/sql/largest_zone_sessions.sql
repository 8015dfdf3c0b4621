-- The five largest pickup-zone sessions (a gap over 5 minutes starts a new one).
WITH green AS (
    SELECT CAST(json_extract_string(payload, '$.lpep_pickup_datetime') AS VARCHAR) AS pickup_text,
           TRY_CAST(json_extract_string(payload, '$.PULocationID') AS INTEGER) AS PULocationID,
           TRY_CAST(json_extract_string(payload, '$.tip_amount') AS DOUBLE) AS tip_amount,
           TRY_CAST(json_extract_string(payload, '$.trip_distance') AS DOUBLE) AS trip_distance
    FROM trip_messages
    WHERE topic = 'green-trips' AND payload IS NOT NULL AND json_valid(payload)
      AND json_type(payload) = 'OBJECT'
),
timed AS (
    SELECT *, try_strptime(pickup_text, '%Y-%m-%d %H:%M:%S') AS event_time FROM green
    WHERE length(pickup_text) = 19 AND try_strptime(pickup_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 5 MINUTE
                   THEN 1 ELSE 0 END AS starts
    FROM timed WINDOW w AS (PARTITION BY PULocationID ORDER BY event_time)
),
numbered AS (
    SELECT *, SUM(starts) OVER (PARTITION BY PULocationID ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT MIN(event_time) AS window_start, MAX(event_time) + INTERVAL 5 MINUTE AS window_end, PULocationID, COUNT(*) AS num_trips
FROM numbered GROUP BY PULocationID, session
ORDER BY num_trips DESC, window_start, PULocationID NULLS LAST LIMIT 5
