-- The event-time hour with the most tips.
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
)
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, SUM(tip_amount) AS total_tip
FROM timed GROUP BY 1 HAVING SUM(tip_amount) IS NOT NULL
ORDER BY total_tip DESC, window_start LIMIT 1
