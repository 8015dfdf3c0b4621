-- Records of each feed's successful pages before its first empty page.
WITH ok AS (
    SELECT * FROM api_responses WHERE endpoint = 'trips' AND status = 200
),
pages AS (
    SELECT resource, page, body FROM (
        SELECT *, row_number() OVER (PARTITION BY resource, page ORDER BY fetched_at, response_id) AS rn
        FROM ok) WHERE rn = 1
),
first_empty AS (
    SELECT resource, MIN(page) AS fe FROM pages WHERE json_array_length(body) = 0 GROUP BY resource
),
kept AS (
    SELECT p.* FROM pages p LEFT JOIN first_empty f USING (resource)
    WHERE f.fe IS NULL OR p.page < f.fe
),
records AS (
    SELECT resource AS feed, page, pos, json_extract(body, '$[' || pos || ']') AS r
    FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM kept)
),
rides AS (
    SELECT feed, CAST(page AS INTEGER) AS page, CAST(pos AS INTEGER) AS position,
           json_extract_string(r, '$.vendor_name') AS vendor_name,
           try_strptime(json_extract_string(r, '$.Trip_Pickup_DateTime'), '%Y-%m-%d %H:%M:%S') AS trip_pickup_date_time,
           try_strptime(json_extract_string(r, '$.Trip_Dropoff_DateTime'), '%Y-%m-%d %H:%M:%S') AS trip_dropoff_date_time,
           TRY_CAST(json_extract_string(r, '$.Passenger_Count') AS BIGINT) AS passenger_count,
           TRY_CAST(json_extract_string(r, '$.Trip_Distance') AS DOUBLE) AS trip_distance,
           json_extract_string(r, '$.Payment_Type') AS payment_type,
           TRY_CAST(json_extract_string(r, '$.Fare_Amt') AS DOUBLE) AS fare_amt,
           TRY_CAST(json_extract_string(r, '$.Tip_Amt') AS DOUBLE) AS tip_amt,
           TRY_CAST(json_extract_string(r, '$.Total_Amt') AS DOUBLE) AS total_amt
    FROM records
)
SELECT * FROM rides
