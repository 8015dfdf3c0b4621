-- Every ride message with its pickup instant from epoch milliseconds.
SELECT TRY_CAST(json_extract_string(payload, '$.PULocationID') AS INTEGER) AS PULocationID,
       TRY_CAST(json_extract_string(payload, '$.DOLocationID') AS INTEGER) AS DOLocationID,
       TRY_CAST(json_extract_string(payload, '$.trip_distance') AS DOUBLE) AS trip_distance,
       TRY_CAST(json_extract_string(payload, '$.total_amount') AS DOUBLE) AS total_amount,
       make_timestamp(TRY_CAST(json_extract_string(payload, '$.tpep_pickup_datetime') AS BIGINT) * 1000) AS pickup_datetime
FROM trip_messages WHERE topic = 'rides'
