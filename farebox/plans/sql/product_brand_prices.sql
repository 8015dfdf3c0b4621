-- Average numeric price per brand value, two decimals, half up.
WITH products AS (
    SELECT response_id, pos, json_extract(body, '$.products[' || pos || ']') AS p
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.products') AS BIGINT))) AS pos
          FROM api_responses WHERE endpoint = 'products')
),
picked AS (
    SELECT response_id, CAST(pos AS INTEGER) AS position,
           CASE WHEN json_exists(p, '$.brand') THEN
                CASE WHEN json_type(p, '$.brand') = 'VARCHAR' THEN json_extract_string(p, '$.brand')
                     WHEN json_type(p, '$.brand') = 'NULL' THEN NULL
                     ELSE CAST(json_extract(p, '$.brand') AS VARCHAR) END
                ELSE 'N/A' END AS brand,
           CASE WHEN json_exists(p, '$.price') THEN
                CASE WHEN json_type(p, '$.price') = 'VARCHAR' THEN json_extract_string(p, '$.price')
                     WHEN json_type(p, '$.price') = 'NULL' THEN NULL
                     ELSE CAST(json_extract(p, '$.price') AS VARCHAR) END
                ELSE 'N/A' END AS price
    FROM products
)
SELECT brand,
       -- exact half-up rounding of the decimal mean, in integer micro-units
       CAST(CASE WHEN COUNT(TRY_CAST(price AS DECIMAL(38,6))) > 0 THEN
            ((SUM(CAST(TRY_CAST(price AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 2
              + COUNT(TRY_CAST(price AS DECIMAL(38,6))) * 10000)
             // (COUNT(TRY_CAST(price AS DECIMAL(38,6))) * 20000)) END AS DECIMAL(20,0)) / 100 AS avg_price
FROM picked GROUP BY brand
