-- One row per book of the books responses.
WITH books AS (
    SELECT response_id, k AS bib_key, json_extract(body, '$."' || k || '"') AS b
    FROM (SELECT response_id, body, unnest(json_keys(body)) AS k
          FROM api_responses WHERE endpoint = 'books')
)
SELECT response_id, bib_key, json_extract_string(b, '$.title') AS title,
       TRY_CAST(json_extract_string(b, '$.number_of_pages') AS BIGINT) AS number_of_pages,
       json_extract_string(b, '$.publish_date') AS publish_date
FROM books
