-- One row per author of each book.
WITH books AS (
    SELECT response_id, k AS bib_key, json_extract(body, '$."' || k || '"') AS b
    FROM (SELECT response_id, body, unnest(json_keys(body)) AS k
          FROM api_responses WHERE endpoint = 'books')
)
SELECT response_id, bib_key, CAST(pos AS INTEGER) AS position,
       json_extract_string(b, '$.authors[' || pos || '].name') AS name
FROM (SELECT *, unnest(range(CAST(json_array_length(b, '$.authors') AS BIGINT))) AS pos FROM books)
