-- Player profiles per name.
SELECT json_extract_string(body, '$.name') AS name, COUNT(*) AS player_count
FROM api_responses WHERE endpoint = 'players' GROUP BY 1
