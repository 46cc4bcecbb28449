-- uses: documents
SELECT json_extract_string(e.value, '$.championName') AS champion_name, count(*) AS picks
FROM documents AS d,
    json_each(CASE WHEN json_type(d.payload, '$.info.participants') = 'ARRAY' THEN d.payload ELSE '{"info":{"participants":[]}}' END,
              '$.info.participants') AS e
WHERE d.exact_ext AND json_type(e.value, '$.championName') = 'VARCHAR'
GROUP BY 1
ORDER BY picks DESC, champion_name COLLATE "binary"
LIMIT 10
