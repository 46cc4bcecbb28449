-- uses: archive_documents
SELECT a.match_id, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$') AS puuid, a.creation_or_null AS game_creation
FROM archive_documents AS a,
    json_each(CASE WHEN json_type(a.payload, '$.metadata.participants') = 'ARRAY' THEN a.payload ELSE '{"metadata":{"participants":[]}}' END,
              '$.metadata.participants') AS e
WHERE e.type = 'VARCHAR'
