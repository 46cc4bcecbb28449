-- uses: archive_documents
SELECT DISTINCT a.match_id
FROM archive_documents AS a,
    json_each(a.payload, '$.info.participants') AS e
WHERE upper(coalesce(
        CASE WHEN json_type(e.value, '$.teamPosition') = 'VARCHAR' THEN json_extract_string(e.value, '$.teamPosition') END,
        CASE WHEN json_type(e.value, '$.individualPosition') = 'VARCHAR' THEN json_extract_string(e.value, '$.individualPosition') END
    )) IN ('JUNGLE', 'UTILITY')
