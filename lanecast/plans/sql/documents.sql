-- uses: landed_json, queue_ids
-- Documents with their match id and header fields, before any level filter.
SELECT
    l.*,
    CASE
        WHEN json_type(l.payload, '$.metadata.matchId') = 'VARCHAR' THEN json_extract_string(l.payload, '$.metadata.matchId')
        ELSE l.file_stem
    END AS match_id,
    CASE WHEN json_type(l.payload, '$.info.gameCreation') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(l.payload, '$.info.gameCreation') AS BIGINT) END AS creation_or_null,
    CASE WHEN json_type(l.payload, '$.info.gameDuration') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(l.payload, '$.info.gameDuration') AS INTEGER) END AS duration_or_null,
    TRY_CAST(q.queue_text AS INTEGER) AS queue_or_null,
    TRY_CAST(q.queue_text AS BIGINT) AS queue_long_or_null,
    CASE WHEN json_type(l.payload, '$.info.gameVersion') = 'VARCHAR'
        THEN json_extract_string(l.payload, '$.info.gameVersion') END AS version_or_null
FROM landed_json AS l
LEFT JOIN queue_ids AS q ON q.source_path = l.source_path
WHERE l.reject_summary IS NULL
