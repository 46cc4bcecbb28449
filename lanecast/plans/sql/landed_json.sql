-- Landing files whose name ends in .json (any case), with the first reason
-- each extraction level rejects the document, NULL when it is accepted.
SELECT
    source_path,
    landed_at,
    payload,
    regexp_replace(regexp_extract(source_path, '[^/]*$'), '\.[^.]*$', '') AS file_stem,
    source_path LIKE '%.json' AS exact_ext,
    CASE
        WHEN regexp_matches(payload, '^\s*$') THEN 'empty'
        WHEN NOT json_valid(payload) THEN 'not_json'
        WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(payload, '$.metadata') IS NULL THEN 'no_metadata'
        WHEN coalesce(json_type(payload, '$.info'), '') <> 'OBJECT' THEN 'no_info'
        WHEN coalesce(json_type(payload, '$.info.participants'), '') <> 'ARRAY' THEN 'no_participants'
    END AS reject_player,
    CASE
        WHEN regexp_matches(payload, '^\s*$') THEN 'empty'
        WHEN NOT json_valid(payload) THEN 'not_json'
        WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(payload, '$.metadata') IS NULL THEN 'no_metadata'
        WHEN coalesce(json_type(payload, '$.info'), '') <> 'OBJECT' THEN 'no_info'
        WHEN coalesce(json_type(payload, '$.info.participants'), '') <> 'ARRAY' THEN 'no_participants'
        WHEN coalesce(json_type(payload, '$.info.teams'), '') <> 'ARRAY' THEN 'no_teams'
    END AS reject_team,
    CASE
        WHEN regexp_matches(payload, '^\s*$') THEN 'empty'
        WHEN NOT json_valid(payload) THEN 'not_json'
        WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
        WHEN coalesce(json_type(payload, '$.info'), '') <> 'OBJECT' THEN 'no_info'
        WHEN coalesce(json_type(payload, '$.info.participants'), '') <> 'ARRAY' THEN 'no_participants'
    END AS reject_log,
    CASE
        WHEN regexp_matches(payload, '^\s*$') THEN 'empty'
        WHEN NOT json_valid(payload) THEN 'not_json'
        WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
        WHEN coalesce(json_type(payload, '$.info'), '') <> 'OBJECT' THEN 'no_info'
    END AS reject_summary
FROM match_files
WHERE lower(source_path) LIKE '%.json'
