-- uses: documents
-- The first seed line's player, matched exactly against participant ids.
WITH target AS (
    SELECT regexp_replace(regexp_replace(line, '#.*$', ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS puuid
    FROM seed_lines ORDER BY line_id LIMIT 1
), hits AS (
    SELECT d.*, e.value AS p, CAST(e.key AS INTEGER) AS pos,
        row_number() OVER (PARTITION BY d.source_path ORDER BY CAST(e.key AS INTEGER)) AS nth
    FROM documents AS d,
        json_each(CASE WHEN d.reject_log IS NULL THEN d.payload ELSE '{"info":{"participants":[]}}' END, '$.info.participants') AS e,
        target
    WHERE d.exact_ext AND d.reject_log IS NULL
        AND json_type(e.value, '$.puuid') = 'VARCHAR' AND json_extract_string(e.value, '$.puuid') = target.puuid
)
SELECT
    match_id,
    coalesce(creation_or_null, 0) AS game_creation,
    coalesce(queue_long_or_null, 0) AS queue_id,
    coalesce(CASE WHEN json_type(p, '$.championName') = 'VARCHAR' THEN json_extract_string(p, '$.championName') END, '') AS champion_name,
    coalesce(CASE WHEN json_type(p, '$.teamPosition') = 'VARCHAR' THEN json_extract_string(p, '$.teamPosition') END, '') AS role,
    CASE WHEN json_type(p, '$.win') = 'BOOLEAN' AND json_extract_string(p, '$.win') = 'true' THEN 1 ELSE 0 END AS win,
    coalesce(CASE WHEN json_type(p, '$.kills') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(p, '$.kills') AS BIGINT) END, 0) AS kills,
    coalesce(CASE WHEN json_type(p, '$.deaths') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(p, '$.deaths') AS BIGINT) END, 0) AS deaths,
    coalesce(CASE WHEN json_type(p, '$.assists') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(p, '$.assists') AS BIGINT) END, 0) AS assists,
    coalesce(CASE WHEN json_type(p, '$.totalMinionsKilled') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(p, '$.totalMinionsKilled') AS BIGINT) END, 0)
        + coalesce(CASE WHEN json_type(p, '$.neutralMinionsKilled') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(p, '$.neutralMinionsKilled') AS BIGINT) END, 0) AS cs_total,
    coalesce(CASE WHEN json_type(p, '$.goldEarned') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(p, '$.goldEarned') AS BIGINT) END, 0) AS gold_earned,
    coalesce(CASE WHEN json_type(payload, '$.info.gameDuration') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload, '$.info.gameDuration') AS BIGINT) END, 0) AS game_duration
FROM hits
WHERE nth = 1
