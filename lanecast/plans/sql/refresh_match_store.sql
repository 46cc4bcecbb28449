-- uses: documents
-- The store after a refresh with the files of December: of each match the
-- latest copy of the refresh, else the latest from before; then the smallest path.
WITH taken AS (
    SELECT match_id, source_path, landed_at::TIMESTAMP AS landed_at, payload, reject_team, landed_at::TIMESTAMP >= TIMESTAMP '2026-12-01' AS late
    FROM documents WHERE reject_player IS NULL
), copies AS (
    SELECT *, bool_or(NOT late) OVER (PARTITION BY match_id) AS known,
        row_number() OVER (PARTITION BY match_id ORDER BY late DESC, landed_at DESC, source_path COLLATE "binary") AS nth
    FROM taken
), teams AS (
    SELECT c.match_id, count(*) AS n
    FROM copies AS c, json_each(CASE WHEN c.reject_team IS NULL THEN c.payload ELSE '{"info":{"teams":[]}}' END, '$.info.teams') AS t
    WHERE c.nth = 1 AND c.reject_team IS NULL AND json_type(t.value, '$.teamId') IN ('BIGINT', 'UBIGINT')
    GROUP BY c.match_id
)
SELECT c.match_id, c.source_path, c.landed_at,
    CASE WHEN NOT c.known THEN 'added' WHEN c.late THEN 'replaced' ELSE 'kept' END AS change,
    json_array_length(c.payload, '$.info.participants')::BIGINT AS player_rows, coalesce(t.n, 0)::BIGINT AS team_rows
FROM copies AS c
LEFT JOIN teams AS t ON t.match_id = c.match_id
WHERE c.nth = 1
