-- uses: player_rows
WITH capped AS (
    SELECT * FROM player_rows
    ORDER BY match_id COLLATE "binary", participant_pos, source_path COLLATE "binary"
    LIMIT 5000
)
SELECT count(*) AS rows, count(DISTINCT match_id) AS matches, count(DISTINCT puuid) AS players FROM capped
