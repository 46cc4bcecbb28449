-- uses: match_files, player_rows, player_profiles
-- Profiles over all files, and which of their games landed in December.
WITH landed AS (
    SELECT p.*, f.landed_at::TIMESTAMP >= TIMESTAMP '2026-12-01' AS late FROM player_rows AS p
    JOIN match_files AS f ON f.source_path = p.source_path
    WHERE p.queue_id = 420 AND p.role IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
), recent AS (
    SELECT *, dense_rank() OVER (PARTITION BY puuid, role ORDER BY game_creation DESC) AS recency FROM landed
), fresh AS (
    SELECT puuid, role, count(*) FILTER (late) AS new_games FROM recent WHERE recency <= 10 GROUP BY puuid, role
), early AS (
    SELECT puuid, role FROM landed WHERE NOT late GROUP BY puuid, role HAVING count(*) >= 5
)
SELECT p.puuid, p.role, CASE WHEN e.puuid IS NULL THEN 'added' WHEN n.new_games > 0 THEN 'updated' ELSE 'kept' END AS change,
    n.new_games, p.* EXCLUDE (puuid, role)
FROM player_profiles AS p
JOIN fresh AS n ON n.puuid = p.puuid AND n.role = p.role
LEFT JOIN early AS e ON e.puuid = p.puuid AND e.role = p.role
