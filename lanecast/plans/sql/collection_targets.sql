-- uses: match_files, player_rows, lobby_profile_rows
-- Players without a profile in the role they fill, and the lobby rows that wait
-- for them, some of which wait for nobody else.
WITH numbered AS (
    SELECT row_number() OVER () AS row_id, * FROM lobby_profile_rows
), slots AS (
    SELECT row_id, 'TOP' AS role, ally_top_puuid AS puuid, ally_top_recent_games AS games FROM numbered
    UNION ALL SELECT row_id, 'JUNGLE' AS role, ally_jungle_puuid AS puuid, ally_jungle_recent_games AS games FROM numbered
    UNION ALL SELECT row_id, 'MIDDLE' AS role, ally_middle_puuid AS puuid, ally_middle_recent_games AS games FROM numbered
    UNION ALL SELECT row_id, 'BOTTOM' AS role, ally_bottom_puuid AS puuid, ally_bottom_recent_games AS games FROM numbered
    UNION ALL SELECT row_id, 'UTILITY' AS role, ally_utility_puuid AS puuid, ally_utility_recent_games AS games FROM numbered
    UNION ALL SELECT row_id, 'TOP' AS role, enemy_top_puuid AS puuid, enemy_top_recent_games AS games FROM numbered
    UNION ALL SELECT row_id, 'JUNGLE' AS role, enemy_jungle_puuid AS puuid, enemy_jungle_recent_games AS games FROM numbered
    UNION ALL SELECT row_id, 'MIDDLE' AS role, enemy_middle_puuid AS puuid, enemy_middle_recent_games AS games FROM numbered
    UNION ALL SELECT row_id, 'BOTTOM' AS role, enemy_bottom_puuid AS puuid, enemy_bottom_recent_games AS games FROM numbered
    UNION ALL SELECT row_id, 'UTILITY' AS role, enemy_utility_puuid AS puuid, enemy_utility_recent_games AS games FROM numbered
), waiting AS (
    SELECT DISTINCT row_id, role, coalesce(puuid, '') AS puuid FROM slots WHERE games IS NULL
), sizes AS (
    SELECT row_id, count(*) AS n FROM waiting GROUP BY row_id
), played AS (
    SELECT puuid, role, count(*) AS games FROM player_rows WHERE queue_id = 420 GROUP BY puuid, role
)
SELECT w.puuid, w.role, any_value(p.games) AS games, 5 - any_value(p.games) AS games_missing,
    count(*) AS open_rows, count(*) FILTER (s.n = 1) AS rows_completed
FROM waiting AS w
JOIN sizes AS s ON s.row_id = w.row_id
JOIN played AS p ON p.puuid = w.puuid AND p.role = w.role
WHERE w.puuid <> ''
GROUP BY w.puuid, w.role
