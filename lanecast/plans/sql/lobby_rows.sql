-- uses: player_rows, team_rows
-- Both line-ups of every ranked team row, written with one join per slot.
WITH ranked AS (
    SELECT * FROM player_rows WHERE queue_id = 420
), keys AS (
    SELECT DISTINCT match_id, team_id FROM ranked
), firsts AS (
    SELECT match_id, team_id, role, champion_id, puuid FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, team_id, role
                                     ORDER BY participant_pos, source_path COLLATE "binary") AS nth
        FROM ranked WHERE role IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
    ) WHERE nth = 1
), rosters AS (
    SELECT k.match_id, k.team_id,
        t.champion_id AS top_c, t.puuid AS top_p, j.champion_id AS jungle_c, j.puuid AS jungle_p,
        m.champion_id AS middle_c, m.puuid AS middle_p, b.champion_id AS bottom_c, b.puuid AS bottom_p,
        u.champion_id AS utility_c, u.puuid AS utility_p
    FROM keys AS k
    LEFT JOIN firsts AS t ON t.match_id = k.match_id AND t.team_id = k.team_id AND t.role = 'TOP'
    LEFT JOIN firsts AS j ON j.match_id = k.match_id AND j.team_id = k.team_id AND j.role = 'JUNGLE'
    LEFT JOIN firsts AS m ON m.match_id = k.match_id AND m.team_id = k.team_id AND m.role = 'MIDDLE'
    LEFT JOIN firsts AS b ON b.match_id = k.match_id AND b.team_id = k.team_id AND b.role = 'BOTTOM'
    LEFT JOIN firsts AS u ON u.match_id = k.match_id AND u.team_id = k.team_id AND u.role = 'UTILITY'
)
SELECT tr.match_id, tr.queue_id, tr.team_id::INTEGER AS team_id, tr.team_side, tr.team_win,
    a.top_c AS ally_top_champion_id, a.top_p AS ally_top_puuid,
    a.jungle_c AS ally_jungle_champion_id, a.jungle_p AS ally_jungle_puuid,
    a.middle_c AS ally_middle_champion_id, a.middle_p AS ally_middle_puuid,
    a.bottom_c AS ally_bottom_champion_id, a.bottom_p AS ally_bottom_puuid,
    a.utility_c AS ally_utility_champion_id, a.utility_p AS ally_utility_puuid,
    e.top_c AS enemy_top_champion_id, e.top_p AS enemy_top_puuid,
    e.jungle_c AS enemy_jungle_champion_id, e.jungle_p AS enemy_jungle_puuid,
    e.middle_c AS enemy_middle_champion_id, e.middle_p AS enemy_middle_puuid,
    e.bottom_c AS enemy_bottom_champion_id, e.bottom_p AS enemy_bottom_puuid,
    e.utility_c AS enemy_utility_champion_id, e.utility_p AS enemy_utility_puuid
FROM team_rows AS tr
JOIN rosters AS a ON a.match_id = tr.match_id AND a.team_id = tr.team_id
LEFT JOIN rosters AS e ON e.match_id = tr.match_id AND e.team_id = CASE WHEN tr.team_id = 100 THEN 200 ELSE 100 END
WHERE tr.queue_id = 420
