-- uses: match_files, player_rows
-- Pairs of players with five or more ranked games in one team.  Of a match's
-- copies, the smallest path counts.
WITH copies AS (
    SELECT match_id, min(source_path COLLATE "binary") AS source_path FROM documents WHERE reject_player IS NULL GROUP BY match_id
), rows AS (
    SELECT p.match_id, p.team_id, p.puuid, p.win FROM player_rows AS p
    JOIN copies AS c ON c.match_id = p.match_id AND c.source_path = p.source_path
    WHERE p.queue_id = 420
), teams AS (
    SELECT match_id, team_id, bool_or(win) AS won FROM rows GROUP BY match_id, team_id
), members AS (
    SELECT DISTINCT r.match_id, r.team_id, r.puuid, t.won FROM rows AS r
    JOIN teams AS t ON t.match_id = r.match_id AND t.team_id = r.team_id WHERE r.puuid <> ''
), pairs AS (
    SELECT a.puuid AS puuid_a, b.puuid AS puuid_b, count(*) AS games, count(*) FILTER (a.won) AS wins
    FROM members AS a JOIN members AS b ON b.match_id = a.match_id AND b.team_id = a.team_id AND b.puuid > a.puuid
    GROUP BY a.puuid, b.puuid HAVING count(*) >= 5
), against AS (
    SELECT a.puuid AS puuid_a, b.puuid AS puuid_b, count(DISTINCT a.match_id) AS games
    FROM members AS a JOIN members AS b ON b.match_id = a.match_id AND b.team_id <> a.team_id AND b.puuid > a.puuid
    GROUP BY a.puuid, b.puuid
), apart AS (
    SELECT p.puuid_a, p.puuid_b, avg(CASE WHEN m.won THEN 1.0 ELSE 0.0 END)::DOUBLE AS win_rate
    FROM pairs AS p JOIN members AS m ON m.puuid IN (p.puuid_a, p.puuid_b)
    WHERE NOT EXISTS (
        SELECT 1 FROM members AS o WHERE o.match_id = m.match_id AND o.team_id = m.team_id
            AND o.puuid = CASE WHEN m.puuid = p.puuid_a THEN p.puuid_b ELSE p.puuid_a END
    )
    GROUP BY p.puuid_a, p.puuid_b
)
SELECT p.puuid_a, p.puuid_b, p.games AS games_together, p.wins AS wins_together, coalesce(g.games, 0) AS games_against,
    (p.wins / p.games)::DOUBLE AS win_rate_together, a.win_rate AS win_rate_apart
FROM pairs AS p
LEFT JOIN against AS g ON g.puuid_a = p.puuid_a AND g.puuid_b = p.puuid_b
LEFT JOIN apart AS a ON a.puuid_a = p.puuid_a AND a.puuid_b = p.puuid_b
