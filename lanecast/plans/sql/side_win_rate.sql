-- uses: player_rows
SELECT team_id, avg(CASE WHEN win THEN 1.0 ELSE 0.0 END)::DOUBLE AS win_rate
FROM player_rows WHERE queue_id = 420 GROUP BY team_id ORDER BY team_id
