-- uses: player_rows
SELECT champion_name, count(*) AS games, avg(CASE WHEN win THEN 1.0 ELSE 0.0 END)::DOUBLE AS win_rate
FROM player_rows GROUP BY champion_name
ORDER BY games DESC, champion_name COLLATE "binary"
LIMIT 10
