-- uses: team_rows
SELECT team_side, count(*) AS teams, avg(team_win)::DOUBLE AS win_rate
FROM team_rows WHERE queue_id = 420 GROUP BY team_side ORDER BY team_side
