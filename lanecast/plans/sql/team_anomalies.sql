-- uses: team_rows
SELECT match_id, count(*) AS rows, count(DISTINCT team_id) AS teams
FROM team_rows GROUP BY match_id
HAVING count(*) <> 2 OR count(DISTINCT team_id) <> 2
