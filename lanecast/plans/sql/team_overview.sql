-- uses: team_rows
SELECT count(*) AS rows, count(DISTINCT match_id) AS matches FROM team_rows
