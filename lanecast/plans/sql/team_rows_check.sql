-- uses: team_rows
SELECT rows_per_match, count(*) AS matches
FROM (SELECT match_id, count(*) AS rows_per_match FROM team_rows GROUP BY match_id)
GROUP BY rows_per_match ORDER BY rows_per_match
