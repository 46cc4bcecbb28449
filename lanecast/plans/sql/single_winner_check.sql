-- uses: team_rows
SELECT match_id, coalesce(sum(team_win), 0)::BIGINT AS winners
FROM team_rows WHERE queue_id = 420 GROUP BY match_id
HAVING coalesce(sum(team_win), 0) <> 1
