-- uses: player_rows
SELECT count(*) AS rows, count(DISTINCT match_id) AS matches, count(DISTINCT puuid) AS players FROM player_rows
