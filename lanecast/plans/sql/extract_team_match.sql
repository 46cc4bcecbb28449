-- uses: team_rows
SELECT * FROM team_rows
