-- uses: player_rows
SELECT role, count(*) AS games FROM player_rows GROUP BY role ORDER BY games DESC, role COLLATE "binary"
