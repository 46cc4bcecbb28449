-- uses: lobby_rows
SELECT * FROM lobby_rows
