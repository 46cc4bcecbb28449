-- uses: lobby_profile_rows
SELECT * FROM lobby_profile_rows
