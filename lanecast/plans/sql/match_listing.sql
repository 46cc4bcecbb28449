-- uses: unique_edges
-- Every player's 100 newest stored matches, missing times last, then by id.
SELECT * FROM (
    SELECT puuid, match_id, game_creation,
        row_number() OVER (PARTITION BY puuid ORDER BY game_creation DESC NULLS LAST, match_id COLLATE "binary") AS rank
    FROM unique_edges
) WHERE rank <= 100
