-- uses: participation_edges
-- One edge per (player, match), at its smallest position.
SELECT puuid, match_id, min(pos) AS pos, any_value(game_creation) AS game_creation
FROM participation_edges GROUP BY puuid, match_id
