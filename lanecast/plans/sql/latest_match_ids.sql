-- uses: match_listing, seed_set
SELECT puuid, rank::INTEGER AS rank, match_id, game_creation
FROM match_listing WHERE rank <= 20 AND puuid IN (SELECT puuid FROM seed_set)
