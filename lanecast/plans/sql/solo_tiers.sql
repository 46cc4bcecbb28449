-- The smallest entry position wins; between two lookups the newest one.
WITH firsts AS (
    SELECT puuid, upper(tier) AS tier,
        row_number() OVER (PARTITION BY puuid ORDER BY entry_pos, fetched_at DESC, upper(tier) NULLS LAST) AS nth
    FROM league_entries WHERE queue_type = 'RANKED_SOLO_5x5'
)
SELECT p.puuid, f.tier
FROM (SELECT DISTINCT puuid FROM league_entries) AS p
LEFT JOIN firsts AS f ON f.puuid = p.puuid AND f.nth = 1
