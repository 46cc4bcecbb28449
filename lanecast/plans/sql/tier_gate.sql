-- uses: seed_set, solo_tiers
SELECT s.puuid, t.tier, (t.tier IS NULL OR t.tier IN ('GOLD', 'PLATINUM', 'EMERALD')) AS passes
FROM seed_set AS s
LEFT JOIN solo_tiers AS t ON t.puuid = s.puuid
