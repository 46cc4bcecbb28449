-- uses: player_rows
WITH base AS (
    SELECT * FROM player_rows WHERE queue_id = 420 AND role IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
)
SELECT a.match_id, a.puuid, a.role, a.team_id, b.puuid AS opp_puuid,
    a.gold_earned::BIGINT - b.gold_earned AS gold_diff,
    a.total_cs::BIGINT - b.total_cs AS cs_diff,
    a.vision_score::BIGINT - b.vision_score AS vision_diff
FROM base AS a
LEFT JOIN base AS b
    ON b.match_id = a.match_id AND b.role = a.role AND b.team_id = CASE WHEN a.team_id = 100 THEN 200 ELSE 100 END
