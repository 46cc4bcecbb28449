-- uses: player_rows
WITH recent AS (
    SELECT *, dense_rank() OVER (PARTITION BY puuid, role ORDER BY game_creation DESC) AS recency
    FROM player_rows
    WHERE queue_id = 420 AND role IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
)
SELECT
    puuid, role,
    count(*) AS games_used,
    avg(CASE WHEN win THEN 1.0 ELSE 0.0 END)::DOUBLE AS recent_winrate,
    avg(kills)::DOUBLE AS recent_avg_kills,
    avg(deaths)::DOUBLE AS recent_avg_deaths,
    avg(assists)::DOUBLE AS recent_avg_assists,
    avg(gold_per_min) AS recent_avg_gold_per_min,
    avg(damage_per_min) AS recent_avg_damage_per_min,
    avg(vision_score_per_min) AS recent_avg_vision_score_per_min,
    avg(CASE WHEN game_duration > 0 THEN total_cs * 60.0 / game_duration END)::DOUBLE AS recent_avg_cs_per_min,
    avg(game_duration)::DOUBLE AS recent_avg_game_duration
FROM recent
WHERE recency <= 10
GROUP BY puuid, role
HAVING count(*) >= 5
