-- uses: player_profiles
SELECT column_name, nulls FROM (
    UNPIVOT (
        SELECT
            count(*) - count(recent_winrate) AS recent_winrate,
            count(*) - count(recent_avg_kills) AS recent_avg_kills,
            count(*) - count(recent_avg_deaths) AS recent_avg_deaths,
            count(*) - count(recent_avg_assists) AS recent_avg_assists,
            count(*) - count(recent_avg_gold_per_min) AS recent_avg_gold_per_min,
            count(*) - count(recent_avg_damage_per_min) AS recent_avg_damage_per_min,
            count(*) - count(recent_avg_vision_score_per_min) AS recent_avg_vision_score_per_min,
            count(*) - count(recent_avg_cs_per_min) AS recent_avg_cs_per_min,
            count(*) - count(recent_avg_game_duration) AS recent_avg_game_duration
        FROM player_profiles
    ) ON COLUMNS(*) INTO NAME column_name VALUE nulls
)
ORDER BY nulls DESC, column_name
LIMIT 10
