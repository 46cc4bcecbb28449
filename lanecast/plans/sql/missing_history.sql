-- uses: lobby_profile_rows
SELECT count(*) AS rows, 50 AS history_columns,
    count(*) FILTER (WHERE ally_top_recent_games IS NULL OR ally_top_recent_winrate IS NULL OR ally_top_recent_gold_per_min IS NULL OR ally_top_recent_damage_per_min IS NULL OR ally_top_recent_vision_per_min IS NULL OR enemy_top_recent_games IS NULL OR enemy_top_recent_winrate IS NULL OR enemy_top_recent_gold_per_min IS NULL OR enemy_top_recent_damage_per_min IS NULL OR enemy_top_recent_vision_per_min IS NULL OR ally_jungle_recent_games IS NULL OR ally_jungle_recent_winrate IS NULL OR ally_jungle_recent_gold_per_min IS NULL OR ally_jungle_recent_damage_per_min IS NULL OR ally_jungle_recent_vision_per_min IS NULL OR enemy_jungle_recent_games IS NULL OR enemy_jungle_recent_winrate IS NULL OR enemy_jungle_recent_gold_per_min IS NULL OR enemy_jungle_recent_damage_per_min IS NULL OR enemy_jungle_recent_vision_per_min IS NULL OR ally_middle_recent_games IS NULL OR ally_middle_recent_winrate IS NULL OR ally_middle_recent_gold_per_min IS NULL OR ally_middle_recent_damage_per_min IS NULL OR ally_middle_recent_vision_per_min IS NULL OR enemy_middle_recent_games IS NULL OR enemy_middle_recent_winrate IS NULL OR enemy_middle_recent_gold_per_min IS NULL OR enemy_middle_recent_damage_per_min IS NULL OR enemy_middle_recent_vision_per_min IS NULL OR ally_bottom_recent_games IS NULL OR ally_bottom_recent_winrate IS NULL OR ally_bottom_recent_gold_per_min IS NULL OR ally_bottom_recent_damage_per_min IS NULL OR ally_bottom_recent_vision_per_min IS NULL OR enemy_bottom_recent_games IS NULL OR enemy_bottom_recent_winrate IS NULL OR enemy_bottom_recent_gold_per_min IS NULL OR enemy_bottom_recent_damage_per_min IS NULL OR enemy_bottom_recent_vision_per_min IS NULL OR ally_utility_recent_games IS NULL OR ally_utility_recent_winrate IS NULL OR ally_utility_recent_gold_per_min IS NULL OR ally_utility_recent_damage_per_min IS NULL OR ally_utility_recent_vision_per_min IS NULL OR enemy_utility_recent_games IS NULL OR enemy_utility_recent_winrate IS NULL OR enemy_utility_recent_gold_per_min IS NULL OR enemy_utility_recent_damage_per_min IS NULL OR enemy_utility_recent_vision_per_min IS NULL) AS rows_missing,
    CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE ally_top_recent_games IS NULL OR ally_top_recent_winrate IS NULL OR ally_top_recent_gold_per_min IS NULL OR ally_top_recent_damage_per_min IS NULL OR ally_top_recent_vision_per_min IS NULL OR enemy_top_recent_games IS NULL OR enemy_top_recent_winrate IS NULL OR enemy_top_recent_gold_per_min IS NULL OR enemy_top_recent_damage_per_min IS NULL OR enemy_top_recent_vision_per_min IS NULL OR ally_jungle_recent_games IS NULL OR ally_jungle_recent_winrate IS NULL OR ally_jungle_recent_gold_per_min IS NULL OR ally_jungle_recent_damage_per_min IS NULL OR ally_jungle_recent_vision_per_min IS NULL OR enemy_jungle_recent_games IS NULL OR enemy_jungle_recent_winrate IS NULL OR enemy_jungle_recent_gold_per_min IS NULL OR enemy_jungle_recent_damage_per_min IS NULL OR enemy_jungle_recent_vision_per_min IS NULL OR ally_middle_recent_games IS NULL OR ally_middle_recent_winrate IS NULL OR ally_middle_recent_gold_per_min IS NULL OR ally_middle_recent_damage_per_min IS NULL OR ally_middle_recent_vision_per_min IS NULL OR enemy_middle_recent_games IS NULL OR enemy_middle_recent_winrate IS NULL OR enemy_middle_recent_gold_per_min IS NULL OR enemy_middle_recent_damage_per_min IS NULL OR enemy_middle_recent_vision_per_min IS NULL OR ally_bottom_recent_games IS NULL OR ally_bottom_recent_winrate IS NULL OR ally_bottom_recent_gold_per_min IS NULL OR ally_bottom_recent_damage_per_min IS NULL OR ally_bottom_recent_vision_per_min IS NULL OR enemy_bottom_recent_games IS NULL OR enemy_bottom_recent_winrate IS NULL OR enemy_bottom_recent_gold_per_min IS NULL OR enemy_bottom_recent_damage_per_min IS NULL OR enemy_bottom_recent_vision_per_min IS NULL OR ally_utility_recent_games IS NULL OR ally_utility_recent_winrate IS NULL OR ally_utility_recent_gold_per_min IS NULL OR ally_utility_recent_damage_per_min IS NULL OR ally_utility_recent_vision_per_min IS NULL OR enemy_utility_recent_games IS NULL OR enemy_utility_recent_winrate IS NULL OR enemy_utility_recent_gold_per_min IS NULL OR enemy_utility_recent_damage_per_min IS NULL OR enemy_utility_recent_vision_per_min IS NULL))::DOUBLE / count(*) END AS share_missing,
    'OK' AS status
FROM lobby_profile_rows
