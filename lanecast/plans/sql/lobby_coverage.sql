-- uses: lobby_profile_rows
-- Complete rows have every one of the 50 history columns filled.
SELECT count(*) AS rows, 50 AS history_columns,
    count(*) FILTER (WHERE ally_top_recent_games IS NOT NULL AND ally_top_recent_winrate IS NOT NULL AND ally_top_recent_gold_per_min IS NOT NULL AND ally_top_recent_damage_per_min IS NOT NULL AND ally_top_recent_vision_per_min IS NOT NULL AND enemy_top_recent_games IS NOT NULL AND enemy_top_recent_winrate IS NOT NULL AND enemy_top_recent_gold_per_min IS NOT NULL AND enemy_top_recent_damage_per_min IS NOT NULL AND enemy_top_recent_vision_per_min IS NOT NULL AND ally_jungle_recent_games IS NOT NULL AND ally_jungle_recent_winrate IS NOT NULL AND ally_jungle_recent_gold_per_min IS NOT NULL AND ally_jungle_recent_damage_per_min IS NOT NULL AND ally_jungle_recent_vision_per_min IS NOT NULL AND enemy_jungle_recent_games IS NOT NULL AND enemy_jungle_recent_winrate IS NOT NULL AND enemy_jungle_recent_gold_per_min IS NOT NULL AND enemy_jungle_recent_damage_per_min IS NOT NULL AND enemy_jungle_recent_vision_per_min IS NOT NULL AND ally_middle_recent_games IS NOT NULL AND ally_middle_recent_winrate IS NOT NULL AND ally_middle_recent_gold_per_min IS NOT NULL AND ally_middle_recent_damage_per_min IS NOT NULL AND ally_middle_recent_vision_per_min IS NOT NULL AND enemy_middle_recent_games IS NOT NULL AND enemy_middle_recent_winrate IS NOT NULL AND enemy_middle_recent_gold_per_min IS NOT NULL AND enemy_middle_recent_damage_per_min IS NOT NULL AND enemy_middle_recent_vision_per_min IS NOT NULL AND ally_bottom_recent_games IS NOT NULL AND ally_bottom_recent_winrate IS NOT NULL AND ally_bottom_recent_gold_per_min IS NOT NULL AND ally_bottom_recent_damage_per_min IS NOT NULL AND ally_bottom_recent_vision_per_min IS NOT NULL AND enemy_bottom_recent_games IS NOT NULL AND enemy_bottom_recent_winrate IS NOT NULL AND enemy_bottom_recent_gold_per_min IS NOT NULL AND enemy_bottom_recent_damage_per_min IS NOT NULL AND enemy_bottom_recent_vision_per_min IS NOT NULL AND ally_utility_recent_games IS NOT NULL AND ally_utility_recent_winrate IS NOT NULL AND ally_utility_recent_gold_per_min IS NOT NULL AND ally_utility_recent_damage_per_min IS NOT NULL AND ally_utility_recent_vision_per_min IS NOT NULL AND enemy_utility_recent_games IS NOT NULL AND enemy_utility_recent_winrate IS NOT NULL AND enemy_utility_recent_gold_per_min IS NOT NULL AND enemy_utility_recent_damage_per_min IS NOT NULL AND enemy_utility_recent_vision_per_min IS NOT NULL) AS complete_rows,
    CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE ally_top_recent_games IS NOT NULL AND ally_top_recent_winrate IS NOT NULL AND ally_top_recent_gold_per_min IS NOT NULL AND ally_top_recent_damage_per_min IS NOT NULL AND ally_top_recent_vision_per_min IS NOT NULL AND enemy_top_recent_games IS NOT NULL AND enemy_top_recent_winrate IS NOT NULL AND enemy_top_recent_gold_per_min IS NOT NULL AND enemy_top_recent_damage_per_min IS NOT NULL AND enemy_top_recent_vision_per_min IS NOT NULL AND ally_jungle_recent_games IS NOT NULL AND ally_jungle_recent_winrate IS NOT NULL AND ally_jungle_recent_gold_per_min IS NOT NULL AND ally_jungle_recent_damage_per_min IS NOT NULL AND ally_jungle_recent_vision_per_min IS NOT NULL AND enemy_jungle_recent_games IS NOT NULL AND enemy_jungle_recent_winrate IS NOT NULL AND enemy_jungle_recent_gold_per_min IS NOT NULL AND enemy_jungle_recent_damage_per_min IS NOT NULL AND enemy_jungle_recent_vision_per_min IS NOT NULL AND ally_middle_recent_games IS NOT NULL AND ally_middle_recent_winrate IS NOT NULL AND ally_middle_recent_gold_per_min IS NOT NULL AND ally_middle_recent_damage_per_min IS NOT NULL AND ally_middle_recent_vision_per_min IS NOT NULL AND enemy_middle_recent_games IS NOT NULL AND enemy_middle_recent_winrate IS NOT NULL AND enemy_middle_recent_gold_per_min IS NOT NULL AND enemy_middle_recent_damage_per_min IS NOT NULL AND enemy_middle_recent_vision_per_min IS NOT NULL AND ally_bottom_recent_games IS NOT NULL AND ally_bottom_recent_winrate IS NOT NULL AND ally_bottom_recent_gold_per_min IS NOT NULL AND ally_bottom_recent_damage_per_min IS NOT NULL AND ally_bottom_recent_vision_per_min IS NOT NULL AND enemy_bottom_recent_games IS NOT NULL AND enemy_bottom_recent_winrate IS NOT NULL AND enemy_bottom_recent_gold_per_min IS NOT NULL AND enemy_bottom_recent_damage_per_min IS NOT NULL AND enemy_bottom_recent_vision_per_min IS NOT NULL AND ally_utility_recent_games IS NOT NULL AND ally_utility_recent_winrate IS NOT NULL AND ally_utility_recent_gold_per_min IS NOT NULL AND ally_utility_recent_damage_per_min IS NOT NULL AND ally_utility_recent_vision_per_min IS NOT NULL AND enemy_utility_recent_games IS NOT NULL AND enemy_utility_recent_winrate IS NOT NULL AND enemy_utility_recent_gold_per_min IS NOT NULL AND enemy_utility_recent_damage_per_min IS NOT NULL AND enemy_utility_recent_vision_per_min IS NOT NULL))::DOUBLE / count(*) END AS complete_share,
    ((count(*) FILTER (WHERE ally_top_recent_games IS NOT NULL AND ally_top_recent_winrate IS NOT NULL AND ally_top_recent_gold_per_min IS NOT NULL AND ally_top_recent_damage_per_min IS NOT NULL AND ally_top_recent_vision_per_min IS NOT NULL AND enemy_top_recent_games IS NOT NULL AND enemy_top_recent_winrate IS NOT NULL AND enemy_top_recent_gold_per_min IS NOT NULL AND enemy_top_recent_damage_per_min IS NOT NULL AND enemy_top_recent_vision_per_min IS NOT NULL AND ally_jungle_recent_games IS NOT NULL AND ally_jungle_recent_winrate IS NOT NULL AND ally_jungle_recent_gold_per_min IS NOT NULL AND ally_jungle_recent_damage_per_min IS NOT NULL AND ally_jungle_recent_vision_per_min IS NOT NULL AND enemy_jungle_recent_games IS NOT NULL AND enemy_jungle_recent_winrate IS NOT NULL AND enemy_jungle_recent_gold_per_min IS NOT NULL AND enemy_jungle_recent_damage_per_min IS NOT NULL AND enemy_jungle_recent_vision_per_min IS NOT NULL AND ally_middle_recent_games IS NOT NULL AND ally_middle_recent_winrate IS NOT NULL AND ally_middle_recent_gold_per_min IS NOT NULL AND ally_middle_recent_damage_per_min IS NOT NULL AND ally_middle_recent_vision_per_min IS NOT NULL AND enemy_middle_recent_games IS NOT NULL AND enemy_middle_recent_winrate IS NOT NULL AND enemy_middle_recent_gold_per_min IS NOT NULL AND enemy_middle_recent_damage_per_min IS NOT NULL AND enemy_middle_recent_vision_per_min IS NOT NULL AND ally_bottom_recent_games IS NOT NULL AND ally_bottom_recent_winrate IS NOT NULL AND ally_bottom_recent_gold_per_min IS NOT NULL AND ally_bottom_recent_damage_per_min IS NOT NULL AND ally_bottom_recent_vision_per_min IS NOT NULL AND enemy_bottom_recent_games IS NOT NULL AND enemy_bottom_recent_winrate IS NOT NULL AND enemy_bottom_recent_gold_per_min IS NOT NULL AND enemy_bottom_recent_damage_per_min IS NOT NULL AND enemy_bottom_recent_vision_per_min IS NOT NULL AND ally_utility_recent_games IS NOT NULL AND ally_utility_recent_winrate IS NOT NULL AND ally_utility_recent_gold_per_min IS NOT NULL AND ally_utility_recent_damage_per_min IS NOT NULL AND ally_utility_recent_vision_per_min IS NOT NULL AND enemy_utility_recent_games IS NOT NULL AND enemy_utility_recent_winrate IS NOT NULL AND enemy_utility_recent_gold_per_min IS NOT NULL AND enemy_utility_recent_damage_per_min IS NOT NULL AND enemy_utility_recent_vision_per_min IS NOT NULL)) // 2)::BIGINT AS complete_matches
FROM lobby_profile_rows
