-- uses: lobby_profile_rows
SELECT match_id, team_id, team_win,
    ally_top_recent_games::DOUBLE - enemy_top_recent_games::DOUBLE AS top_diff_games,
    ally_top_recent_winrate::DOUBLE - enemy_top_recent_winrate::DOUBLE AS top_diff_winrate,
    ally_top_recent_gold_per_min::DOUBLE - enemy_top_recent_gold_per_min::DOUBLE AS top_diff_gold_per_min,
    ally_top_recent_damage_per_min::DOUBLE - enemy_top_recent_damage_per_min::DOUBLE AS top_diff_damage_per_min,
    ally_top_recent_vision_per_min::DOUBLE - enemy_top_recent_vision_per_min::DOUBLE AS top_diff_vision_per_min,
    ally_jungle_recent_games::DOUBLE - enemy_jungle_recent_games::DOUBLE AS jungle_diff_games,
    ally_jungle_recent_winrate::DOUBLE - enemy_jungle_recent_winrate::DOUBLE AS jungle_diff_winrate,
    ally_jungle_recent_gold_per_min::DOUBLE - enemy_jungle_recent_gold_per_min::DOUBLE AS jungle_diff_gold_per_min,
    ally_jungle_recent_damage_per_min::DOUBLE - enemy_jungle_recent_damage_per_min::DOUBLE AS jungle_diff_damage_per_min,
    ally_jungle_recent_vision_per_min::DOUBLE - enemy_jungle_recent_vision_per_min::DOUBLE AS jungle_diff_vision_per_min,
    ally_middle_recent_games::DOUBLE - enemy_middle_recent_games::DOUBLE AS middle_diff_games,
    ally_middle_recent_winrate::DOUBLE - enemy_middle_recent_winrate::DOUBLE AS middle_diff_winrate,
    ally_middle_recent_gold_per_min::DOUBLE - enemy_middle_recent_gold_per_min::DOUBLE AS middle_diff_gold_per_min,
    ally_middle_recent_damage_per_min::DOUBLE - enemy_middle_recent_damage_per_min::DOUBLE AS middle_diff_damage_per_min,
    ally_middle_recent_vision_per_min::DOUBLE - enemy_middle_recent_vision_per_min::DOUBLE AS middle_diff_vision_per_min,
    ally_bottom_recent_games::DOUBLE - enemy_bottom_recent_games::DOUBLE AS bottom_diff_games,
    ally_bottom_recent_winrate::DOUBLE - enemy_bottom_recent_winrate::DOUBLE AS bottom_diff_winrate,
    ally_bottom_recent_gold_per_min::DOUBLE - enemy_bottom_recent_gold_per_min::DOUBLE AS bottom_diff_gold_per_min,
    ally_bottom_recent_damage_per_min::DOUBLE - enemy_bottom_recent_damage_per_min::DOUBLE AS bottom_diff_damage_per_min,
    ally_bottom_recent_vision_per_min::DOUBLE - enemy_bottom_recent_vision_per_min::DOUBLE AS bottom_diff_vision_per_min,
    ally_utility_recent_games::DOUBLE - enemy_utility_recent_games::DOUBLE AS utility_diff_games,
    ally_utility_recent_winrate::DOUBLE - enemy_utility_recent_winrate::DOUBLE AS utility_diff_winrate,
    ally_utility_recent_gold_per_min::DOUBLE - enemy_utility_recent_gold_per_min::DOUBLE AS utility_diff_gold_per_min,
    ally_utility_recent_damage_per_min::DOUBLE - enemy_utility_recent_damage_per_min::DOUBLE AS utility_diff_damage_per_min,
    ally_utility_recent_vision_per_min::DOUBLE - enemy_utility_recent_vision_per_min::DOUBLE AS utility_diff_vision_per_min
FROM lobby_profile_rows
