-- uses: lobby_rows, player_profiles
-- Lobby rows with each slot's profile for its player in that slot's role,
-- one join per slot; a slot without a profile gives NULLs.
SELECT l.*,
    a_top.games_used AS ally_top_recent_games,
    a_top.recent_winrate AS ally_top_recent_winrate,
    a_top.recent_avg_gold_per_min AS ally_top_recent_gold_per_min,
    a_top.recent_avg_damage_per_min AS ally_top_recent_damage_per_min,
    a_top.recent_avg_vision_score_per_min AS ally_top_recent_vision_per_min,
    e_top.games_used AS enemy_top_recent_games,
    e_top.recent_winrate AS enemy_top_recent_winrate,
    e_top.recent_avg_gold_per_min AS enemy_top_recent_gold_per_min,
    e_top.recent_avg_damage_per_min AS enemy_top_recent_damage_per_min,
    e_top.recent_avg_vision_score_per_min AS enemy_top_recent_vision_per_min,
    a_jungle.games_used AS ally_jungle_recent_games,
    a_jungle.recent_winrate AS ally_jungle_recent_winrate,
    a_jungle.recent_avg_gold_per_min AS ally_jungle_recent_gold_per_min,
    a_jungle.recent_avg_damage_per_min AS ally_jungle_recent_damage_per_min,
    a_jungle.recent_avg_vision_score_per_min AS ally_jungle_recent_vision_per_min,
    e_jungle.games_used AS enemy_jungle_recent_games,
    e_jungle.recent_winrate AS enemy_jungle_recent_winrate,
    e_jungle.recent_avg_gold_per_min AS enemy_jungle_recent_gold_per_min,
    e_jungle.recent_avg_damage_per_min AS enemy_jungle_recent_damage_per_min,
    e_jungle.recent_avg_vision_score_per_min AS enemy_jungle_recent_vision_per_min,
    a_middle.games_used AS ally_middle_recent_games,
    a_middle.recent_winrate AS ally_middle_recent_winrate,
    a_middle.recent_avg_gold_per_min AS ally_middle_recent_gold_per_min,
    a_middle.recent_avg_damage_per_min AS ally_middle_recent_damage_per_min,
    a_middle.recent_avg_vision_score_per_min AS ally_middle_recent_vision_per_min,
    e_middle.games_used AS enemy_middle_recent_games,
    e_middle.recent_winrate AS enemy_middle_recent_winrate,
    e_middle.recent_avg_gold_per_min AS enemy_middle_recent_gold_per_min,
    e_middle.recent_avg_damage_per_min AS enemy_middle_recent_damage_per_min,
    e_middle.recent_avg_vision_score_per_min AS enemy_middle_recent_vision_per_min,
    a_bottom.games_used AS ally_bottom_recent_games,
    a_bottom.recent_winrate AS ally_bottom_recent_winrate,
    a_bottom.recent_avg_gold_per_min AS ally_bottom_recent_gold_per_min,
    a_bottom.recent_avg_damage_per_min AS ally_bottom_recent_damage_per_min,
    a_bottom.recent_avg_vision_score_per_min AS ally_bottom_recent_vision_per_min,
    e_bottom.games_used AS enemy_bottom_recent_games,
    e_bottom.recent_winrate AS enemy_bottom_recent_winrate,
    e_bottom.recent_avg_gold_per_min AS enemy_bottom_recent_gold_per_min,
    e_bottom.recent_avg_damage_per_min AS enemy_bottom_recent_damage_per_min,
    e_bottom.recent_avg_vision_score_per_min AS enemy_bottom_recent_vision_per_min,
    a_utility.games_used AS ally_utility_recent_games,
    a_utility.recent_winrate AS ally_utility_recent_winrate,
    a_utility.recent_avg_gold_per_min AS ally_utility_recent_gold_per_min,
    a_utility.recent_avg_damage_per_min AS ally_utility_recent_damage_per_min,
    a_utility.recent_avg_vision_score_per_min AS ally_utility_recent_vision_per_min,
    e_utility.games_used AS enemy_utility_recent_games,
    e_utility.recent_winrate AS enemy_utility_recent_winrate,
    e_utility.recent_avg_gold_per_min AS enemy_utility_recent_gold_per_min,
    e_utility.recent_avg_damage_per_min AS enemy_utility_recent_damage_per_min,
    e_utility.recent_avg_vision_score_per_min AS enemy_utility_recent_vision_per_min
FROM lobby_rows AS l
LEFT JOIN player_profiles AS a_top ON a_top.puuid = l.ally_top_puuid AND a_top.role = 'TOP'
LEFT JOIN player_profiles AS e_top ON e_top.puuid = l.enemy_top_puuid AND e_top.role = 'TOP'
LEFT JOIN player_profiles AS a_jungle ON a_jungle.puuid = l.ally_jungle_puuid AND a_jungle.role = 'JUNGLE'
LEFT JOIN player_profiles AS e_jungle ON e_jungle.puuid = l.enemy_jungle_puuid AND e_jungle.role = 'JUNGLE'
LEFT JOIN player_profiles AS a_middle ON a_middle.puuid = l.ally_middle_puuid AND a_middle.role = 'MIDDLE'
LEFT JOIN player_profiles AS e_middle ON e_middle.puuid = l.enemy_middle_puuid AND e_middle.role = 'MIDDLE'
LEFT JOIN player_profiles AS a_bottom ON a_bottom.puuid = l.ally_bottom_puuid AND a_bottom.role = 'BOTTOM'
LEFT JOIN player_profiles AS e_bottom ON e_bottom.puuid = l.enemy_bottom_puuid AND e_bottom.role = 'BOTTOM'
LEFT JOIN player_profiles AS a_utility ON a_utility.puuid = l.ally_utility_puuid AND a_utility.role = 'UTILITY'
LEFT JOIN player_profiles AS e_utility ON e_utility.puuid = l.enemy_utility_puuid AND e_utility.role = 'UTILITY'
