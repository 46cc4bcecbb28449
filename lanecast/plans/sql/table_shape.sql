-- uses: player_rows, team_rows, player_profiles
SELECT * FROM (VALUES
    ('player_match', (SELECT count(*) FROM player_rows), 37,
     'match_id,game_creation,game_duration,queue_id,game_version,team_id,puuid,champion_id,champion_name,role,win,kills,deaths,assists,champ_level,gold_earned,gold_spent,total_minions_killed,neutral_minions_killed,total_cs,damage_to_champions,damage_to_objectives,damage_to_turrets,turret_takedowns,inhibitor_takedowns,vision_score,wards_placed,wards_killed,control_wards_placed,damage_per_min,gold_per_min,team_damage_percentage,kill_participation,kda,vision_score_per_min,lane_minions_first10,jungle_cs_before10'),
    ('team_match', (SELECT count(*) FROM team_rows), 37,
     'match_id,platform_id,queue_id,game_version,game_creation,game_duration,team_id,team_side,team_win,top_champion_id,jungle_champion_id,middle_champion_id,bottom_champion_id,utility_champion_id,team_kills,team_deaths,team_assists,team_gold_earned,team_damage_to_champions,team_vision_score,team_cs_total,team_gold_per_min,team_damage_per_min,team_vision_score_per_min,team_cs_per_min,team_towers_destroyed,team_inhibitors_destroyed,team_dragons,team_barons,team_heralds,team_plates,first_blood,first_tower,first_inhibitor,first_baron,first_dragon,first_herald'),
    ('player_profile', (SELECT count(*) FROM player_profiles), 12,
     'puuid,role,games_used,recent_winrate,recent_avg_kills,recent_avg_deaths,recent_avg_assists,recent_avg_gold_per_min,recent_avg_damage_per_min,recent_avg_vision_score_per_min,recent_avg_cs_per_min,recent_avg_game_duration')
) AS t(table_name, row_count, column_count, columns)
