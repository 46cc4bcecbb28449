-- uses: team_rows
SELECT match_id, queue_id, team_id, team_side, team_win, top_champion_id, jungle_champion_id, middle_champion_id,
    bottom_champion_id, utility_champion_id, game_duration, team_kills, team_deaths, team_assists, team_gold_earned,
    team_gold_per_min, team_damage_to_champions, team_damage_per_min, team_vision_score, team_vision_score_per_min,
    team_cs_total, team_cs_per_min, team_towers_destroyed, team_inhibitors_destroyed, team_dragons, team_barons,
    team_heralds, team_plates
FROM team_rows WHERE queue_id = 420
