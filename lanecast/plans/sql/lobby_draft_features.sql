-- uses: lobby_rows
SELECT match_id, team_id, CASE WHEN team_side = 'blue' THEN 1.0 ELSE 0.0 END::DOUBLE AS side_blue,
    ally_top_champion_id::DOUBLE AS ally_top_champion_id, ally_jungle_champion_id::DOUBLE AS ally_jungle_champion_id,
    ally_middle_champion_id::DOUBLE AS ally_middle_champion_id, ally_bottom_champion_id::DOUBLE AS ally_bottom_champion_id,
    ally_utility_champion_id::DOUBLE AS ally_utility_champion_id,
    enemy_top_champion_id::DOUBLE AS enemy_top_champion_id, enemy_jungle_champion_id::DOUBLE AS enemy_jungle_champion_id,
    enemy_middle_champion_id::DOUBLE AS enemy_middle_champion_id, enemy_bottom_champion_id::DOUBLE AS enemy_bottom_champion_id,
    enemy_utility_champion_id::DOUBLE AS enemy_utility_champion_id,
    team_win::DOUBLE AS label
FROM lobby_rows
WHERE team_side IS NOT NULL AND team_win IS NOT NULL
    AND ally_top_champion_id IS NOT NULL AND ally_jungle_champion_id IS NOT NULL AND ally_middle_champion_id IS NOT NULL
    AND ally_bottom_champion_id IS NOT NULL AND ally_utility_champion_id IS NOT NULL
    AND enemy_top_champion_id IS NOT NULL AND enemy_jungle_champion_id IS NOT NULL AND enemy_middle_champion_id IS NOT NULL
    AND enemy_bottom_champion_id IS NOT NULL AND enemy_utility_champion_id IS NOT NULL
