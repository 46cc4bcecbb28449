-- uses: team_rows
SELECT match_id, team_id::INTEGER AS team_id, CASE WHEN team_side = 'blue' THEN 1.0 ELSE 0.0 END::DOUBLE AS side_blue,
    top_champion_id::DOUBLE AS top_champion_id, jungle_champion_id::DOUBLE AS jungle_champion_id,
    middle_champion_id::DOUBLE AS middle_champion_id, bottom_champion_id::DOUBLE AS bottom_champion_id,
    utility_champion_id::DOUBLE AS utility_champion_id, team_win::DOUBLE AS label
FROM team_rows
WHERE queue_id = 420 AND top_champion_id IS NOT NULL AND jungle_champion_id IS NOT NULL AND middle_champion_id IS NOT NULL
    AND bottom_champion_id IS NOT NULL AND utility_champion_id IS NOT NULL
