-- uses: lobby_rows
SELECT column_name, nulls FROM (
    UNPIVOT (
        SELECT
            count(*) - count(ally_top_champion_id) AS ally_top_champion_id,
            count(*) - count(ally_jungle_champion_id) AS ally_jungle_champion_id,
            count(*) - count(ally_middle_champion_id) AS ally_middle_champion_id,
            count(*) - count(ally_bottom_champion_id) AS ally_bottom_champion_id,
            count(*) - count(ally_utility_champion_id) AS ally_utility_champion_id,
            count(*) - count(enemy_top_champion_id) AS enemy_top_champion_id,
            count(*) - count(enemy_jungle_champion_id) AS enemy_jungle_champion_id,
            count(*) - count(enemy_middle_champion_id) AS enemy_middle_champion_id,
            count(*) - count(enemy_bottom_champion_id) AS enemy_bottom_champion_id,
            count(*) - count(enemy_utility_champion_id) AS enemy_utility_champion_id
        FROM lobby_rows
    ) ON COLUMNS(*) INTO NAME column_name VALUE nulls
)
ORDER BY nulls DESC, column_name
LIMIT 10
