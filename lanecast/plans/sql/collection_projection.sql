-- uses: match_table, player_profiles, lobby_coverage
-- Further matches and profiles until 100,000 and 200,000 lobby rows are
-- complete, at the present number of complete rows for each.
WITH r AS (
    SELECT (SELECT count(*) FROM match_table) AS matches, (SELECT count(*) FROM player_profiles) AS profiles,
        (SELECT complete_rows FROM lobby_coverage) AS complete_rows
), m AS (
    SELECT *, greatest(100000 - complete_rows, 0) AS to_viable, greatest(200000 - complete_rows, 0) AS to_good FROM r
)
SELECT matches, profiles, complete_rows,
    CASE WHEN to_viable = 0 THEN 0 ELSE ceil(to_viable::DOUBLE / nullif(complete_rows, 0) * matches) END::BIGINT AS matches_to_viable,
    CASE WHEN to_viable = 0 THEN 0 ELSE ceil(to_viable::DOUBLE / nullif(complete_rows, 0) * profiles) END::BIGINT AS profiles_to_viable,
    CASE WHEN to_good = 0 THEN 0 ELSE ceil(to_good::DOUBLE / nullif(complete_rows, 0) * matches) END::BIGINT AS matches_to_good,
    CASE WHEN to_good = 0 THEN 0 ELSE ceil(to_good::DOUBLE / nullif(complete_rows, 0) * profiles) END::BIGINT AS profiles_to_good
FROM m
