-- uses: match_files, team_outcome, lobby_profile_rows
-- Rows of each feature table: those of its source without a missing feature.
WITH kept AS (
    SELECT 'team_draft' AS feature_set, match_id FROM team_outcome WHERE COLUMNS('_champion_id$') IS NOT NULL
    UNION ALL SELECT 'team_postgame', match_id FROM team_outcome WHERE COLUMNS('_champion_id$') IS NOT NULL
    UNION ALL SELECT 'lobby_champs', match_id FROM lobby_profile_rows WHERE COLUMNS('_champion_id$') IS NOT NULL
    UNION ALL SELECT 'lobby_profiles', match_id FROM lobby_profile_rows WHERE COLUMNS('_recent_') IS NOT NULL
    UNION ALL SELECT 'lobby_full', match_id FROM lobby_profile_rows WHERE COLUMNS('_champion_id$|_recent_') IS NOT NULL
), sets AS (
    SELECT * FROM (VALUES ('team_draft', 6), ('team_postgame', 22), ('lobby_champs', 11), ('lobby_profiles', 51), ('lobby_full', 86)) AS s(feature_set, features)
)
SELECT s.feature_set, s.features, count(k.match_id) AS rows,
    CASE WHEN s.feature_set LIKE 'team%' THEN (SELECT count(*) FROM team_outcome) ELSE (SELECT count(*) FROM lobby_profile_rows) END - count(k.match_id) AS dropped_rows,
    count(*) FILTER (('0x' || substr(md5('42:' || k.match_id), 1, 8))::UBIGINT < 858993459) AS test_rows
FROM sets AS s
LEFT JOIN kept AS k ON k.feature_set = s.feature_set
GROUP BY s.feature_set, s.features
