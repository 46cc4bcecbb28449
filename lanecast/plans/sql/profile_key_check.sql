-- uses: player_profiles
SELECT count(*) AS rows, count(DISTINCT (puuid, role)) AS distinct_keys,
    count(*) - count(DISTINCT (puuid, role)) AS duplicates,
    CASE WHEN count(*) - count(DISTINCT (puuid, role)) = 0 THEN 'OK' ELSE 'WARN' END AS status
FROM player_profiles
