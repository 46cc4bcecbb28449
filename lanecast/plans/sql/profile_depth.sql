-- uses: player_profiles
SELECT count(*) AS profiles,
    count(*) FILTER (WHERE games_used >= 5) AS with_5,
    count(*) FILTER (WHERE games_used >= 10) AS with_10,
    count(*) FILTER (WHERE games_used >= 20) AS with_20,
    CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE games_used >= 5))::DOUBLE / count(*) END AS share_5,
    CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE games_used >= 10))::DOUBLE / count(*) END AS share_10,
    CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE games_used >= 20))::DOUBLE / count(*) END AS share_20
FROM player_profiles
