-- uses: explore_steps
WITH visited AS (
    SELECT DISTINCT puuid FROM explore_steps WHERE kind = 'frontier'
), credits AS (
    SELECT v.puuid, count(s.match_id) AS credits
    FROM visited AS v LEFT JOIN explore_steps AS s ON s.kind = 'selected' AND s.puuid = v.puuid
    GROUP BY v.puuid
)
SELECT count(*) AS players,
    count(*) FILTER (WHERE credits >= 5) AS with_5,
    count(*) FILTER (WHERE credits >= 10) AS with_10,
    count(*) FILTER (WHERE credits >= 20) AS with_20,
    CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE credits >= 5))::DOUBLE / count(*) END AS share_5,
    CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE credits >= 10))::DOUBLE / count(*) END AS share_10,
    CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE credits >= 20))::DOUBLE / count(*) END AS share_20,
    avg(credits)::DOUBLE AS mean_matches,
    (SELECT count(*) FROM explore_steps WHERE kind = 'selected') AS matches
FROM credits
