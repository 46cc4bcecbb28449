-- uses: match_listing, unique_edges, recent_ranked_matches, role_focus_matches, seed_set
-- The walk from the first named seed player, unrolled over its three hops:
-- no tier filter, and only matches with a focus role are returned.
WITH named AS (
    SELECT trim(regexp_replace(line, '#.*', '', 's'), E' \t\r\n') AS puuid, line_id FROM seed_lines
), f1 AS (
    SELECT puuid FROM named WHERE puuid <> '' ORDER BY line_id LIMIT 1
), s1 AS (
    SELECT match_id, min(puuid) AS puuid FROM match_listing
    WHERE puuid IN (SELECT puuid FROM f1) AND match_id IN (SELECT match_id FROM recent_ranked_matches) GROUP BY match_id
), f2 AS (
    SELECT DISTINCT puuid FROM unique_edges WHERE match_id IN (SELECT match_id FROM s1) AND puuid NOT IN (SELECT puuid FROM f1)
), s2 AS (
    SELECT match_id, min(puuid) AS puuid FROM match_listing
    WHERE puuid IN (SELECT puuid FROM f2) AND match_id IN (SELECT match_id FROM recent_ranked_matches)
        AND match_id NOT IN (SELECT match_id FROM s1) GROUP BY match_id
), f3 AS (
    SELECT DISTINCT puuid FROM unique_edges WHERE match_id IN (SELECT match_id FROM s2)
        AND puuid NOT IN (SELECT puuid FROM f1) AND puuid NOT IN (SELECT puuid FROM f2)
), s3 AS (
    SELECT match_id, min(puuid) AS puuid FROM match_listing
    WHERE puuid IN (SELECT puuid FROM f3) AND match_id IN (SELECT match_id FROM recent_ranked_matches)
        AND match_id NOT IN (SELECT match_id FROM s1) AND match_id NOT IN (SELECT match_id FROM s2) GROUP BY match_id
)
SELECT match_id, hop, puuid
FROM (SELECT 1 AS hop, * FROM s1 UNION ALL SELECT 2, * FROM s2 UNION ALL SELECT 3, * FROM s3)
WHERE match_id IN (SELECT match_id FROM role_focus_matches)
