-- uses: match_listing, unique_edges, seed_set, solo_tiers, recent_ranked_matches
-- The explore walk unrolled over its three hops.  kind: 'frontier' (a visited
-- player), 'listed' (a match listed for a frontier player), 'selected' (a kept
-- match with its credited player) and 'met' (a newly seen participant).
WITH passes AS (
    SELECT p.puuid FROM (SELECT DISTINCT puuid FROM unique_edges UNION SELECT puuid FROM seed_set) AS p
    LEFT JOIN solo_tiers AS t ON t.puuid = p.puuid
    WHERE t.tier IS NULL OR t.tier IN ('GOLD', 'PLATINUM', 'EMERALD')
), f1 AS (
    SELECT puuid FROM seed_set WHERE puuid IN (SELECT puuid FROM passes)
), s1 AS (
    SELECT l.match_id, min(l.puuid) AS puuid FROM match_listing AS l
    WHERE l.puuid IN (SELECT puuid FROM f1) AND l.match_id IN (SELECT match_id FROM recent_ranked_matches)
    GROUP BY l.match_id
), n1 AS (
    SELECT DISTINCT e.puuid FROM unique_edges AS e
    WHERE e.match_id IN (SELECT match_id FROM s1) AND e.puuid NOT IN (SELECT puuid FROM seed_set)
), f2 AS (
    SELECT puuid FROM n1 WHERE puuid IN (SELECT puuid FROM passes)
), s2 AS (
    SELECT l.match_id, min(l.puuid) AS puuid FROM match_listing AS l
    WHERE l.puuid IN (SELECT puuid FROM f2) AND l.match_id IN (SELECT match_id FROM recent_ranked_matches)
        AND l.match_id NOT IN (SELECT match_id FROM s1)
    GROUP BY l.match_id
), n2 AS (
    SELECT DISTINCT e.puuid FROM unique_edges AS e
    WHERE e.match_id IN (SELECT match_id FROM s2)
        AND e.puuid NOT IN (SELECT puuid FROM seed_set) AND e.puuid NOT IN (SELECT puuid FROM n1)
), f3 AS (
    SELECT puuid FROM n2 WHERE puuid IN (SELECT puuid FROM passes)
), s3 AS (
    SELECT l.match_id, min(l.puuid) AS puuid FROM match_listing AS l
    WHERE l.puuid IN (SELECT puuid FROM f3) AND l.match_id IN (SELECT match_id FROM recent_ranked_matches)
        AND l.match_id NOT IN (SELECT match_id FROM s1) AND l.match_id NOT IN (SELECT match_id FROM s2)
    GROUP BY l.match_id
), n3 AS (
    SELECT DISTINCT e.puuid FROM unique_edges AS e
    WHERE e.match_id IN (SELECT match_id FROM s3) AND e.puuid NOT IN (SELECT puuid FROM seed_set)
        AND e.puuid NOT IN (SELECT puuid FROM n1) AND e.puuid NOT IN (SELECT puuid FROM n2)
)
SELECT 'frontier' AS kind, 1 AS hop, puuid, NULL AS match_id FROM f1
UNION ALL SELECT 'frontier', 2, puuid, NULL FROM f2
UNION ALL SELECT 'frontier', 3, puuid, NULL FROM f3
UNION ALL SELECT DISTINCT 'listed', 1, NULL, match_id FROM match_listing WHERE puuid IN (SELECT puuid FROM f1)
UNION ALL SELECT DISTINCT 'listed', 2, NULL, match_id FROM match_listing WHERE puuid IN (SELECT puuid FROM f2)
UNION ALL SELECT DISTINCT 'listed', 3, NULL, match_id FROM match_listing WHERE puuid IN (SELECT puuid FROM f3)
UNION ALL SELECT 'selected', 1, puuid, match_id FROM s1
UNION ALL SELECT 'selected', 2, puuid, match_id FROM s2
UNION ALL SELECT 'selected', 3, puuid, match_id FROM s3
UNION ALL SELECT 'met', 0, puuid, NULL FROM seed_set
UNION ALL SELECT 'met', 1, puuid, NULL FROM n1
UNION ALL SELECT 'met', 2, puuid, NULL FROM n2
UNION ALL SELECT 'met', 3, puuid, NULL FROM n3
