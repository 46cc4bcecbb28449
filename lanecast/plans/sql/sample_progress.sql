-- uses: explore_steps
WITH hops AS (
    SELECT hop, count(*) AS frontier FROM explore_steps WHERE kind = 'frontier' GROUP BY hop
), firsts AS (
    SELECT kind, coalesce(match_id, puuid) AS k, min(hop) AS hop FROM explore_steps
    WHERE kind IN ('listed', 'selected', 'met') GROUP BY kind, coalesce(match_id, puuid)
)
SELECT h.hop::INTEGER AS hop,
    (SELECT count(*) FROM firsts AS f WHERE f.kind = 'listed' AND f.hop <= h.hop) AS examined,
    (SELECT count(*) FROM firsts AS f WHERE f.kind = 'selected' AND f.hop <= h.hop) AS kept,
    h.frontier,
    (SELECT count(*) FROM firsts AS f WHERE f.kind = 'met' AND f.hop <= h.hop) AS seen_players
FROM hops AS h
ORDER BY h.hop
