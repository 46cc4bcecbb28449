-- uses: match_table
SELECT count(*) AS matches, count(*) FILTER (WHERE queue_id = 420) AS ranked,
    CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE queue_id = 420))::DOUBLE / count(*) END AS ranked_share
FROM match_table
