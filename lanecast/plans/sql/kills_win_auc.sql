-- uses: player_rows
-- AUC from the histogram of kills: each winner scores against the losers below
-- it, and half against the losers with equal kills.
WITH hist AS (
    SELECT kills, count(*) FILTER (WHERE win) AS pos, count(*) FILTER (WHERE NOT win) AS neg
    FROM player_rows GROUP BY kills
), cum AS (
    SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY kills ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM hist
), auc AS (
    SELECT CASE WHEN sum(pos) * sum(neg) > 0
        THEN sum(pos * (neg_below + neg / 2.0))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)::DOUBLE)
        ELSE 'NaN'::DOUBLE END AS auc
    FROM cum
)
SELECT (SELECT count(*) FROM player_rows) AS rows, auc,
    (SELECT avg(CASE WHEN (kills >= 5) = win THEN 1.0 ELSE 0.0 END)::DOUBLE FROM player_rows) AS accuracy
FROM auc
