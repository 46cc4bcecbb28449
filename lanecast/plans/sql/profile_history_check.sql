-- uses: player_profiles
-- Quartiles take the sorted value at index round((n - 1) * q), halves to even.
WITH v AS (
    SELECT games_used, row_number() OVER (ORDER BY games_used) - 1 AS idx, count(games_used) OVER () AS n
    FROM player_profiles WHERE games_used IS NOT NULL
), stats AS (
    SELECT count(games_used) AS count, count(*) - count(games_used) AS null_count, avg(games_used)::DOUBLE AS mean,
        stddev_samp(games_used) AS std, min(games_used) AS min, max(games_used) AS max
    FROM player_profiles
)
SELECT s.count, s.null_count, s.mean, s.std, s.min,
    (SELECT games_used FROM v WHERE idx = round_even((n - 1) * 0.25, 0)) AS q25,
    (SELECT games_used FROM v WHERE idx = round_even((n - 1) * 0.50, 0)) AS q50,
    (SELECT games_used FROM v WHERE idx = round_even((n - 1) * 0.75, 0)) AS q75,
    s.max,
    coalesce(s.max > 10, false) AS over_history,
    coalesce(s.min < 5, false) AS under_minimum,
    CASE WHEN coalesce(s.max > 10, false) OR coalesce(s.min < 5, false) THEN 'WARN' ELSE 'OK' END AS status
FROM stats AS s
