-- uses: player_rows
SELECT role,
    avg(kills)::DOUBLE AS avg_kills,
    avg(gold_per_min) AS avg_gpm,
    avg(damage_per_min) AS avg_dpm,
    avg(vision_score_per_min) AS avg_vspm,
    avg(CASE WHEN win THEN 1.0 ELSE 0.0 END)::DOUBLE AS win_rate
FROM player_rows GROUP BY role ORDER BY role COLLATE "binary"
