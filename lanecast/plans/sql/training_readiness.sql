-- uses: lobby_coverage
SELECT complete_rows,
    CASE WHEN complete_rows >= 200000 THEN 'EXCELLENT' WHEN complete_rows >= 100000 THEN 'VIABLE' ELSE 'INSUFFICIENT' END AS level,
    CASE WHEN complete_rows >= 200000 THEN 0 WHEN complete_rows >= 100000 THEN 200000 - complete_rows
        ELSE 100000 - complete_rows END::BIGINT AS rows_to_next_level,
    100000::BIGINT AS viable_target, 200000::BIGINT AS good_target
FROM lobby_coverage
