-- uses: team_rows
SELECT match_id, ('0x' || substr(md5('42:' || match_id), 1, 8))::UBIGINT < 858993459 AS is_test
FROM (SELECT DISTINCT match_id FROM team_rows WHERE queue_id = 420)
