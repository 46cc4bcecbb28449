-- uses: documents
-- Per match id only the earliest landed copy is considered; it is kept when
-- ranked and recent (a missing creation time counts as recent).
WITH firsts AS (
    SELECT * FROM (
        SELECT d.*, row_number() OVER (PARTITION BY match_id ORDER BY landed_at, source_path COLLATE "binary") AS nth
        FROM documents AS d WHERE d.reject_player IS NULL
    ) WHERE nth = 1
)
SELECT match_id, source_path, creation_or_null AS game_creation, payload
FROM firsts
WHERE queue_long_or_null = 420 AND (creation_or_null IS NULL OR creation_or_null >= 1790985600000)
