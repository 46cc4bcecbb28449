-- uses: archive_documents
SELECT match_id, creation_or_null AS game_creation
FROM archive_documents
WHERE queue_or_null = 420 AND (creation_or_null IS NULL OR creation_or_null >= 1790985600000)
