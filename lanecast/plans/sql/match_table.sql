-- uses: archive_documents
SELECT match_id, coalesce(queue_or_null, 0) AS queue_id, coalesce(creation_or_null, 0) AS game_creation
FROM archive_documents
