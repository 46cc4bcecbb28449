-- uses: archive_documents
SELECT match_id, source_path, creation_or_null AS game_creation, queue_or_null AS queue_id, payload
FROM archive_documents
