-- uses: archive_documents
SELECT a.match_id, a.source_path
FROM archive_documents AS a
WHERE a.match_id NOT IN (
    SELECT b.match_id FROM archive_documents AS b
    WHERE b.source_path LIKE 'archive/%' AND b.landed_at < TIMESTAMP '2026-11-01 00:00:00'
)
