-- uses: latest_match_ids, archive_matches
SELECT a.match_id, a.source_path, a.payload
FROM archive_matches AS a
WHERE a.match_id IN (SELECT match_id FROM latest_match_ids)
