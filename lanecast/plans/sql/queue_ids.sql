-- uses: landed_json
-- info.queueId of every document with an info object.  A repeated key keeps
-- its last value, so the pairs of info are read in document order.
SELECT
    l.source_path,
    CASE WHEN arg_max(e.type, e.id) IN ('BIGINT', 'UBIGINT') THEN arg_max(e.value, e.id)::VARCHAR END AS queue_text
FROM landed_json AS l,
    json_each(CASE WHEN l.reject_summary IS NULL THEN l.payload ELSE '{}' END, '$.info') AS e
WHERE l.reject_summary IS NULL AND e.key = 'queueId'
GROUP BY l.source_path
