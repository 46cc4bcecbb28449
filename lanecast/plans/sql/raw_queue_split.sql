-- uses: documents
SELECT
    count(*) FILTER (WHERE coalesce(queue_long_or_null, 0) = 420) AS ranked,
    count(*) FILTER (WHERE coalesce(queue_long_or_null, 0) <> 420) AS other,
    count(DISTINCT coalesce(queue_long_or_null, 0)) AS queues
FROM documents
WHERE exact_ext
