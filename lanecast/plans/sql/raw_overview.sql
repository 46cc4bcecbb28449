-- uses: documents
-- Whole seconds print without a fraction, others with three digits, in UTC.
WITH agg AS (
    SELECT
        count(*) AS documents,
        coalesce(sum(CASE WHEN json_type(payload, '$.info.participants') = 'ARRAY'
            THEN json_array_length(payload, '$.info.participants') ELSE 0 END), 0)::BIGINT AS participants,
        min(creation_or_null) AS earliest_creation,
        max(creation_or_null) AS latest_creation
    FROM documents
    WHERE exact_ext
)
SELECT
    documents, participants, earliest_creation, latest_creation,
    CASE WHEN earliest_creation % 1000 = 0
        THEN strftime(make_timestamp(earliest_creation * 1000), '%Y-%m-%dT%H:%M:%S') || '+00:00'
        ELSE strftime(make_timestamp(earliest_creation * 1000), '%Y-%m-%dT%H:%M:%S.%g') || '+00:00' END AS earliest_utc,
    CASE WHEN latest_creation % 1000 = 0
        THEN strftime(make_timestamp(latest_creation * 1000), '%Y-%m-%dT%H:%M:%S') || '+00:00'
        ELSE strftime(make_timestamp(latest_creation * 1000), '%Y-%m-%dT%H:%M:%S.%g') || '+00:00' END AS latest_utc
FROM agg
