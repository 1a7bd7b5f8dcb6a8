WITH owed AS (
    SELECT extraction_date, neo_reference_id, count(DISTINCT approach_datetime) AS approaches
    FROM fed ANTI JOIN looked_up USING (extraction_date, neo_reference_id)
    GROUP BY ALL
), asked AS (
    SELECT extraction_date, TRY_CAST(requested_id AS BIGINT) AS neo_reference_id,
        count(*) AS attempts, last(status ORDER BY response_id) AS last_status
    FROM lookup_documents
    WHERE regexp_full_match(requested_id, ' *[0-9]{1,18} *')
    GROUP BY ALL
)
SELECT extraction_date, neo_reference_id, approaches, coalesce(attempts, 0) AS attempts, last_status,
    neo_reference_id IN (SELECT neo_reference_id FROM stored_asteroids) AS already_stored
FROM owed LEFT JOIN asked USING (extraction_date, neo_reference_id)
