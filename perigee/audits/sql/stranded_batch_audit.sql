SELECT *,
    CASE
        WHEN missing_keys = 0 THEN 'loaded'
        WHEN extraction_date >= (SELECT start_date FROM next_window) THEN 'pending'
        WHEN NOT run_completed THEN 'stranded'
        ELSE 'incomplete'
    END AS verdict
FROM (
    SELECT extraction_date, count(*) AS owned_keys, count(*) - count(held) AS missing_keys,
        extraction_date IN (SELECT start_date FROM completed_runs) AS run_completed
    FROM first_incoming
    LEFT JOIN (SELECT DISTINCT neo_reference_id, approach_datetime, true AS held FROM stored)
        USING (neo_reference_id, approach_datetime)
    GROUP BY extraction_date
)
