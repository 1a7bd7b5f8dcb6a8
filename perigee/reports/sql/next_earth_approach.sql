WITH to_earth AS (
    SELECT neo_reference_id, approach_datetime, approach_date >= extraction_date AS coming,
        min(miss_distance) AS miss_distance
    FROM history_entries
    WHERE orbiting_body = 'Earth' AND approach_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT neo_reference_id, extraction_date AS as_of,
    max(approach_datetime) FILTER (WHERE NOT coming) AS previous_approach,
    min(approach_datetime) FILTER (WHERE coming) AS next_approach,
    first(miss_distance ORDER BY approach_datetime) FILTER (WHERE coming) AS next_distance,
    CAST(count(*) FILTER (WHERE coming) AS INTEGER) AS upcoming
FROM last_recorded LEFT JOIN to_earth USING (neo_reference_id)
GROUP BY neo_reference_id, extraction_date
