SELECT approach_date, count(DISTINCT (neo_reference_id, approach_datetime)) AS approaches,
    min(miss_distance) AS closest_distance, max(extraction_date) AS last_batch
FROM incoming
GROUP BY ALL
