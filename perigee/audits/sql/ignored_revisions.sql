SELECT neo_reference_id, approach_datetime, count(DISTINCT record_id) AS deliveries,
    min(extraction_date) AS first_batch, max(extraction_date) AS last_batch,
    first(relative_velocity ORDER BY arrival) AS first_velocity,
    last(relative_velocity ORDER BY arrival) AS last_velocity,
    first(miss_distance ORDER BY arrival) AS first_distance,
    last(miss_distance ORDER BY arrival) AS last_distance
FROM incoming
GROUP BY ALL
HAVING first_velocity IS DISTINCT FROM last_velocity OR first_distance IS DISTINCT FROM last_distance
