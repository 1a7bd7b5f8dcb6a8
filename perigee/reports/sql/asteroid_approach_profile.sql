SELECT neo_reference_id, name, count(approach_datetime) AS approaches,
    min(approach_datetime) AS first_approach, max(approach_datetime) AS last_approach,
    min(miss_distance) AS closest_distance,
    min(approach_datetime) FILTER (WHERE is_closest) AS closest_at,
    median(relative_velocity) AS median_velocity, nullif(max(gap), 0) AS longest_gap_ms
FROM stored_asteroids
LEFT JOIN (
    SELECT *, miss_distance = min(miss_distance) OVER (PARTITION BY neo_reference_id) AS is_closest,
        epoch_ms(approach_datetime) - lag(epoch_ms(approach_datetime))
            OVER (PARTITION BY neo_reference_id ORDER BY approach_datetime) AS gap
    FROM stored
) USING (neo_reference_id)
GROUP BY neo_reference_id, name
