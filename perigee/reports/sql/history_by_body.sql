SELECT orbiting_body, CAST(year(approach_datetime) // 10 * 10 AS INTEGER) AS decade,
    count(*) AS approaches, count(DISTINCT neo_reference_id) AS asteroids,
    min(miss_distance) AS closest_distance
FROM history_entries
WHERE approach_datetime IS NOT NULL AND orbiting_body IS NOT NULL
GROUP BY ALL
