SELECT *,
    CAST(sum(approaches) OVER (ORDER BY approach_date ROWS 6 PRECEDING) AS BIGINT) AS trailing_approaches
FROM (
    SELECT approach_date, count(neo_reference_id) AS approaches,
        count(DISTINCT neo_reference_id) AS asteroids,
        count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS hazardous,
        min(miss_distance) AS closest_distance, avg(relative_velocity) AS mean_velocity
    FROM calendar
    LEFT JOIN stored USING (approach_date)
    LEFT JOIN stored_asteroids USING (neo_reference_id)
    WHERE approach_date
        BETWEEN (SELECT min(approach_date) FROM stored) AND (SELECT max(approach_date) FROM stored)
    GROUP BY ALL
)
