WITH instants AS (
    SELECT neo_reference_id, approach_datetime, min(miss_distance) AS miss_distance,
        lag(approach_datetime) OVER (PARTITION BY neo_reference_id ORDER BY approach_datetime) AS previous
    FROM stored
    GROUP BY neo_reference_id, approach_datetime
), numbered AS (
    SELECT *,
        count(*) FILTER (WHERE previous IS NULL OR approach_datetime > previous + INTERVAL 24 HOURS)
            OVER (PARTITION BY neo_reference_id ORDER BY approach_datetime) AS episode
    FROM instants
)
SELECT neo_reference_id, episode, min(approach_datetime) AS started_at,
    max(approach_datetime) AS ended_at, count(*) AS instants, min(miss_distance) AS closest_distance
FROM numbered
GROUP BY ALL
