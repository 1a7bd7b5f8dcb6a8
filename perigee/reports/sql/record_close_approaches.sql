SELECT *, min(miss_distance) OVER own AS previous_record,
    coalesce(miss_distance < min(miss_distance) OVER everyone, true) AS overall_record
FROM (
    SELECT neo_reference_id, approach_datetime, min(miss_distance) AS miss_distance
    FROM stored
    WHERE miss_distance IS NOT NULL
    GROUP BY ALL
)
WINDOW everyone AS (
    ORDER BY approach_datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
), own AS (
    PARTITION BY neo_reference_id ORDER BY approach_datetime
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY previous_record IS NULL OR miss_distance < previous_record
