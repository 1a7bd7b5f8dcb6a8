WITH texts AS (
    SELECT record_id, extraction_date, 'relative_velocity' AS measure, 3600 AS factor,
        [relative_velocity.kilometers_per_hour, relative_velocity.kilometers_per_second] AS pair
    FROM approach_records
    UNION
    SELECT record_id, extraction_date, 'miss_distance', 384400,
        [miss_distance.kilometers, miss_distance.lunar]
    FROM approach_records
), numbers AS (
    SELECT *,
        list_transform(pair, lambda spelt: CASE
            WHEN regexp_full_match(spelt, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(spelt AS DOUBLE))
            THEN TRY_CAST(spelt AS DOUBLE) END) AS typed,
        typed[1] / factor AS loaded,
        typed[2] AS dropped
    FROM texts
)
SELECT extraction_date, measure,
    count(*) FILTER (abs(loaded - dropped) <= 0.001) AS agreeing,
    count(*) FILTER (abs(loaded - dropped) > 0.001) AS conflicting,
    count(*) FILTER (loaded IS NOT NULL AND dropped IS NULL) AS unverified,
    count(*) FILTER (loaded IS NULL AND dropped IS NOT NULL) AS recoverable,
    count(*) FILTER (loaded IS NULL AND dropped IS NULL) AS missing
FROM numbers
GROUP BY ALL
