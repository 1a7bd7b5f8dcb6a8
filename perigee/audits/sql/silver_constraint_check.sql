WITH facts AS (
    SELECT count(*) AS checked,
        ['approach_has_null', 'repeated_key', 'unknown_asteroid', 'day_count_overflow'] AS rules,
        [
            count(*) FILTER (WHERE relative_velocity IS NULL OR miss_distance IS NULL),
            count(*) FILTER (WHERE key_rows > 1),
            count(*) FILTER (WHERE NOT known),
            count(*) FILTER (WHERE day_rows > 32767)
        ] AS counts
    FROM (
        SELECT *, neo_reference_id IN (SELECT neo_reference_id FROM stored_asteroids) AS known,
            count(*) OVER (PARTITION BY neo_reference_id, approach_datetime) AS key_rows,
            count(*) OVER (PARTITION BY approach_date) AS day_rows
        FROM stored
    )
), asteroids AS (
    SELECT count(*) AS checked,
        ['asteroid_has_null', 'id_overflow', 'bad_diameter', 'albedo_above_one'] AS rules,
        [
            count(*) FILTER (WHERE name IS NULL OR catalog_url IS NULL
                OR is_potentially_hazardous_asteroid IS NULL OR absolute_magnitude_h IS NULL
                OR estimated_diameter_avg IS NULL),
            count(*) FILTER (WHERE neo_reference_id NOT BETWEEN -2147483648 AND 2147483647),
            count(*) FILTER (WHERE estimated_diameter_min <= 0 OR estimated_diameter_max <= 0
                OR estimated_diameter_min > estimated_diameter_max),
            count(*) FILTER (WHERE albedo > 1)
        ] AS counts
    FROM stored_descriptions
)
SELECT unnest(rules) AS rule, checked, unnest(counts) AS violations
FROM (SELECT * FROM facts UNION ALL SELECT * FROM asteroids)
