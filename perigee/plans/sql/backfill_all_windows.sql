WITH facts AS (
    SELECT *, count(*) OVER (PARTITION BY extraction_date, approach_date) AS count_per_date
    FROM first_fed
), asteroids AS (
    SELECT * FROM descriptions WHERE origin = 'lookup' AND arrival IN (SELECT arrival FROM named_lookups)
), joined AS (
    SELECT * FROM facts JOIN asteroids USING (neo_reference_id)
    WHERE described_on <= extraction_date
    QUALIFY row_number() OVER (PARTITION BY facts.arrival ORDER BY asteroids.arrival DESC) = 1
)
SELECT neo_reference_id, name, absolute_magnitude_h, estimated_diameter_avg, albedo,
    approaches_to_earth, relative_velocity, miss_distance, approach_date,
    strftime(approach_datetime, '%H:%M:%S') AS approach_time, count_per_date, year, month, week
FROM joined JOIN calendar USING (approach_date)
QUALIFY extraction_date = min(extraction_date) OVER (PARTITION BY neo_reference_id, approach_date)
