WITH facts AS (
    SELECT *, count(*) OVER (PARTITION BY extraction_date, approach_date) AS count_per_date
    FROM first_incoming
)
SELECT neo_reference_id, name, absolute_magnitude_h, estimated_diameter_avg, albedo,
    approaches_to_earth, relative_velocity, miss_distance, approach_date,
    strftime(approach_datetime, '%H:%M:%S') AS approach_time, count_per_date, year, month, week
FROM facts JOIN stored_descriptions USING (neo_reference_id) JOIN calendar USING (approach_date)
QUALIFY extraction_date = min(extraction_date) OVER (PARTITION BY neo_reference_id, approach_date)
