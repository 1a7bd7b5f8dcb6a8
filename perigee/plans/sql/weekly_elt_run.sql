WITH delivered AS (
    SELECT * FROM fed
    WHERE extraction_date = (SELECT start_date FROM next_window)
    QUALIFY row_number() OVER (PARTITION BY neo_reference_id, approach_datetime ORDER BY arrival) = 1
), facts AS (
    SELECT *, count(*) OVER (PARTITION BY approach_date) AS count_per_date
    FROM delivered ANTI JOIN stored USING (neo_reference_id, approach_datetime)
), asteroids AS (
    SELECT * FROM descriptions
    WHERE origin = 'stored' OR origin = 'lookup' AND described_on = (SELECT start_date FROM next_window)
    QUALIFY row_number() OVER (PARTITION BY neo_reference_id ORDER BY arrival DESC) = 1
)
SELECT neo_reference_id, name, absolute_magnitude_h, estimated_diameter_avg, albedo,
    approaches_to_earth, relative_velocity, miss_distance, approach_date,
    strftime(approach_datetime, '%H:%M:%S') AS approach_time, count_per_date, year, month, week
FROM facts JOIN asteroids USING (neo_reference_id) JOIN calendar USING (approach_date)
