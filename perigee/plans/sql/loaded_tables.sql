-- What the loads make of the decoded inputs.
first_fed AS (
    SELECT * FROM fed
    QUALIFY row_number() OVER (PARTITION BY neo_reference_id, approach_datetime ORDER BY arrival) = 1
),
first_incoming AS (
    SELECT * FROM incoming
    QUALIFY row_number() OVER (PARTITION BY neo_reference_id, approach_datetime ORDER BY arrival) = 1
),
named_lookups AS (SELECT * FROM looked_up SEMI JOIN fed USING (extraction_date, neo_reference_id)),
completed_runs AS (
    SELECT * FROM run_log WHERE table_name = 'close_approach_data' AND status = 'completed'
),
next_window AS (SELECT coalesce(max(end_date), DATE '2024-12-30') AS start_date FROM completed_runs),
-- Every description of an asteroid in silver types, from whichever origin, with its measures.
descriptions AS (
    SELECT *,
        (CAST(estimated_diameter_min AS DOUBLE) + CAST(estimated_diameter_max AS DOUBLE)) / 2
            AS estimated_diameter_avg,
        CASE WHEN estimated_diameter_avg > 0 THEN pow(10,
            6.2472 - 2 * log10(estimated_diameter_avg) - 0.4 * CAST(absolute_magnitude_h AS DOUBLE))
        END AS albedo
    FROM (
        SELECT 'stored' AS origin, DATE '0001-01-01' AS described_on, 0 AS arrival, *
        FROM stored_asteroids
        UNION ALL
        SELECT 'lookup', extraction_date, arrival, neo_reference_id, name, catalog_url,
            is_potentially_hazardous_asteroid, CAST(absolute_magnitude_h AS FLOAT),
            CAST(kilometers_min AS FLOAT), CAST(kilometers_max AS FLOAT), approaches_to_earth
        FROM looked_up
        UNION ALL
        SELECT 'record', extraction_date, arrival, neo_reference_id, name, catalog_url,
            is_potentially_hazardous_asteroid, CAST(absolute_magnitude_h AS FLOAT),
            CAST(kilometers_min AS FLOAT), CAST(kilometers_max AS FLOAT), approaches_to_earth
        FROM last_recorded
    )
),
stored_descriptions AS (SELECT * FROM descriptions WHERE origin = 'stored'),
recorded_descriptions AS (SELECT * FROM descriptions WHERE origin = 'record'),
batchwise_mart AS (
    WITH facts AS (
        SELECT *, count(*) OVER (PARTITION BY extraction_date, approach_date) AS count_per_date FROM stored
    )
    SELECT neo_reference_id, name, absolute_magnitude_h, estimated_diameter_avg, albedo,
        approaches_to_earth, relative_velocity, miss_distance, approach_date,
        strftime(approach_datetime, '%H:%M:%S') AS approach_time, count_per_date, year, month, week
    FROM facts JOIN stored_descriptions USING (neo_reference_id) JOIN calendar USING (approach_date)
    QUALIFY extraction_date = min(extraction_date) OVER (PARTITION BY neo_reference_id, approach_date)
),
complete_mart AS (
    WITH facts AS (SELECT *, count(*) OVER (PARTITION BY approach_date) AS count_per_date FROM stored)
    SELECT neo_reference_id, name, absolute_magnitude_h, estimated_diameter_avg, albedo,
        approaches_to_earth, relative_velocity, miss_distance, approach_date,
        strftime(approach_datetime, '%H:%M:%S') AS approach_time, count_per_date, year, month, week
    FROM facts JOIN stored_descriptions USING (neo_reference_id) JOIN calendar USING (approach_date)
)
