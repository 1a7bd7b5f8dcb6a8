WITH facts AS (
    SELECT * FROM incoming ANTI JOIN stored_approaches USING (neo_reference_id, approach_datetime)
    WHERE extraction_date BETWEEN DATE '2024-12-02' AND DATE '2024-12-23'
    QUALIFY row_number() OVER (PARTITION BY neo_reference_id, approach_datetime ORDER BY arrival) = 1
), versions AS (
    SELECT neo_reference_id, DATE '0001-01-01' AS since, 0 AS version, name, absolute_magnitude_h
    FROM stored_asteroids
    UNION ALL
    SELECT neo_reference_id, extraction_date, arrival, name, CAST(absolute_magnitude_h AS FLOAT)
    FROM recorded ANTI JOIN stored_asteroids USING (neo_reference_id)
    WHERE extraction_date BETWEEN DATE '2024-12-02' AND DATE '2024-12-23'
), described AS (
    SELECT facts.*, version, name, absolute_magnitude_h
    FROM facts LEFT JOIN versions
        ON facts.neo_reference_id = versions.neo_reference_id AND since <= extraction_date
    QUALIFY row_number() OVER (
        PARTITION BY facts.neo_reference_id, approach_datetime ORDER BY version DESC) = 1
), held AS (
    SELECT DISTINCT neo_reference_id, approach_date, true AS was_held FROM batchwise_mart
)
SELECT neo_reference_id, approach_datetime, extraction_date, relative_velocity, miss_distance, name,
    absolute_magnitude_h,
    CASE
        WHEN version IS NULL THEN 'no_asteroid'
        WHEN was_held OR extraction_date > min(extraction_date) FILTER (version IS NOT NULL)
            OVER (PARTITION BY neo_reference_id, approach_date) THEN 'day_present'
        ELSE 'added'
    END AS outcome
FROM described LEFT JOIN held USING (neo_reference_id, approach_date)
