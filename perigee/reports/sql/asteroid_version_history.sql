WITH states AS (
    SELECT *,
        (name, is_potentially_hazardous_asteroid, absolute_magnitude_h, kilometers_min, kilometers_max)
            AS tracked
    FROM recorded
    QUALIFY row_number() OVER (PARTITION BY neo_reference_id, extraction_date ORDER BY arrival DESC) = 1
), starts AS (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY neo_reference_id ORDER BY arrival)
)
SELECT neo_reference_id, CAST(row_number() OVER in_order AS INTEGER) AS version,
    extraction_date AS valid_from, lead(extraction_date) OVER in_order AS valid_to,
    name, is_potentially_hazardous_asteroid, absolute_magnitude_h,
    kilometers_min AS estimated_diameter_min, kilometers_max AS estimated_diameter_max
FROM starts
WINDOW in_order AS (PARTITION BY neo_reference_id ORDER BY extraction_date)
