SELECT year, month, week,
    CAST(row_number() OVER (PARTITION BY year, month, week ORDER BY miss_distance, neo_reference_id)
        AS INTEGER) AS place,
    neo_reference_id, name, estimated_diameter_avg, miss_distance, approach_datetime
FROM (
    SELECT *
    FROM stored JOIN calendar USING (approach_date) JOIN stored_descriptions USING (neo_reference_id)
    WHERE miss_distance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, month, week, neo_reference_id ORDER BY miss_distance, approach_datetime
    ) = 1
)
QUALIFY place <= 10
