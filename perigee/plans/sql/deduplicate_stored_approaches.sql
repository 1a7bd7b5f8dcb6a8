SELECT *, count(*) OVER (PARTITION BY neo_reference_id, approach_datetime) AS copies
FROM stored_approaches
QUALIFY row_number() OVER (
    PARTITION BY neo_reference_id, approach_datetime
    ORDER BY extraction_date, miss_distance NULLS LAST, relative_velocity NULLS LAST
) = 1
