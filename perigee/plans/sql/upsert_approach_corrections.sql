WITH src AS (
    SELECT * FROM incoming
    QUALIFY row_number() OVER (PARTITION BY neo_reference_id, approach_datetime ORDER BY arrival DESC) = 1
)
SELECT neo_reference_id,
    if(src.arrival IS NULL, tgt.relative_velocity, src.relative_velocity) AS relative_velocity,
    if(src.arrival IS NULL, tgt.miss_distance, src.miss_distance) AS miss_distance,
    approach_datetime,
    coalesce(src.extraction_date, tgt.extraction_date) AS extraction_date,
    CASE
        WHEN src.arrival IS NULL THEN 'kept'
        WHEN tgt.extraction_date IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM stored AS tgt FULL JOIN src USING (neo_reference_id, approach_datetime)
