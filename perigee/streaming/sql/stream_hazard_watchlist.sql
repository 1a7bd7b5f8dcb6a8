SELECT neo_reference_id, name, approach_datetime, miss_distance, relative_velocity
FROM incoming JOIN stored_asteroids USING (neo_reference_id)
WHERE is_potentially_hazardous_asteroid AND miss_distance IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY neo_reference_id ORDER BY miss_distance, approach_datetime, record_id
) = 1
