SELECT neo_reference_id, approach_datetime, extraction_date, miss_distance, relative_velocity
FROM stored_approaches
