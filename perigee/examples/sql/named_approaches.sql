SELECT neo_reference_id, name, is_potentially_hazardous_asteroid, approach_datetime, miss_distance
FROM stored_asteroids JOIN stored_approaches USING (neo_reference_id)
